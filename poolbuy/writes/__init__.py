"""Validated create and delete operations, each applied in bulk to a batch of requests."""
