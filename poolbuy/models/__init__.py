"""Models trained on order history.

Each model is published as tables, in the same version as its predictions and holdout metrics, so it can be
read, compared across versions and reused like any other data. Jobs that accept ``retrain`` score with the
model already published to their target when it is false.
"""
