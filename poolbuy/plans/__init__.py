"""Multi-step jobs that load the database or produce its next version."""
