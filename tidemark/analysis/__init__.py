"""Reports and models for running and tuning deduplication."""
