"""Data sources and sinks: schemas, text feeds, data directories and synthetic data."""
