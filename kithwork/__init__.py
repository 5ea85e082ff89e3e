"""Social-network analytics on Spark: ingest and analyze profiles, follows and page visits."""

__version__ = "0.1.0"
