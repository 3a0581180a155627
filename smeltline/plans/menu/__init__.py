"""Menu pipelines: snapshot ingestion, the lookup table and the price history."""
