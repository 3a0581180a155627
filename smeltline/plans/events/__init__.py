"""Order line events: publishing, ingestion, cleaning, audits and live tables."""
