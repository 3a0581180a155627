"""Export, incremental ingestion, cleaning and audits for order line CSV files."""
