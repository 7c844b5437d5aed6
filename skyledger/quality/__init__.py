"""Data quality checks and audits for staged rows, loads and model tables."""
