"""Data quality checks, counters and audits for the warehouse."""
