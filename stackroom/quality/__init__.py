"""Data quality checks and audits: the daily quality gate, constraint checks, profiling and batch reconciliation."""
