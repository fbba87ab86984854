"""A book-review warehouse on Spark: ingestion, upserts, data quality checks, analytics and recommendations."""

__version__ = "0.1.0"
