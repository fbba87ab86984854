"""Data sources and sinks: the raw archive, landing zone CSV files, exports and external databases."""
