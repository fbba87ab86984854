"""End-to-end jobs that orchestrate steps from the other packages. A scheduler runs one of these per day."""
