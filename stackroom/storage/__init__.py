"""Atomic publishing and catalog registration of Spark output directories."""
