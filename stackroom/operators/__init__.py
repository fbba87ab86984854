"""Reusable, skew-resistant DataFrame operators that never require all rows for a key in a single task."""
