"""Approximate aggregations using mergeable sketches of bounded size."""
