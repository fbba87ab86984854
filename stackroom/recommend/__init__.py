"""Rule-based and count-based recommendations. See `stackroom.learning` for model-based recommendations."""
