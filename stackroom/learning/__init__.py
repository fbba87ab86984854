"""Models trained on ratings, reading behaviour and text."""
