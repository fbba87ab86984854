"""Record history: validity periods, change logs and as-of joins."""
