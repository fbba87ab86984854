"""The warehouse layer: staging tables, the four entity tables, and their load and upsert strategies."""
