"""Turn a web corpus into training data for language models. Nothing else in Stackroom depends on this package."""
