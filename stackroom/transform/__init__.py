"""Transform raw records into cleaned, current records in the processed zone."""
