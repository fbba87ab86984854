"""The six analytics tables: most reviewed, best rated and best overall authors and books per report window."""
