"""Reports on authors, books and readers. All take current rows, which may still contain duplicate IDs."""
