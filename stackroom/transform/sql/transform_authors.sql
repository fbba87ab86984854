SELECT * FROM stored_authors
