"""Table readers, writers and storage."""
