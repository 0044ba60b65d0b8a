"""I/O for source extracts, the landing folder, databases and stored tables."""
