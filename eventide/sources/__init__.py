"""Table readers, line parsers and file and topic sources."""
