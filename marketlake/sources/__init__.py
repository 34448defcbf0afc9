"""Schema definitions and table I/O for the jobs."""
