"""I/O for input tables, text files, output tables and scratch storage."""
