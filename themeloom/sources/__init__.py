"""I/O for text file directories, tables, reports and scratch storage."""
