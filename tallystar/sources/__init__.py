"""Data sources and sinks: landing zones, table directories, databases and scratch storage."""
