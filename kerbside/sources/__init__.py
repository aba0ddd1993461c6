"""Data I/O: table schemas, trip files, prediction text files and shared storage."""
