"""Jobs that perform file I/O: they read trips from a path, or persist models and tables in a folder."""
