"""I/O for source files, catalog tables, local tables and the shared working directory."""
