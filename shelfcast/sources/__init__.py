"""Input readers and storage for tables, files and intermediate results."""
