"""I/O for input tables, the store, CSV files, reports and models."""
