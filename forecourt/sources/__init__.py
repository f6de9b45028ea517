"""I/O for input tables, the versioned store, CSV files and scratch space."""
