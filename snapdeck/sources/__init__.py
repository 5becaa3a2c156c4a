"""Reading source tables and writing the stored tables."""
