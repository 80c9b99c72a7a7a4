"""Data quality checks for the sources and the warehouse, run before and after a load."""
