"""Warehouse load, maintenance and export jobs."""
