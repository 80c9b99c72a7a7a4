"""Data marts derived from the warehouse for analytics."""
