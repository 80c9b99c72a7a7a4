"""Incremental table updates and change history."""
