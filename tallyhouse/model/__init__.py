"""The bank's data model: sources, the five warehouse tables, and source-to-target mappings."""
