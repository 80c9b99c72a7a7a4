"""Record linkage and entity resolution for customers and locations."""
