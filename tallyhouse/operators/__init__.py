"""Table-agnostic DataFrame transformations that stay distributed even when keys are heavily skewed."""
