"""Machine learning jobs on warehouse data: scoring, segmentation, imputation and forecasting."""
