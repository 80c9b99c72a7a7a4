"""Reports and analyst tables for campaign, customer and transaction data."""
