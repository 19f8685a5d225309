"""Data quality checks for corrupt, duplicate and missing data in each layer."""
