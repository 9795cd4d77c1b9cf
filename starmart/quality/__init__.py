"""Data quality checks for issues that the star schema build silently tolerates."""
