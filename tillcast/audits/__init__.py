"""Data quality reports on missing, duplicate and inconsistent data."""
