"""Reports on how weather affects sales."""
