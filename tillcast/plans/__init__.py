"""Batch jobs that move data from source files through the raw, silver and gold layers to the serving table."""
