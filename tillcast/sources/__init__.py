"""Readers and writers for tables, data lake directories, the weather API, the catalog and the database."""
