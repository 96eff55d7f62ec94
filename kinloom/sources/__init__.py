"""Readers and writers for tables, files, zones and databases."""
