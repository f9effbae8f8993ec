"""Readers for landed files: the landing tables, CSV files and JSON documents."""
