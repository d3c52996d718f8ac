"""Readers and writers for tables, CSV dumps and JSON archives, plus filesystem utilities."""
