"""Readers and writers for input tables, delimited files and stored results."""
