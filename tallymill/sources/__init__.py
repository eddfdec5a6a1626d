"""Readers for tables, text files, delimited files and in-memory records."""
