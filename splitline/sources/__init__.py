"""Readers and writers for working tables, raw exports, correction logs and stored results."""
