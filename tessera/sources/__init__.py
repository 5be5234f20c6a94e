"""Readers and writers: declared table schemas, delimited files and the trade store."""
