"""Readers and writers: input tables, the table store and CSV extracts."""
