"""Readers and writers for rating files, catalogs, tables, models and reports."""
