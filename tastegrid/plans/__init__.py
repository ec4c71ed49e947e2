"""End-to-end jobs that combine operators and write tables, models and reports."""
