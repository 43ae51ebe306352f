"""Readers for raw book tables, header lines and SQLite book files."""
