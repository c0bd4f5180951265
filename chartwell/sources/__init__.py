"""Readers for landed tables and CSV files, and table writers."""
