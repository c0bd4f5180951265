"""Warehouse models, report queries, audits and data-quality checks as DataFrame functions."""
