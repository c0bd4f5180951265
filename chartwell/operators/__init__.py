"""Reusable DataFrame building blocks: ranking, aggregation, graphs and sets."""
