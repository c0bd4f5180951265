"""Preparing text corpora for language-model training: filters, near duplicates, scoring, tokens, packing, shards."""
