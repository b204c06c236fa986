"""Operators for preparing text corpora: sharding, archives, scoring, extraction, cleaning, tokens and search."""
