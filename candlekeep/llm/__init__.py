"""Operators for preparing large text corpora: filters, near-duplicates, tokenising, packing, archives and search."""
