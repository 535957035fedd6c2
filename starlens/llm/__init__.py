"""Operators for preparing language-model training text: archives, filters, deduplication, mixing and tokens."""
