"""Operators that prepare training text: cleaning, deduplication, scoring and mixing of documents."""
