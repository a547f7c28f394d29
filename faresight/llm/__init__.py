"""Operators for preparing language-model training text: counting, filtering, deduplicating, mixing and packing."""
