"""Text corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package.
"""
