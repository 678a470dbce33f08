"""Text corpus preprocessing for language models: archives, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package.
"""
