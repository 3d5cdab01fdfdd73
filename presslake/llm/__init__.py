"""Operators that prepare text for training language models: filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this package.
"""
