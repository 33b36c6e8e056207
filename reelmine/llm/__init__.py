"""Preparation of text corpora for language models: cleaning, deduplication, mixing and packing.

See `README.md` in this package for the operators. Nothing else in the library depends on them.
"""
