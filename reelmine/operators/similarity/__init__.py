"""Overlap and Jaccard similarity between sets represented as `set_id, member` rows."""
