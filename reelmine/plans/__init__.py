"""Shared query plan helpers: staging, skew-safe joins, global ordering and sparse products."""
