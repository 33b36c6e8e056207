"""Readers and writers: Parquet tables, CSV files, raw lines, text reports and versioned tables."""
