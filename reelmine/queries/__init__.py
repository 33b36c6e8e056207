"""Predefined queries over a data directory; see `reelmine.sources.tables` for its tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Intermediate output is
written to a new directory under `spark.checkpoint.dir`. Where a query can be expressed in SQL, the
sibling `_sql` module defines the DuckDB equivalent under the query's name in uppercase.
"""
