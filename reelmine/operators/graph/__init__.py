"""Operators on undirected, unweighted graphs.

A graph is a table of distinct `src, dst` edges between bigint vertices, with `src < dst`. Most
operators read it several times, so it should be materialized, like the output of `corating_graph`.
A partition is a table of `id, community`, with each community labeled by its smallest vertex id.
"""
