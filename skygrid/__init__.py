"""Partitioning, grid indexing and rectangle queries for point catalogues on Spark."""
