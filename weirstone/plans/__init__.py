"""End-to-end jobs, one package per subject area.

In each package, ``queries`` runs the jobs on a folder of Parquet tables and ``sql`` provides the DuckDB reference
queries used by the tests. The other modules take DataFrames and table names.
"""
