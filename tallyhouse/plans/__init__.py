"""Jobs and reports, with one package per domain.

In each package, ``queries`` runs the jobs on a directory of Parquet tables, and ``sql`` defines the
equivalent DuckDB reference queries that the tests compare against.
"""
