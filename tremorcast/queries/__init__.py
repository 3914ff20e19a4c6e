"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that write tables or models use a new workspace inside the cluster's shared folder.
Where a result can be expressed in SQL, a `..._SQL` constant next to the query provides an
independent DuckDB reference implementation, and the tests compare the two.
"""
