"""Predefined queries that each run one job over a directory of stored tables and return the result.

Every query takes ``(spark, data_dir)``. Where the result can be expressed in plain SQL, an equivalent
DuckDB statement is defined next to the query, and the tests compare the two.
"""
