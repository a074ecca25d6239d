"""Predefined queries over a directory of exported tables, each called as ``query(spark, data_dir)``.

Queries that depend on the current date take a ``period``. Queries that build a table write it to the store at
``store_dir`` (by default a new store in the work directory) and return the stored table.

Each module has a matching ``*_sql`` module with a DuckDB SQL reference implementation, written for clarity
rather than speed. The tests compare the two.
"""
