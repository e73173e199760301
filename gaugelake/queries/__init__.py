"""Built-in queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Reports are read-only. Jobs that modify tables run on a temporary lake in the shared scratch
directory and return what they wrote, leaving the data directory unchanged.

The ``*_SQL`` constant after a query is its reference implementation in DuckDB SQL over the same
datasets. The tests compare each query's result against it.
"""
