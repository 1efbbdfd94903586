"""Predefined queries over a directory of Parquet tables.

Each takes a SparkSession and that directory, and returns a DataFrame. Queries that write data also
take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with reference implementations in plain DuckDB SQL, which
are not designed to scale. The tests check the queries against those references.
"""
