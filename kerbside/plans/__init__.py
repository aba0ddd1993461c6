"""Predefined queries over a directory of tables.

Each takes a SparkSession and the directory, and returns a DataFrame. Queries that write data also
take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules hold equivalent DuckDB SQL queries, used as reference implementations in tests.
"""
