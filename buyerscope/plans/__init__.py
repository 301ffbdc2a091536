"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries.
"""
