"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, make_valid_utf8

from buyerscope.session import shuffle_partitions
from buyerscope.sources.tables import read_parquet, table_path

_MAX_BROADCAST_KEYS = 1_000_000
_DOCUMENTS_PER_FILE = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with all of its columns."""
    return read_parquet(spark, table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    return (
        unique_column_name(rows, f"{name}_")
        if name in map(str.lower, rows.columns)
        else name
    )


def evaluate_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns in order, evaluating each once per row no matter how often later expressions reference it.

    Catalyst inlines a projected expression into the filters and lambdas that reference it, which would re-tokenize a
    text for each of its words. It never inlines the output of a generator.
    """
    for name, expression in expressions.items():
        rows = rows.withColumn(name, expr(f"explode(array({expression}))"))
    return rows


def with_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects a materialized table of a few numeric columns."""
    return broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df


def coalesce_for_corpus(rows: DataFrame, n_documents: int) -> DataFrame:
    """Reduce the partition count if the session is configured for a corpus far larger than ``n_documents``.

    Each partition is written as one file, and each file costs several file system calls regardless of its size.
    """
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_documents // _DOCUMENTS_PER_FILE
    )
    return (
        rows.repartition(n_partitions)
        if 4 * n_partitions < shuffle_partitions(spark)
        else rows
    )


def get_consistent_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping values other than 0 and 1 and ids with conflicting labels."""
    typed_df = labels_df.select("doc_id", col(column).cast("int").alias("label"))
    by_doc = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    return (
        by_doc.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
        .drop("most")
    )
