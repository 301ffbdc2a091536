"""Incrementally ingest new rows from a growing table without rereading processed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buyerscope.sources.files import join_path, finished_folders
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import create_small_table
from buyerscope.sources.upserts import UpsertTable


def ingest_new_rows(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    folder: str,
    partition_by: str,
) -> dict[str, DataFrame]:
    """Write transformed rows whose ``key`` has not been ingested yet. Return all batches by name, oldest first.

    Only new or modified files in ``source`` are read. Files are marked as processed after their rows are written. If
    the job fails between those steps, the retry rereads the files and the anti-join on ``key`` prevents duplicates.
    """
    spark = source.sparkSession
    batch_dir = join_path(folder, "arrivals")
    schema = transform(source).schema
    batch_names = finished_folders(spark, batch_dir)
    batches = {
        name: spark.read.schema(schema).parquet(join_path(batch_dir, name))
        for name in batch_names
    }

    modified_expr = "unix_micros(_metadata.file_modification_time) AS modified"
    files = source.selectExpr(
        "_metadata.file_path", "_metadata.file_size", modified_expr
    ).distinct()
    processed_files = UpsertTable(
        spark, join_path(folder, "arrived_files"), ["file_path"], files.schema
    )
    pending_files = files.join(
        processed_files.read(), files.columns, "left_anti"
    ).collect()
    if pending_files:
        rows = transform(
            source.filter(
                col("_metadata.file_path").isin(
                    [file.file_path for file in pending_files]
                )
            )
        )
        if batches:
            reader = spark.read.schema(rows.select(key).schema).option(
                "recursiveFileLookup", "true"
            )
            rows = rows.join(
                reader.parquet(*(join_path(batch_dir, name) for name in batches)),
                key,
                "left_anti",
            )
        name = f"{len(batches):06d}"
        batches[name] = write_table(rows, batch_dir, name, partition_by=partition_by)
        processed_files.upsert(
            name, create_small_table(spark, pending_files, files.schema).coalesce(1)
        )
    return batches
