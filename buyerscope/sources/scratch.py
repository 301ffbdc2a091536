"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so that they outlive executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from buyerscope.errors import ConfigurationError
from buyerscope.session import runs_locally
from buyerscope.sources.files import join_path, temporary_folder
from buyerscope.sources.sinks import write_table

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if not folder:
        if not runs_locally(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="buyerscope-")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        str(output)
        if output
        else join_path(get_checkpoint_folder(spark), f"buyerscope-{uuid.uuid4().hex}")
    )


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, so that every later pass sees the same rows in the same partitions."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Like :func:`pin`, but write Parquet, for large tables that benefit from column pruning or filter pushdown."""
    return write_table(
        df, resolve_output_folder(df.sparkSession), name, partition_by=partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back.

    The tables are deleted on exit. A result needed afterwards must be checkpointed or written elsewhere before then.
    """
    step_counter = count()
    with temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        yield lambda df: write_table(df, folder, f"step-{next(step_counter)}")
