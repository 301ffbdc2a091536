"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buyerscope.sources.tables import create_small_table

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "document words spans label score size node part leaks lot set doc_key bytes at lines position".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a reproducible string of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}z" for _ in range(num_words))


def make_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions and quoting bugs."""
    extra_columns = {
        name: lit("clutter") for name in [*CONFLICTING_COLUMNS, "odd name.x"]
    }
    return (
        create_small_table(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(3)
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
