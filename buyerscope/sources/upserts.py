"""A keyed table on plain Parquet with exactly-once upserts."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerscope.functions.sql import named_columns
from buyerscope.sources.files import join_path, exists, finished_folders
from buyerscope.sources.tables import create_small_table


class _Version(NamedTuple):
    """The table version written by one load. A generation starts with a full snapshot, followed by deltas."""

    generation: int
    number: int
    load: str

    @property
    def folder(self) -> str:
        return f"{self.generation:010d}/{self.number:010d}-{'changes' if self.number else 'full'}-{self.load}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each load writes a delta to its own folder, and reads return the latest row per key.

    A load is committed once Spark writes the success marker to its folder. Partial writes are therefore never
    visible, and folders that a reader may be using are never modified. After ``compact_after`` deltas, the next load
    compacts the table into a full snapshot that starts a new generation. Reads and writes list only the current
    generation, so their cost does not grow with the table's history. Assumes non-null keys and a single writer.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType
    compact_after: int = 8

    def applied_loads(self) -> list[str]:
        """Return the names of all committed loads, in commit order. This lists the folders of every generation."""
        return [
            version.load
            for generation in range(self._generations())
            for version in self._versions(generation)
        ]

    def recent_loads(self) -> list[str]:
        """Return the names of the loads in the current generation, most recent last."""
        return [version.load for version in self._current()]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose key is in ``keys``."""
        return self._merged(self._current(), keys)

    def upsert(self, load_name: str, rows: DataFrame) -> bool:
        """Insert or replace ``rows``, which must be unique by key. Skips a load already in the current generation.

        Returns whether the load was applied by this call.
        """
        if not re.fullmatch(r"[\w.-]+", load_name, re.ASCII):
            raise ValueError(
                f"a load's name may hold only letters, digits, '_', '.' and '-', not {load_name!r}"
            )
        current_versions = self._current()
        if any(version.load == load_name for version in current_versions):
            return False
        version = _Version(
            current_versions[0].generation if current_versions else 0,
            len(current_versions),
            load_name,
        )

        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        versioned_df = rows.selectExpr(*casts, f"{version.number}L AS _version")
        if version.number > self.compact_after:
            version = _Version(version.generation + 1, 0, load_name)
            merged_df = self._newest(
                self._scan(current_versions).unionByName(versioned_df)
            )
            versioned_df = merged_df.selectExpr(*self.schema.names, "0L AS _version")
        writer = versioned_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(join_path(self.path, version.folder))
        return True

    def _generations(self) -> int:
        """Count the generations started so far. They are numbered consecutively, which allows a binary search."""

        def is_missing(generation: int) -> bool:
            return not exists(self.spark, join_path(self.path, f"{generation:010d}"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(upper_bound), False, key=is_missing)

    def _current(self) -> list[_Version]:
        return next(
            filter(None, map(self._versions, reversed(range(self._generations())))), []
        )

    def _versions(self, generation: int) -> list[_Version]:
        folders = finished_folders(
            self.spark, join_path(self.path, f"{generation:010d}")
        )
        return [
            _Version(generation, number, folder.split("-", 2)[2])
            for number, folder in enumerate(folders)
        ]

    def _merged(
        self, versions: Sequence[_Version], keys: DataFrame | None
    ) -> DataFrame:
        """Merge the deltas into the snapshot.

        Only the deltas are aggregated. While they are small enough to broadcast, the snapshot is not shuffled.
        """
        if not versions:
            return create_small_table(self.spark, [], self.schema)
        df = self._scan(versions[:1], keys)
        if delta_versions := versions[1:]:
            delta_df = self._scan(delta_versions, keys)
            latest_df = self._newest(delta_df) if len(delta_versions) > 1 else delta_df
            df = df.join(delta_df, list(self.key), "left_anti").unionByName(
                latest_df, allowMissingColumns=True
            )
        return df.selectExpr(*self.schema.names)

    def _scan(
        self, versions: Sequence[_Version], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add("_version", "long")
        df = self.spark.read.schema(schema).parquet(
            *(join_path(self.path, version.folder) for version in versions)
        )
        return df if keys is None else df.join(keys, list(self.key), "left_semi")

    def _newest(self, rows: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"max_by({name}, _version)"
            for name in self.schema.names
            if name not in self.key
        }
        return rows.groupBy(*self.key).agg(*named_columns(**agg_exprs))
