"""Sources, sinks and triggers shared by all streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buyerscope.errors import TableNotFoundError
from buyerscope.session import runs_locally
from buyerscope.settings import DEFAULTS, StreamSettings
from buyerscope.sources.files import join_path, escape_glob, exists
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.scratch import resolve_output_folder
from buyerscope.sources.tables import table_path
from buyerscope.sources.upserts import UpsertTable

# State grows with the number of distinct IDs, so use RocksDB to keep it on executor disk rather than on the heap.
_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how late its duplicates arrive. Only the keys are held in the state store.

    Streaming deduplication has no map-side step, so a heavily redelivered row would cause skew by sending all its
    duplicates to one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob:
    """Manages the streaming queries of one job. Register its sinks, then call :meth:`run`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        settings: StreamSettings = DEFAULTS.stream,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output)
        self._data_dir = data_dir
        self._settings = settings
        self._sinks: dict[str, DataStreamWriter] = {}

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a stream, with its declared schema."""
        if not exists(self.spark, path := table_path(self._data_dir, table_name)):
            raise TableNotFoundError(path)
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).options(
            maxFilesPerTrigger=self._settings.files_per_batch
        )
        # By default, Spark skips a late file whose timestamp is more than a week older than the newest file's.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a folder; a glob also matches a single-file table.
        return reader.parquet(
            join_path(escape_glob(self._data_dir), f"{{{table_name}.parquet}}")
        )

    def append(self, stream_df: DataFrame, name: str) -> Callable[[], DataFrame]:
        """Register a sink that appends rows to a Parquet table exactly once. Returns a function to read the table."""
        path = join_path(self.folder, name)
        self._sinks[name] = stream_df.writeStream.format("parquet").option("path", path)
        return lambda: self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(
        self, agg_df: DataFrame, name: str, key: Sequence[str]
    ) -> Callable[[], DataFrame]:
        """Register a sink that upserts a streaming aggregate's changed rows. Returns a function to read the table."""
        table = UpsertTable(
            self.spark,
            join_path(self.folder, name),
            key,
            agg_df.schema,
            self._settings.compact_after,
        )
        self.for_each_load(
            agg_df,
            name,
            table,
            lambda batch_df, load_name: table.upsert(load_name, batch_df),
        )
        return table.read

    def for_each_load(
        self,
        stream_df: DataFrame,
        name: str,
        table: UpsertTable,
        handler: Callable[[DataFrame, str], object],
    ) -> None:
        """Call ``handler`` with each micro-batch and its load name, skipping batches already committed to ``table``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = f"batch-{batch_id}"
            if load_name in table.recent_loads():
                # A replayed batch must still be computed, or Spark would not commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(batch_df, load_name)

        self._sinks[name] = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )

    def run(self) -> None:
        """Process all available files or, if a trigger interval is set, run until any query is stopped."""
        interval = self._settings.trigger_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with _state_defaults(self.spark):
                for name, sink in self._sinks.items():
                    checkpoint = join_path(self.folder, f"checkpoints/{name}")
                    queries.append(
                        sink.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            # Poll each query in turn so that a failure is raised while the other queries are still running.
            should_stop = any if interval else all
            while not should_stop([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy the session config when they start."""
    config = dict(_STATE_CONFIG)
    if runs_locally(spark):
        # Each shuffle partition opens its own state store, and adaptive query execution cannot coalesce them.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in config if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, config[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
