"""Streaming jobs over incoming scoring requests. Each returns its output table as of the end of the stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.types import StructType

from buyerscope.functions.sql import is_finite, named_columns, share_of
from buyerscope.model import MODEL_FEATURES, SegmentModel
from buyerscope.operators.clustering.online import (
    TRACKED_CENTERS_SCHEMA,
    TrackedCenter,
    update_centers,
    init_tracked_centers,
)
from buyerscope.operators.quality import filter_invalid_rows
from buyerscope.operators.scoring import scorable_predicate, with_segment
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.files import join_path
from buyerscope.sources.models import latest_model, save_successor
from buyerscope.sources.tables import create_small_table
from buyerscope.sources.upserts import UpsertTable
from buyerscope.streaming.runner import StreamJob, deduplicate_stream

# Windows are aligned to the Unix epoch, 1970-01-01, which was a Thursday.
_DAYS_TO_MONDAY = "4 days"


def _score_requests(job: StreamJob, model: SegmentModel) -> DataFrame:
    """Return the valid requests, including duplicates, with ``cluster`` and ``distance`` columns added."""
    return with_segment(
        job.source("score_requests").filter(scorable_predicate()),
        model,
        distance="distance",
    )


def stream_predict_segment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append one prediction per valid request to ``predictions``, and invalid requests to ``rejected_requests``."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    scored_df = _score_requests(job, Dataset(spark, data_dir, settings).model)
    predictions_df = scored_df.selectExpr(
        "request_id", "customer_id", "cluster", "distance"
    )
    read_output = job.append(
        deduplicate_stream(predictions_df, "request_id"), "predictions"
    )
    checks = {f"unusable_{feature}": is_finite(feature) for feature in MODEL_FEATURES}
    job.append(
        filter_invalid_rows(job.source("score_requests"), checks), "rejected_requests"
    )
    job.run()
    return read_output()


def stream_latest_segment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the segment of each customer's latest valid request, by event time, into ``latest_segments``."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    latest_df = (
        _score_requests(job, Dataset(spark, data_dir, settings).model)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*named_columns(newest="max(struct(requested_at, request_id, cluster))"))
        .selectExpr(
            "customer_id", "newest.request_id", "newest.requested_at", "newest.cluster"
        )
    )
    read_output = job.upsert(latest_df, "latest_segments", ["customer_id"])
    job.run()
    return read_output()


def stream_segment_mix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert request counts per segment into ``segment_mix``, over four-week sliding windows starting each Monday."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    scored_df = _score_requests(job, Dataset(spark, data_dir, settings).model)
    counts_df = (
        deduplicate_stream(
            scored_df.selectExpr("request_id", "requested_at", "cluster"), "request_id"
        )
        .groupBy(
            window("requested_at", "28 days", "7 days", _DAYS_TO_MONDAY), "cluster"
        )
        .agg(*named_columns(request_count="count(*)"))
        .selectExpr("date(window.start) AS window_start", "cluster", "request_count")
    )
    read_output = job.upsert(counts_df, "segment_mix", ["window_start", "cluster"])
    job.run()
    return read_output().selectExpr(
        "*", f"{share_of('request_count', 'window_start')} AS window_share"
    )


def stream_update_centers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the latest saved model's centers from valid requests, saving it after every micro-batch.

    The scaler and the cluster IDs stay fixed. The result has each cluster's cumulative request count, its center in
    original units, and ``center_shift``: the distance from the initially loaded center, in scaled units.
    """
    job = StreamJob(spark, data_dir, output, settings.stream)
    saved_on, base_model = latest_model(Dataset(spark, data_dir, settings).models)
    base_model = base_model.reordered()
    # Centers are only valid for the scaler they were computed with, so each newly saved model gets its own table.
    path = join_path(job.folder, f"tracked_centers/{saved_on}")
    table = UpsertTable(
        spark, path, ["cluster"], StructType.fromDDL(TRACKED_CENTERS_SCHEMA)
    )

    def load_centers() -> list[TrackedCenter]:
        tracked_centers = [
            TrackedCenter(*row) for row in sorted(table.read().collect())
        ]
        return tracked_centers or init_tracked_centers(base_model, settings.stream)

    def update_model(batch_df: DataFrame, load_name: str) -> None:
        updated_centers = update_centers(
            load_centers(), batch_df, base_model.scaler, settings.stream
        )
        # Upsert last: if the job stops between the two writes, the batch is replayed and saves the same model again.
        model = SegmentModel.of(
            base_model.scaler, (tracked.center for tracked in updated_centers)
        )
        save_successor(spark, model, job.folder, saved_on, settings.as_of)
        table.upsert(
            load_name,
            create_small_table(spark, updated_centers, table.schema).coalesce(1),
        )

    requests_df = (
        job.source("score_requests")
        .filter(scorable_predicate())
        .selectExpr("request_id", *MODEL_FEATURES)
    )
    job.for_each_load(
        deduplicate_stream(requests_df, "request_id"),
        "tracked_centers",
        table,
        update_model,
    )
    job.run()

    rows = [
        (
            cluster,
            count,
            *base_model.scaler.unscale(center),
            math.dist(center, base_model.centers[cluster]),
        )
        for cluster, center, _, count in load_centers()
    ]
    center_fields = ", ".join(f"center_{feature} double" for feature in MODEL_FEATURES)
    return create_small_table(
        spark,
        rows,
        f"cluster int, request_count bigint, {center_fields}, center_shift double",
    )
