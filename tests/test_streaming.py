"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries, restarts and replays."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from buyerscope import Settings
from buyerscope.catalog import JOBS
from buyerscope.settings import StreamSettings
from buyerscope.sources.models import load_model
from buyerscope.streaming import purchases, requests
from buyerscope.streaming.runner import StreamJob
from tests.background import start_in_background
from tests.compare import assert_same_table, query, sorted_rows, get_reference_sql
from tests.datasets import (
    Purchase,
    Request,
    make_edge_case_tables,
    recency_model,
    stored,
    write_tables,
)

ONE_FILE_PER_BATCH = Settings(stream=StreamSettings(files_per_batch=1))
EXACT_STREAMS = [
    name for name in JOBS if name.startswith("stream_") and get_reference_sql(name)
]
MODELS = [stored(date(2024, 1, 1), recency_model(0, 100))]


def delete_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(scope="module")
def restarted_results(request, spark, tmp_path_factory):
    tables = make_edge_case_tables()
    stream_inputs = {name: tables.pop(name) for name in ("purchases", "score_requests")}

    def run_with_restart(job_name):
        data_dir = tmp_path_factory.mktemp(f"{job_name}_in")
        output_dir = tmp_path_factory.mktemp(f"{job_name}_out")
        write_tables(
            data_dir,
            **tables,
            **{table: rows[::2] for table, rows in stream_inputs.items()},
        )
        JOBS[job_name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
        delete_last_commit(output_dir)
        write_tables(
            data_dir, **{table: rows[1::2] for table, rows in stream_inputs.items()}
        )
        return JOBS[job_name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH).toArrow()

    yield from start_in_background(request, run_with_restart)


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_restart_with_replayed_batch_is_exactly_once(restarted_results, odd_dir, name):
    assert_same_table(
        restarted_results[name].result(), query(odd_dir, get_reference_sql(name))
    )


def test_backlog_is_processed_in_micro_batches_and_compacted(spark, tmp_path):
    for purchase_id in (1, 2, 1, 3):
        write_tables(tmp_path, purchases=[Purchase(purchase_id)])
    settings = Settings(stream=StreamSettings(files_per_batch=1, compact_after=2))
    daily_quality_df = purchases.stream_quality_monitor(
        spark, tmp_path, tmp_path, settings
    )

    assert daily_quality_df.select("row_count", "duplicates").collect() == [(4, 1)]
    load_types = [
        folder.name.split("-")[1]
        for folder in sorted(tmp_path.glob("daily_quality/*/*"))
    ]
    assert load_types == ["full", "changes", "changes", "full"]


def test_late_arriving_purchase_retracts_reactivation(spark, tmp_path):
    write_tables(
        tmp_path,
        purchases=[
            Purchase(1, txn_date=date(2024, 1, 1)),
            Purchase(2, txn_date=date(2024, 10, 1)),
        ],
    )
    reactivations_df = purchases.stream_reactivations(spark, tmp_path, tmp_path / "out")
    assert reactivations_df.collect() == [
        ("A", date(2024, 10, 1), date(2024, 1, 1), 274)
    ]

    write_tables(tmp_path, purchases=[Purchase(3, txn_date=date(2024, 5, 1))])
    assert (
        purchases.stream_reactivations(spark, tmp_path, tmp_path / "out").collect()
        == []
    )


def test_invalid_purchases_are_quarantined_with_reason(spark, tmp_path):
    invalid_row = Purchase(2, units_purchased=0)
    purchases.stream_ingest_purchases(
        spark, write_tables(tmp_path, purchases=[Purchase(1), invalid_row]), tmp_path
    )
    assert sorted_rows(pq.read_table(tmp_path / "streamed_rejects")) == [
        (*invalid_row, "units_range")
    ]


def test_invalid_requests_are_quarantined_with_reason(spark, tmp_path):
    invalid_row = Request(2, monetary=math.inf)
    data_dir = write_tables(
        tmp_path, score_requests=[Request(1), invalid_row], stored_models=MODELS
    )
    requests.stream_predict_segment(spark, data_dir, tmp_path)
    assert sorted_rows(pq.read_table(tmp_path / "rejected_requests")) == [
        (*invalid_row, "unusable_monetary")
    ]


def test_streaming_centers_are_running_means_of_deduplicated_requests(spark, tmp_path):
    settings = Settings(stream=StreamSettings(prior_weight=1, decay=1))
    write_tables(
        tmp_path,
        score_requests=[Request(1, recency=4), Request(2, recency=None)],
        stored_models=MODELS,
    )
    requests.stream_update_centers(spark, tmp_path, tmp_path / "out", settings)
    delete_last_commit(tmp_path / "out")
    write_tables(
        tmp_path, score_requests=[Request(1, recency=4), Request(3, recency=5)]
    )
    result = requests.stream_update_centers(spark, tmp_path, tmp_path / "out", settings)

    assert result.select(
        "request_count", "center_recency", "center_shift"
    ).collect() == [(2, 3, 3), (0, 100, 0)]
    assert load_model(spark, str(tmp_path / "out" / "segment_model")).centers[
        0
    ] == approx((3, 0, 0, 0, 0))


def test_query_failure_stops_other_queries(spark, tmp_path):
    stream_settings = StreamSettings(trigger_interval="1 second")
    job = StreamJob(
        spark,
        write_tables(tmp_path, purchases=[Purchase(1)]),
        tmp_path,
        stream_settings,
    )
    job.append(job.source("purchases"), "sound")
    job.append(
        job.source("purchases").selectExpr("1 / (purchase_id - 1) AS broken"), "broken"
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        job.run()
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
