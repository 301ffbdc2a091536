"""Tests that incremental jobs recover from interruption and are idempotent."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from buyerscope.catalog import JOBS
from buyerscope.operators.journeys import LINE_COLUMNS
from buyerscope.plans import incremental
from tests.background import start_in_background
from tests.compare import assert_same_table, query, sorted_rows, get_reference_sql
from tests.datasets import Purchase, recency_model, stored, write_tables

SPRING = datetime(2024, 5, 1)
AUTUMN = datetime(2024, 11, 1)

PURCHASES = [
    Purchase(1, "B", date(2024, 2, 1), booked_at=SPRING),
    Purchase(2, "B", date(2024, 4, 1), booked_at=SPRING),
    Purchase(3, "D", date(2024, 4, 1), booked_at=SPRING),
    Purchase(4, "B", date(2024, 3, 1), booked_at=AUTUMN),
    Purchase(5, "A", date(2023, 1, 1), booked_at=AUTUMN),
    Purchase(6, "D", date(2024, 11, 1), booked_at=AUTUMN),
]
APPENDED = [
    Purchase(7, "C", date(2024, 3, 1), booked_at=SPRING),
    Purchase(8, "B", date(2024, 1, 1), booked_at=AUTUMN),
]
INCREMENTAL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == incremental.__name__
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    models = [stored(date(2024, 1, 1), recency_model(60, 300))]
    return write_tables(
        tmp_path_factory.mktemp("loads"),
        purchases=PURCHASES + PURCHASES[:2],
        stored_models=models,
    )


@pytest.fixture(scope="module")
def resumed_results(request, spark, data_dir, tmp_path_factory):
    def interrupt_resume_and_rerun(name):
        output_dir = tmp_path_factory.mktemp(name)
        JOBS[name](spark, data_dir, output_dir)
        max(output_dir.glob("*/*/*/_SUCCESS")).unlink()
        resumed = JOBS[name](spark, data_dir, output_dir).toArrow()
        files = sorted(output_dir.rglob("*.parquet"))
        rerun = JOBS[name](spark, data_dir, output_dir).toArrow()
        return resumed, rerun, files == sorted(output_dir.rglob("*.parquet"))

    yield from start_in_background(request, interrupt_resume_and_rerun)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_interrupted_merge_resumes_and_is_idempotent(resumed_results, data_dir, name):
    resumed, rerun, files_unchanged = resumed_results[name].result()
    assert_same_table(resumed, query(data_dir, get_reference_sql(name)))
    assert_same_table(rerun, resumed)
    assert files_unchanged


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "customer_dimension_upsert",
            ["customer_id", "customer_dim_id", "change_type"],
            [("A", 3002, "inserted"), ("B", 3000, "updated"), ("D", 3001, "unchanged")],
        ),
        (
            "late_rows_journey_repair",
            [
                "purchase_id",
                "purchase_number",
                "days_since_last_purchase",
                "change_type",
            ],
            [
                (1, 1, None, "unchanged"),
                (2, 3, 31, "updated"),
                (3, 1, None, "unchanged"),
            ]
            + [
                (4, 2, 29, "inserted"),
                (5, 1, None, "inserted"),
                (6, 2, 214, "inserted"),
            ],
        ),
    ],
)
def test_changes_match_hand_computed_values(resumed_results, name, columns, expected):
    assert sorted_rows(resumed_results[name].result()[0].select(columns)) == expected


@pytest.fixture(scope="module")
def grown_results(request, spark, tmp_path_factory):
    def run_append_and_rerun_twice(name):
        input_dir = tmp_path_factory.mktemp(f"{name}_in")
        output_dir = tmp_path_factory.mktemp(f"{name}_out")
        write_tables(
            input_dir,
            purchases=PURCHASES,
            stored_models=[stored(date(2024, 1, 1), recency_model(60, 300))],
        )
        JOBS[name](spark, input_dir, output_dir)
        write_tables(input_dir, purchases=[*APPENDED, PURCHASES[0]])
        merged = JOBS[name](spark, input_dir, output_dir).toArrow()
        files = sorted(output_dir.rglob("*.parquet"))
        assert_same_table(JOBS[name](spark, input_dir, output_dir), merged)
        assert files == sorted(output_dir.rglob("*.parquet"))
        return merged, query(input_dir, get_reference_sql(name)), files

    yield from start_in_background(request, run_append_and_rerun_twice)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_rerun_merges_rows_appended_to_processed_quarters(grown_results, name):
    merged, expected, files = grown_results[name].result()
    history_columns = {"customer_dim_id", "previous_cluster", "change_type"} & set(
        merged.column_names
    )
    assert_same_table(
        merged.drop_columns(list(history_columns)),
        expected.drop_columns(list(history_columns)),
    )
    if name == "customer_dimension_upsert":
        assert dict(sorted_rows(merged.select([0, 1]))) == {
            "B": 3000,
            "D": 3001,
            "A": 3002,
            "C": 3003,
        }
    if name == "late_rows_journey_repair":
        assert all(
            set(LINE_COLUMNS) <= set(pq.read_schema(file).names) for file in files
        )


def test_incremental_run_does_not_require_previously_loaded_purchases(
    spark, data_dir, tmp_path
):
    initial_dir = write_tables(tmp_path / "so_far", purchases=PURCHASES[:4])
    incremental.incremental_rfm_upsert(spark, initial_dir, tmp_path)
    last_quarter_dir = write_tables(tmp_path / "last quarter", purchases=PURCHASES[3:])
    result_df = incremental.incremental_rfm_upsert(spark, last_quarter_dir, tmp_path)
    assert_same_table(
        result_df, query(data_dir, get_reference_sql("incremental_rfm_upsert"))
    )
    load_ids = incremental.customer_totals_table(spark, tmp_path).applied_loads()
    assert load_ids == ["000000.2024-04-01", "000000.2024-10-01", "000001.2024-10-01"]


def test_subsequent_load_inserts_only_new_rows(spark, tmp_path):
    incremental.late_rows_journey_repair(
        spark, write_tables(tmp_path, purchases=PURCHASES[1:4]), tmp_path
    )
    write_tables(
        tmp_path, purchases=[Purchase(7, "B", date(2024, 3, 31), booked_at=AUTUMN)]
    )
    result_df = incremental.late_rows_journey_repair(spark, tmp_path, tmp_path)
    assert sorted_rows(
        result_df.select("purchase_id", "purchase_number", "change_type")
    ) == [
        (2, 3, "updated"),
        (3, 1, "unchanged"),
        (4, 1, "unchanged"),
        (7, 2, "inserted"),
    ]
