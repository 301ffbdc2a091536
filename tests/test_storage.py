"""Tests for sinks, the shared scratch directory and idempotent upserts."""

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from buyerscope.errors import ConfigurationError
from buyerscope.sources import files, upserts
from buyerscope.sources.scratch import (
    resolve_output_folder,
    get_checkpoint_folder,
    workspace,
)
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import create_small_table
from buyerscope.sources.upserts import UpsertTable
from tests.compare import sorted_rows
from tests.datasets import EDGE_CASE_STRINGS

SCHEMA = "id int, note string"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark,
        str(tmp_path / "notes"),
        ["id"],
        StructType.fromDDL(SCHEMA),
        compact_after=2,
    )


def upsert(table, load_id, *rows):
    return table.upsert(load_id, create_small_table(table.spark, rows, SCHEMA))


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("unrelated")
    write_table(spark.range(5), tmp_path, "numbers")
    assert write_table(spark.range(2), tmp_path, "numbers").count() == 2
    assert (tmp_path / "keep.txt").exists()


def test_csv_roundtrip_preserves_edge_case_strings_and_float_precision(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "a\r\nb",
        "a\rb",
        '"',
        '""',
        "#1",
        "null",
        "NaN",
        "\ttab",
        "x" * 50_000,
    ]
    rows = [(n, text, n / 7 if n else None) for n, text in enumerate(texts)]
    df = create_small_table(spark, rows, f"{SCHEMA}, part double")
    assert sorted_rows(
        write_table(df, tmp_path, "notes", file_format="csv")
    ) == sorted_rows(df)


def test_default_output_folders_are_unique_and_under_checkpoint_folder(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second
    assert first.startswith(get_checkpoint_folder(spark))


def test_non_local_master_requires_checkpoint_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_compaction_keeps_latest_row_per_key(table, tmp_path):
    assert table.read().count() == 0
    expected = {}
    for load in range(5):
        changes = {0: f"load {load}", load + 1: "new", load: None}
        upsert(table, f"load-{load}", *changes.items())
        expected |= changes
        assert sorted_rows(table.read()) == sorted(expected.items())
    folders_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders_read == {"0000000000-full-load-3", "0000000001-changes-load-4"}


def test_upsert_lists_only_current_generation(table, tmp_path, monkeypatch):
    listed_folders = []

    def spy_finished_folders(spark, parent):
        listed_folders.extend(folders := files.finished_folders(spark, parent))
        return folders

    monkeypatch.setattr(upserts, "finished_folders", spy_finished_folders)
    for load in range(10):
        listed_folders.clear()
        upsert(table, f"load-{load}", (load % 4, str(load)))
        assert len(listed_folders) <= table.compact_after + 1
    assert len(table.applied_loads()) == 10

    max(tmp_path.glob("notes/*/*-full-*/_SUCCESS")).unlink()
    assert sorted_rows(
        table.read(create_small_table(table.spark, [(0,), (1,), (7,)], "id int"))
    ) == [(0, "8"), (1, "5")]


def test_workspace_cleans_up_its_tables_on_failure(spark):
    with pytest.raises(RuntimeError), workspace(spark) as materialize:
        (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        raise RuntimeError
    assert not files.exists(spark, file_path) and files.exists(
        spark, get_checkpoint_folder(spark)
    )


def test_upsert_is_idempotent_per_load_id(table):
    assert upsert(table, "first", (1, "a")) and upsert(table, "second", (1, "b"))
    assert not upsert(table, "first", (1, "again"))
    assert table.applied_loads() == ["first", "second"]
    assert table.read().collect() == [(1, "b")]


def test_uncommitted_load_is_ignored_and_can_be_retried(table, tmp_path):
    upsert(table, "first", (1, "a"))
    upsert(table, "second", (1, "lost"), (2, "lost"))
    next(tmp_path.glob("notes/*/*second/_SUCCESS")).unlink()
    assert table.read().collect() == [(1, "a")]
    assert upsert(table, "second", (1, "b"))
    assert table.read().collect() == [(1, "b")]


def test_upsert_rejects_path_traversal_in_load_id(table):
    with pytest.raises(ValueError, match="name"):
        upsert(table, "x/../../elsewhere", (1, "a"))
