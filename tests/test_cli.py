"""Tests for settings files and the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from buyerscope import Settings
from buyerscope.catalog import JOBS
from buyerscope.cli import main
from buyerscope.errors import ConfigurationError
from tests.compare import sorted_rows
from tests.datasets import FOUR_CUSTOMERS, Request, recency_model, stored, write_tables


def write_settings_file(directory, text):
    path = directory / "settings.toml"
    path.write_text(text)
    return str(path)


@pytest.fixture
def data_dir(spark, tmp_path):
    models = [stored(date(2024, 1, 1), recency_model(0, 500))]
    requests = [Request(1, recency=400)]
    return write_tables(
        tmp_path,
        purchases=FOUR_CUSTOMERS,
        stored_models=models,
        score_requests=requests,
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = write_settings_file(
        tmp_path, "strict = true\n[rules]\nlast_day = 2025-06-30\nmin_price = 1"
    )
    settings = Settings.from_toml(path)
    assert (settings.strict, settings.as_of, settings.rules.min_price) == (
        True,
        date(2025, 6, 30),
        1,
    )
    assert (settings.rules.max_price, settings.fit) == (5000, Settings().fit)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[fit]\nsed = 1", "unknown setting 'sed'"),
        ("[rules]\nlast_day = 'soon'", "wrong type"),
        ("[fit]\nclusters = 0", "positive"),
        ("cutoff = 2024-07-15", "first day"),
        ("strict =", "cannot read"),
    ],
)
def test_invalid_settings_raise_configuration_error(tmp_path, text, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        Settings.from_toml(write_settings_file(tmp_path, text))


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert job_names == list(JOBS)


def test_run_passes_settings_and_options_and_writes_result(data_dir, tmp_path):
    settings_path = write_settings_file(tmp_path, "[rules]\nlast_day = 2025-01-10")
    arguments = [
        "--output",
        str(tmp_path),
        "--settings",
        settings_path,
        "--option",
        "top=1",
    ]
    assert main(["run", "top_customers_per_segment", data_dir, *arguments]) == 0
    result = pq.read_table(
        tmp_path / "top_customers_per_segment_result",
        columns=["cluster", "customer_id", "recency"],
    )
    assert sorted_rows(result) == [(0, "1", 34), (1, "2", 740)]


def test_predict_writes_classified_rows(data_dir, tmp_path):
    model_path = f"{data_dir}/stored_models.parquet"
    requests_path = f"{data_dir}/score_requests.parquet"
    assert main(["predict", model_path, requests_path, str(tmp_path)]) == 0
    assert sorted_rows(
        pq.read_table(tmp_path / "classified", columns=["cluster", "status"])
    ) == [(1, "scored")]


@pytest.mark.parametrize(
    ("job", "arguments", "complaint"),
    [
        ("segment_everyone", [], "no job"),
        ("rfm_features", ["--option", "top=3"], "no option top"),
        ("rfm_features", ["--strict"], "'duplicates' failed"),
    ],
)
def test_failures_print_error_and_exit_nonzero(
    spark, odd_dir, capsys, job, arguments, complaint
):
    assert main(["run", job, odd_dir, *arguments]) == 1
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("job", ["rfm_features", "stream_reactivations"])
def test_run_fails_on_missing_table(spark, tmp_path, capsys, job):
    assert main(["run", job, str(tmp_path)]) == 1
    assert f"no table at {tmp_path}/purchases.parquet" in capsys.readouterr().err
