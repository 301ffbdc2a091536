"""Streaming jobs over incoming purchases. Each returns its output table as of the end of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.calendar import week_start
from buyerscope.functions.sql import named_columns
from buyerscope.operators.features import customer_features
from buyerscope.operators.journeys import LINE_COLUMNS, with_line_columns
from buyerscope.operators.quality import (
    filter_invalid_rows,
    purchase_checks,
    range_checks,
    sound_deliveries,
)
from buyerscope.operators.scoring import with_segment
from buyerscope.plans.dataset import Dataset
from buyerscope.settings import DEFAULTS, QualityRules, Settings
from buyerscope.sources.schemas import BUSINESS_COLUMNS
from buyerscope.streaming.runner import StreamJob, deduplicate_stream


def _read_valid_purchases(
    job: StreamJob, rules: QualityRules, *columns: str
) -> DataFrame:
    valid_df = sound_deliveries(job.source("purchases"), rules)
    return deduplicate_stream(
        valid_df.selectExpr("purchase_id", *columns), "purchase_id"
    )


def stream_ingest_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append deduplicated valid purchases to ``streamed_transactions`` and invalid ones to ``streamed_rejects``."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    valid_df = with_line_columns(
        _read_valid_purchases(job, settings.rules, *BUSINESS_COLUMNS)
    )
    read_output = job.append(
        valid_df.selectExpr("purchase_id", *LINE_COLUMNS), "streamed_transactions"
    )
    job.append(
        filter_invalid_rows(job.source("purchases"), purchase_checks(settings.rules)),
        "streamed_rejects",
    )
    job.run()
    return read_output()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert violation counts for the four quality checks into ``daily_quality``, keyed by booking date.

    A day's duplicate count is its delivered rows minus its first-seen purchase IDs.
    """
    job = StreamJob(spark, data_dir, output, settings.stream)
    purchases_df = job.source("purchases").selectExpr(
        "*", "date(booked_at) AS booking_date"
    )
    violations = (
        f"({condition}) IS NOT TRUE AS {rule}"
        for rule, condition in range_checks(settings.rules).items()
    )
    deliveries_df = purchases_df.selectExpr(
        "booking_date", "1 AS delivered", *violations
    )
    deduplicated_df = deduplicate_stream(
        purchases_df.selectExpr("purchase_id", "booking_date"), "purchase_id"
    )
    daily_df = (
        deliveries_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("booking_date")
        .agg(
            *named_columns(
                row_count="count(delivered)",
                duplicates="count(delivered) - count(purchase_id)",
                price_violations="count_if(price_range)",
                units_violations="count_if(units_range)",
                date_violations="count_if(date_range)",
            )
        )
        .selectExpr(
            "*",
            "duplicates + price_violations + units_violations + date_violations = 0 AS passed",
        )
    )
    read_output = job.upsert(daily_df, "daily_quality", ["booking_date"])
    job.run()
    return read_output()


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert customer features and segments into ``live_segments``, rescoring the customers in each micro-batch."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    model = Dataset(spark, data_dir, settings).model
    purchases_df = _read_valid_purchases(
        job, settings.rules, "customer_id", "txn_date", "total_spend"
    )
    customers_df = with_segment(customer_features(purchases_df, settings.as_of), model)
    read_output = job.upsert(customers_df, "live_segments", ["customer_id"])
    job.run()
    return read_output()


def stream_weekly_region_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert spend per region and week into ``weekly_region_spend``, updating past weeks as late purchases arrive."""
    job = StreamJob(spark, data_dir, output, settings.stream)
    weekly_df = (
        _read_valid_purchases(
            job, settings.rules, "region", "txn_date", "booked_at", "total_spend"
        )
        .join(Dataset(spark, data_dir).lookup("region_metadata"), "region")
        .withColumn("week_start", week_start("txn_date"))
        .groupBy("region", "week_start")
        .agg(
            *named_columns(
                purchase_count="count(*)",
                total_spend="sum(total_spend)",
                spend_per_capita="sum(total_spend) / max(IF(population > 0, population, NULL))",
                late_purchases="count_if(datediff(date(booked_at), week_start) >= 7)",
            )
        )
    )
    read_output = job.upsert(weekly_df, "weekly_region_spend", ["region", "week_start"])
    job.run()
    return read_output()


def stream_reactivations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect customers who buy again after a long period of inactivity, and upsert them into ``reactivations``.

    The state is each customer's set of purchase dates, so it has at most one entry per day and ignores duplicates.
    One row holds all of a customer's reactivations, so an upsert retracts any that a late purchase invalidates.
    """
    job = StreamJob(spark, data_dir, output, settings.stream)
    prev_date = "days[greatest(i - 1, 0)]"
    gaps_expr = f"""transform(days, (day, i) ->
                   struct(day AS return_date, {prev_date} AS previous_date, datediff(day, {prev_date}) AS gap_days))"""
    reactivations_expr = (
        f"filter({gaps_expr}, gap -> gap.gap_days > {settings.strategy.inactive_days})"
    )
    customers_df = (
        sound_deliveries(job.source("purchases"), settings.rules)
        .groupBy("customer_id")
        .agg(*named_columns(days="sort_array(collect_set(txn_date))"))
        .selectExpr("customer_id", f"{reactivations_expr} AS returns")
    )
    read_output = job.upsert(customers_df, "reactivations", ["customer_id"])
    job.run()
    return read_output().selectExpr("customer_id", "inline(returns)")
