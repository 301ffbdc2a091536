"""Publish output tables under the names that BI tools expect. A rerun overwrites every table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.functions.sql import named_columns
from buyerscope.operators.profiles import REPORT_TITLE, radar_profile, report_lines
from buyerscope.operators.star import StarSchema
from buyerscope.session import run_concurrently
from buyerscope.sources.sinks import write_table, write_text_report


class ReportTables(NamedTuple):
    """The transaction, cluster summary and customer segment report tables."""

    transactions: DataFrame
    summary: DataFrame
    segments: DataFrame

    def reconciliation(self) -> DataFrame:
        """Return each cluster's summary customer count with its segment and transaction totals for reconciliation."""
        segment_counts = self.segments.groupBy("cluster").agg(
            *named_columns(segment_rows="count(*)")
        )
        sales_totals = self.transactions.groupBy("cluster").agg(
            *named_columns(transaction_rows="count(*)", total_spend="sum(total_spend)")
        )
        summary = self.summary.selectExpr(
            "cluster", "targeting_strategy", "customer_count"
        )
        return (
            summary.join(segment_counts, "cluster", "left")
            .join(sales_totals, "cluster", "left")
            .fillna(0)
        )


def write_star_schema(
    star: StarSchema, folder: str, partition_by_month: bool = False
) -> StarSchema:
    """Write the fact table and three dimension tables as Parquet, and return them read back from storage."""
    partition_by = "transaction_month" if partition_by_month else None
    # Without rebalancing, every task would write a file for every month.
    fact = star.fact.hint("rebalance", partition_by) if partition_by else star.fact
    written = run_concurrently(
        fact.sparkSession,
        lambda: write_table(
            fact, folder, "customer_segmentation_fact", partition_by=partition_by
        ),
        lambda: write_table(star.products, folder, "product_dimension"),
        lambda: write_table(star.regions, folder, "region_dimension"),
        lambda: write_table(star.customers, folder, "customer_dimension"),
    )
    return StarSchema(*written)


def write_report_tables(
    star: StarSchema, summary: DataFrame, folder: str, file_format: str = "parquet"
) -> ReportTables:
    """Write the full report tables as Parquet or CSV with headers, and return them read back from storage."""
    written = run_concurrently(
        summary.sparkSession,
        lambda: write_table(star.fact, folder, "Transactions", file_format=file_format),
        lambda: write_table(
            summary, folder, "Cluster_Summary", file_format=file_format
        ),
        lambda: write_table(
            star.customers, folder, "Customer_Segments", file_format=file_format
        ),
    )
    return ReportTables(*written)


def write_radar(summary: DataFrame, folder: str) -> DataFrame:
    """Write the radar chart table for a cluster summary, and return it read back from storage."""
    return write_table(radar_profile(summary), folder, "radar_chart_data")


def write_report_text(summary: DataFrame, folder: str) -> DataFrame:
    """Write the text report for a cluster summary, and return its lines."""
    lines = report_lines(summary)
    write_text_report(lines, folder, "segmentation_report", REPORT_TITLE)
    return lines
