"""Access to a data folder's input tables and the derived DataFrames shared by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from buyerscope.model import SegmentModel
from buyerscope.operators.features import customer_features
from buyerscope.operators.journeys import JourneySkew, find_journey_skew
from buyerscope.operators.quality import (
    enforce_purchase_checks,
    sound_deliveries,
    valid_purchases,
)
from buyerscope.operators.scoring import with_segment
from buyerscope.operators.skew import broadcast_if_small
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.models import latest_model, read_models
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.tables import read_parquet, read_table, table_path


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``, read with the given settings."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, name)

    def lookup(self, name: str) -> DataFrame:
        """Read a product or region lookup table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.table(name))

    @cached_property
    def deliveries(self) -> DataFrame:
        """All rows of ``purchases``. In strict mode they must first pass the data quality checks."""
        accepted_path = self.settings.accepted_location
        df = (
            read_parquet(self.spark, accepted_path, SCHEMAS["purchases"])
            if accepted_path
            else self.table("purchases")
        )
        if self.settings.strict:
            enforce_purchase_checks(df, self.settings.rules)
        return df

    @cached_property
    def sound_deliveries(self) -> DataFrame:
        """Valid purchases without deduplication. Avoids a shuffle when duplicates cannot affect the result."""
        return sound_deliveries(self.deliveries, self.settings.rules)

    @cached_property
    def purchases(self) -> DataFrame:
        """Valid, deduplicated purchases with their ``total_spend``."""
        return self.valid(self.deliveries)

    def purchases_with(self, *text_columns: str) -> DataFrame:
        """Return :attr:`purchases`, optimized for a job that reads ``text_columns`` (product, region or both)."""
        return self.valid(self.deliveries, *text_columns)

    def valid(self, raw_purchases: DataFrame, *text_columns: str) -> DataFrame:
        """Like :meth:`purchases_with`, but for a subset of the raw purchases."""
        if self.settings.accepted_location:
            return sound_deliveries(raw_purchases, self.settings.rules)
        return valid_purchases(raw_purchases, self.settings.rules, text_columns)

    @cached_property
    def skew(self) -> JourneySkew:
        """The customers and lines with too many rows for one task."""
        return find_journey_skew(
            self.deliveries, unique=bool(self.settings.accepted_location)
        )

    @cached_property
    def features(self) -> DataFrame:
        """One row per customer with the five model features."""
        return customer_features(self.purchases, self.settings.as_of)

    @cached_property
    def models(self) -> DataFrame:
        """The saved models, one per row."""
        if self.settings.model_location:
            return read_models(self.spark, self.settings.model_location)
        return read_models(
            self.spark,
            table_path(self.folder, "stored_models"),
            SCHEMAS["stored_models"],
        )

    @cached_property
    def model(self) -> SegmentModel:
        """The latest saved model."""
        return latest_model(self.models)[1]

    @cached_property
    def customers(self) -> DataFrame:
        """Customer features with the ``cluster`` assigned by the latest saved model."""
        return with_segment(self.features, self.model)

    @cached_property
    def requests(self) -> DataFrame:
        """Scoring requests, deduplicated by ``request_id``."""
        return self.table("score_requests").dropDuplicates(["request_id"])
