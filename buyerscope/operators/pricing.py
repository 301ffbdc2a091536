"""Convert unpriced order lines to purchases by applying catalog prices and calendar-based demand factors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buyerscope.errors import DataQualityError
from buyerscope.functions.calendar import season_flags
from buyerscope.functions.demand import clip_round_units, demand_uplift, seasonal_adjust
from buyerscope.functions.sql import is_finite
from buyerscope.operators.skew import broadcast_if_small
from buyerscope.settings import DEFAULTS, DemandFactors, QualityRules
from buyerscope.sources.tables import lookup_table


def with_catalog_price(
    lines: DataFrame, price_bands: DataFrame | Mapping, strict: bool = False
) -> DataFrame:
    """Add ``unit_price``, interpolated at ``price_position`` within the product's price band, and a ``status``.

    The status is ``priced``, ``unknown_product`` or ``no_position``; only priced lines get a price. With ``strict``,
    an unknown product raises :class:`DataQualityError`.
    """
    catalog = broadcast_if_small(
        lookup_table(lines.sparkSession, price_bands, "price_bands")
    )
    joined = lines.join(catalog, "product", "left")
    if strict and (unknown_count := joined.filter("price_low IS NULL").count()):
        raise DataQualityError("unknown_product", unknown_count)
    has_position = is_finite("price_position")
    return joined.selectExpr(
        *lines.columns,
        f"IF({has_position}, price_low + price_position * (price_high - price_low), NULL) AS unit_price",
        f"""CASE WHEN price_low IS NULL THEN 'unknown_product'
                 WHEN {has_position} THEN 'priced'
                 ELSE 'no_position' END AS status""",
    )


def with_demand_factors(
    df: DataFrame, units_sql: str, factors: DemandFactors = DEFAULTS.demand
) -> DataFrame:
    """Add ``uplifted_units`` and the ``seasonal_units`` derived from it. Requires the four season flag columns."""
    uplifted = demand_uplift(
        expr(units_sql), col("is_holiday"), col("is_weekend"), factors
    )
    seasonal = seasonal_adjust(uplifted, col("is_q4"), col("is_summer"), factors)
    return df.withColumns({"uplifted_units": uplifted, "seasonal_units": seasonal})


def with_adjusted_units(
    lines: DataFrame,
    factors: DemandFactors = DEFAULTS.demand,
    rules: QualityRules = DEFAULTS.rules,
) -> DataFrame:
    """Add the season flags, each adjustment of ``base_units``, and the rounded and clipped ``units_purchased``."""
    adjusted = with_demand_factors(
        lines.withColumns(season_flags("txn_date")), "base_units", factors
    )
    rounded_units = clip_round_units(
        col("seasonal_units"), rules.min_units, rules.max_units
    )
    return adjusted.withColumn("units_purchased", rounded_units)
