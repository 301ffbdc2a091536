"""Column expressions for demand adjustment and spend.

Demand is adjusted in double precision and in a fixed order (uplift, seasonality, clamp, round), because floating-point
differences near a .5 rounding boundary can change the final unit count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, when

from buyerscope.settings import DEFAULTS, DemandFactors


def demand_uplift(
    units: Column,
    is_holiday: Column,
    is_weekend: Column,
    factors: DemandFactors = DEFAULTS.demand,
) -> Column:
    """Apply the holiday and weekend uplifts to ``units``. The uplifts are additive, not compounded."""
    return units * (
        1.0
        + is_holiday * float(factors.holiday_uplift)
        + is_weekend * float(factors.weekend_uplift)
    )


def seasonal_adjust(
    units: Column,
    is_q4: Column,
    is_summer: Column,
    factors: DemandFactors = DEFAULTS.demand,
) -> Column:
    """Multiply ``units`` by the applicable seasonal factor."""
    factor = when(is_q4 == 1, float(factors.q4_factor)).when(
        is_summer == 1, float(factors.summer_factor)
    )
    return units * factor.otherwise(1.0)


def clip_round_units(units: Column, lower: int, upper: int) -> Column:
    """Clamp ``units`` to ``[lower, upper]`` and round half to even. Nulls are preserved."""
    clamped = (
        when(units < lower, float(lower))
        .when(units > upper, float(upper))
        .otherwise(units)
    )
    return rint(clamped).cast("bigint")


def total_spend() -> Column:
    """Return ``units_purchased * unit_price`` without rounding."""
    return expr("units_purchased * double(unit_price)")
