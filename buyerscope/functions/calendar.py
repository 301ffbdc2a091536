"""Calendar attributes of a date. Flags are 1 or 0, and null for a null date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, month, trunc, weekday

# Month numbers for the holiday season, the fourth quarter and the summer low season.
HOLIDAY_MONTHS = (12, 1)
Q4_MONTHS = (10, 11, 12)
SUMMER_MONTHS = (6, 7, 8)

_SATURDAY = 5


def _in_months(day: Column | str, months: Sequence[int]) -> Column:
    return month(day).isin(*months).cast("int")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, day_of_week(day))


def transaction_month(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def is_holiday(day: Column | str, months: Sequence[int] = HOLIDAY_MONTHS) -> Column:
    """Flag dates that fall in a holiday month."""
    return _in_months(day, months)


def season_flags(day: Column | str) -> dict[str, Column]:
    """Return the four demand seasonality flags as a mapping for ``withColumns``."""
    return {
        "is_holiday": is_holiday(day),
        "is_weekend": (day_of_week(day) >= _SATURDAY).cast("int"),
        "is_q4": _in_months(day, Q4_MONTHS),
        "is_summer": _in_months(day, SUMMER_MONTHS),
    }


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Return the transaction table's calendar columns as a mapping for ``withColumns``."""
    return {
        "day_of_week": day_of_week(day),
        "is_holiday": is_holiday(day),
        "transaction_month": transaction_month(day),
    }
