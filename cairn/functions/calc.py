"""Scalar arithmetic and date helpers shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reports' default clock: the instant the shipped reports are pinned to.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str | None = None) -> Column:
    """A timestamp literal for the report clock (UTC); ``None`` means the default."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Age as the number of calendar-year boundaries crossed since birth.

    From 2000-12-31 to 2001-01-01 is 1. NULL when ``birth_date`` is NULL.
    """
    return (F.year(as_of) - F.year(birth_date)).cast("int")


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half away from zero, as its decimal digits read.

    Rounding to nine places first drops the last digits, which depend on the
    order of a sum: a mean of 132.225 gives 132.23 on every run.
    """
    return F.round(F.round(x, 9), places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is not positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")) \
        .otherwise(F.lit(0.0))
