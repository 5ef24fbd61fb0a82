"""Helpers for adding columns to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def start_of_hour(time: Column) -> Column:
    """The hour of a stored wall-clock time.  ``date_trunc`` would read it in the session's time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The columns come out of a one-element ``inline`` generator.  Catalyst cannot push a filter or
    inline a projection through a generator, so later filters, sort keys and derived columns read
    the computed values instead of copying a large expression (a text split, a likelihood ratio)
    into every place that uses it.
    """
    packed = F.struct(*(c.alias(name) for name, c in columns.items()))
    return df.select("*", F.inline(F.array(packed)))
