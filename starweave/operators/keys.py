"""High-water marks and key ranges, kept lazy as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.ids import parse_prefixed_number


def high_water(df: DataFrame, column: str) -> Column:
    """Highest non-null value of ``column`` (0 when there is none), as a scalar subquery.

    The plan stays lazy: the maximum is computed by a one-row aggregate inside
    the consuming job instead of being collected to the driver first.
    """
    return df.agg(F.coalesce(F.max(F.col(column).cast("long")), F.lit(0).cast("long"))).scalar()


def business_high_water(df: DataFrame, column: str, prefix: str) -> Column:
    """Highest number among ``prefix``-ids of ``column``, compared numerically (null if none)."""
    return df.agg(F.max(parse_prefixed_number(column, prefix))).scalar()


def row_count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1)).cast("long")).scalar()
