"""Approximate aggregates with stated error bounds, all mergeable partial aggregates in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group: Sequence[Column | str], col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard error ``rsd``); repeats never change it."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Values of ``col`` at the given quantiles per group with rank error at most n / accuracy."""
    qs = F.percentile_approx(F.col(col).cast("double"), list(quantiles), accuracy)
    return df.groupBy(*group).agg(qs.alias("_q"))


#: Counters of the summary behind ``frequent_over_share``: counts are off by less than a thousandth of all rows.
TRACKED_ITEMS = 20_000


def frequent_over_share(df: DataFrame, col: str, share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values carrying at least ``share`` of all rows, and none below nine tenths of it, with estimated counts.

    ``share`` must be a hundredth or more.  Nulls count as rows but are never returned.
    """
    most = int(1 / (0.9 * share)) + 1
    total = df.agg(F.count("*")).scalar()
    summary = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"))
    return (summary.select(F.inline("top")).toDF(col, "estimate")
            .where(F.col("estimate") >= F.lit(0.95 * share) * total))
