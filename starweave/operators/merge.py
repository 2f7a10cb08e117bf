"""Keyed upserts and type-2 history on plain tables.

Merges are expressed as anti-join + union so they are set operations Spark
plans and distributes; a batch with a repeated key fails the job instead of
producing an ambiguous result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.dates import midnight
from starweave.operators.keys import high_water
from starweave.operators.numbering import number_by_hash


def _renamed_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    names = [f"_mk_{i}" for i in range(len(keys))]
    return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]), names


def _key_match(keys: Sequence[str], names: Sequence[str]) -> Column:
    cond = None
    for k, n in zip(keys, names):
        c = F.col(k).eqNullSafe(F.col(n))
        cond = c if cond is None else cond & c
    return cond


def reject_repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch unchanged, or a job failure if two batch rows share a key."""
    renamed, names = _renamed_keys(batch, keys)
    counts = renamed.groupBy(*names).agg(F.count(F.lit(1)).alias("_mk_n"))
    bad = F.raise_error(F.lit("merge batch holds several rows for one key")).cast("boolean")
    checked = batch.join(counts, _key_match(keys, names))
    return checked.where(F.when(F.col("_mk_n") > 1, bad).otherwise(F.lit(True))).select(*batch.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is in the batch are replaced by the batch row; new keys are inserted.

    Applying the same batch twice gives the same table.  A batch that was written
    before (see ``starweave.session.stage``) has a known size, so the target is not
    shuffled for a small one.
    """
    checked = reject_repeated_keys(batch, keys)
    batch_keys, names = _renamed_keys(batch, keys)
    kept = target.join(batch_keys, _key_match(keys, names), "left_anti")
    return kept.unionByName(checked.select(*target.columns))


def scd2_changes(dim: DataFrame, changes: DataFrame, key: str, changed: dict[str, Column],
                 run_date: dt.date, start: str = "StartDate", end: str = "EndDate", status: str = "Status",
                 current_value: str = "Current") -> DataFrame:
    """Closed and new versions for changed rows of a type-2 dimension.

    ``changes`` holds the surrogate ``key`` of each current row to change plus
    the new attribute values named in ``changed``.  A current row that already
    starts on ``run_date`` is not changed again, so a rerun adds nothing.
    Output rows carry ``change`` = 'closed' or 'new'.
    """
    at = midnight(F.lit(run_date))
    current = dim.where((F.col(status) == F.lit(current_value)) & ~(F.to_date(start) == F.lit(run_date)))
    target = current.join(changes, key, "inner")
    closed = target.select(*[
        (at.cast(dim.schema[end].dataType).alias(c) if c == end else
         F.lit(None).cast(dim.schema[status].dataType).alias(c) if c == status else F.col(c))
        for c in dim.columns], F.lit("closed").alias("change"))
    numbered = number_by_hash(target, [key], "_new_key", base=high_water(dim, key))
    new = numbered.select(*[
        (F.col("_new_key").alias(c) if c == key else
         changed[c].cast(dim.schema[c].dataType).alias(c) if c in changed else
         at.cast(dim.schema[start].dataType).alias(c) if c == start else
         F.lit(None).cast(dim.schema[end].dataType).alias(c) if c == end else
         F.lit(current_value).alias(c) if c == status else F.col(c))
        for c in dim.columns], F.lit("new").alias("change"))
    return closed.unionByName(new)


def apply_scd2(dim: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """The whole dimension after applying closed and new versions (closed rows replace their originals)."""
    closed = versions.where(F.col("change") == "closed").drop("change")
    new = versions.where(F.col("change") == "new").drop("change")
    kept = dim.join(closed.select(key), key, "left_anti")
    return kept.unionByName(closed).unionByName(new)
