"""Row-shape operators: distinct lines, schema conforming, overrides, unions, explodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.functions.draws import null_mask


def fingerprint(cols: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of whole rows (a 128-bit identity)."""
    c = [F.col(x) for x in cols]
    mask = null_mask(c)
    return [F.xxhash64(F.lit(0x5157).cast("long"), *c, mask).alias("_fp_a"),
            F.xxhash64(F.lit(0x2A0B).cast("long"), *c, mask).alias("_fp_b")]


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows of ``df``, projected to ``keep``.

    When only some columns are needed the shuffle carries those columns plus
    a 128-bit fingerprint of the whole row instead of every column, so wide
    text columns never cross the network.
    """
    if keep is None or list(keep) == list(df.columns):
        return df.distinct()
    keep = list(keep)
    return df.select(*keep, *fingerprint(df.columns)).distinct().drop("_fp_a", "_fp_b")


def conform(df: DataFrame, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Select ``schema``'s columns in order: cast present ones, pad missing ones with typed nulls.

    Extra columns are dropped.  With ``strict`` a value that cannot be
    converted raises an error (ANSI cast) instead of silently becoming null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def override_by_key(df: DataFrame, key: str, value, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace chosen columns on rows whose ``key`` equals ``value``; nothing else changes."""
    match = F.col(key) == F.lit(value)
    return df.withColumns({
        name: F.when(match, new.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, new in replacements.items()
    })


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union matched by column name; columns missing from a frame become nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def explode_members(df: DataFrame, list_col: str, out: str, pos_col: str = "pos") -> DataFrame:
    """One row per list element with its 1-based position; empty lists give no rows."""
    rest = [c for c in df.columns if c != list_col]
    return df.select(*rest, F.posexplode(list_col).alias(pos_col, out)).withColumn(
        pos_col, (F.col(pos_col) + 1).cast("int"))


def union_positional(frames: Sequence[DataFrame], schema: StructType | str) -> DataFrame:
    """Bag union by position after conforming every input to one schema.

    Each input is first conformed by name (cast, pad, drop), so a union never
    depends on source column order or silently widens a key to text.
    """
    out = None
    for f in frames:
        c = conform(f, schema, strict=True)
        out = c if out is None else out.union(c)
    return out


def seed_table(spark, rows: Sequence[Sequence], schema: StructType | str, ordinal: str | None = "ordinal") -> DataFrame:
    """A small literal table; with ``ordinal`` each row carries its 1-based position, so loads can
    number members in the given order."""
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    if ordinal:
        data = [tuple(r) + (i + 1,) for i, r in enumerate(rows)]
        df = spark.createDataFrame(data, df.schema.add(ordinal, "long"))
    return df
