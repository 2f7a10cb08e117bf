"""Repeatable random draws as pure column expressions.

A draw is a 64-bit hash of (seed, tag, row identity).  It depends only on the
values of the row, never on partitioning, task order or the clock, so a rerun
gives the same data and the expression stays inside whole-stage codegen (no
Python UDF).  Each drawn column uses its own ``tag`` so columns are
independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_mask(cols: Sequence) -> Column:
    """Which columns are null, as one number, so (a, null) and (null, a) hash apart.

    Up to 62 columns are the bits of a mask; with more, the masks of 62 columns each are hashed.
    """
    cols, masks = list(cols), []
    for start in range(0, max(1, len(cols)), 62):
        mask = F.lit(0).cast("long")
        for i, c in enumerate(cols[start:start + 62]):
            mask = mask + F.when(_as_col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        masks.append(mask)
    return masks[0] if len(masks) == 1 else F.xxhash64(*masks)


def row_hash(seed: int, tag: str, cols: Sequence) -> Column:
    """64-bit hash of the seed, a per-column tag and the identity columns."""
    cols = [_as_col(c) for c in cols]
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(tag), *cols, null_mask(cols))


def uniform(h: Column) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of a hash."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def draw_uniform(seed: int, tag: str, cols: Sequence) -> Column:
    return uniform(row_hash(seed, tag, cols))


def draw_int(seed: int, tag: str, cols: Sequence, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    width = int(high) - int(low) + 1
    return (F.floor(draw_uniform(seed, tag, cols) * F.lit(width)) + F.lit(int(low))).cast("long")


def draw_real(seed: int, tag: str, cols: Sequence, low: float, high: float) -> Column:
    """Uniform double in [low, high), the top excluded."""
    return F.lit(float(low)) + draw_uniform(seed, tag, cols) * F.lit(float(high) - float(low))


def draw_index(seed: int, tag: str, cols: Sequence, n: Column | int) -> Column:
    """Uniform index in [0, n) for a domain of n values (n may be a scalar subquery)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(draw_uniform(seed, tag, cols) * n_col.cast("double")).cast("long")


def choose(seed: int, tag: str, cols: Sequence, values: Sequence) -> Column:
    """Uniform choice from a literal list; repeats add weight and None is allowed."""
    values = list(values)
    if not values:
        raise ValueError("cannot choose from an empty list")
    arr = F.array(*[F.lit(v) for v in values])
    idx = draw_index(seed, tag, cols, len(values)) + F.lit(1)
    return F.element_at(arr, idx.cast("int"))


def with_identity(df, cols: Sequence, prefix: str = "_rid"):
    """Add a 128-bit hash of the identity columns as two long columns; return (df, their names).

    Loads that draw many columns for the same row hash the wide identity
    once and derive every draw from these two columns, which keeps plans
    small and evaluates the identity a single time per row.
    """
    c = [_as_col(x) for x in cols]
    mask = null_mask(c)
    a, b = f"{prefix}_a", f"{prefix}_b"
    out = df.withColumns({a: F.xxhash64(F.lit(0x1D1).cast("long"), *c, mask),
                          b: F.xxhash64(F.lit(0x2E2).cast("long"), *c, mask)})
    return out, [a, b]
