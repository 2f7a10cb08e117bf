"""Gapless numbering without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here numbering has two phases instead:

1. give each row a bucket that is monotone in the wanted order, and count
   rows per bucket (partial aggregation, at most ``2**bits`` groups);
2. turn the bucket counts into start offsets with a running sum over that
   small table, join it back (Spark broadcasts it when its measured size is
   under the broadcast threshold), and add a ``row_number`` within each
   bucket.

Because buckets are ranges of the sort order, the result equals a global
``row_number`` in that order, whatever the bucket count or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.draws import null_mask
from starweave.session import stage

HASH_BUCKET_BITS = 18
MAX_RANGE_BUCKETS = 1 << 16
QUANTILES = 1 << 10
EXPAND_CHUNK = 1 << 16
MAX_REPEATED = 1 << 22


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _base_col(base) -> Column:
    if base is None:
        return F.lit(0).cast("long")
    if isinstance(base, Column):
        return base.cast("long")
    return F.lit(int(base)).cast("long")


def number_in_order(df: DataFrame, bucket: Column, order: Sequence[Column], out: str,
                    base=0, weight: str | None = None) -> DataFrame:
    """Add ``out`` = base + 1-based position of the row in ``order``.

    ``bucket`` must be non-decreasing along ``order``.  With ``weight`` each
    row stands for that many consecutive positions and gets the first of them.
    """
    w_expr = F.col(weight) if weight else F.lit(1)
    b = df.withColumn("_nb_bucket", bucket)
    counts = b.groupBy("_nb_bucket").agg(F.sum(w_expr).cast("long").alias("_nb_n"))
    before = Window.orderBy("_nb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_nb_bucket", F.coalesce(F.sum("_nb_n").over(before), F.lit(0)).alias("_nb_off"))
    in_bucket = Window.partitionBy("_nb_bucket").orderBy(*order)
    if weight:
        pos = F.sum(w_expr).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
        pos = F.coalesce(pos, F.lit(0)) + F.lit(1)
    else:
        pos = F.row_number().over(in_bucket)
    return (b.join(offsets, "_nb_bucket")
            .withColumn(out, (_base_col(base) + F.col("_nb_off") + pos).cast("long"))
            .drop("_nb_bucket", "_nb_off"))


def number_by_hash(df: DataFrame, identity: Sequence[str], out: str, base=0, seed: int = 0,
                   bits: int = HASH_BUCKET_BITS, weight: str | None = None) -> DataFrame:
    """Gapless keys base+1..base+n in an order fixed by a hash of ``identity``.

    Rows equal in ``identity`` must not repeat, as their order would be open.  The
    order is a function of the values, so the same input gets the same keys however it
    is split.  A second hash orders equal hashes, so columns of the identity that the
    caller drops afterwards are not shuffled.
    """
    ident = [_as_col(c) for c in identity]
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *ident, null_mask(ident))
    tie = F.xxhash64(F.lit("tie"), *ident)
    df = df.withColumns({"_nh_hash": h, "_nh_tie": tie})
    order = [F.col("_nh_hash"), F.col("_nh_tie")]
    bucket = F.shiftright(F.col("_nh_hash"), 64 - bits)
    return number_in_order(df, bucket, order, out, base, weight).drop("_nh_hash", "_nh_tie")


def range_bucket(df: DataFrame, column: str, max_buckets: int = MAX_RANGE_BUCKETS) -> Column:
    """A bucket number non-decreasing in ``column`` (integral), for about ``max_buckets`` buckets of equal row counts.

    Up to ``QUANTILES`` cuts come from the quantiles of the values, which one small
    aggregate finds at once, so dense stretches of keys get as many buckets as
    they have rows; more buckets divide the space between two cuts
    evenly, so that even extreme values leave no bucket with more rows than two cuts
    have between them.  A value finds its place among the cuts by halving.  Nulls get bucket -1.
    """
    cuts, inner = min(QUANTILES, max_buckets), max(1, max_buckets // QUANTILES)
    v = F.col(column).cast("long")
    quantiles = df.agg(F.percentile_approx(v, [i / cuts for i in range(cuts + 1)], 20 * cuts)).first()[0] or []
    found = F.lit(sorted(set(quantiles))).cast("array<long>")
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(cuts.bit_length()))])
    # How many cuts are at or below the value.
    place = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get(found, at + step - 1) <= v, at + step).otherwise(at))
    if inner == 1:
        return F.when(v.isNull(), F.lit(-1)).otherwise(place).cast("long")

    def divided(at: Column) -> Column:
        low, high = (F.coalesce(F.get(found, at + i), v).cast("double") for i in (-1, 0))
        part = F.floor((v.cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * inner)
        return at.cast("long") * inner + F.least(F.greatest(part, F.lit(0)), F.lit(inner - 1))
    return F.when(v.isNull(), F.lit(-1).cast("long")).otherwise(F.transform(F.array(place), divided)[0])


def number_by_value(df: DataFrame, order_cols: Sequence[str], out: str, base=0,
                    max_buckets: int = MAX_RANGE_BUCKETS, weight: str | None = None) -> DataFrame:
    """Gapless positions base+1.. in ascending order of ``order_cols`` (nulls first).

    The first order column must be integral; buckets are ranges of it with equal
    row counts (see ``range_bucket``), so the bucket table is bounded.
    """
    bucket = range_bucket(df, order_cols[0], max_buckets)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return number_in_order(df, bucket, order, out, base, weight)


def expand_counts(df: DataFrame, count_col: str, out: str = "copy",
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per unit of ``count_col``, numbered 0..count-1 in ``out``.

    Rows with huge counts (one value may hold a third of a table) are first
    cut into chunks that are spread over tasks before they are exploded, so no
    task materialises a whole hot group.
    """
    cnt = F.col(count_col).cast("long")
    small = (df.where(cnt.between(1, chunk))
             .withColumn(out, F.explode(F.sequence(F.lit(0).cast("long"), cnt - 1))))
    big = (df.where(cnt > chunk)
           .withColumn("_ex_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.ceil(cnt / chunk).cast("long") - 1)))
           .repartition("_ex_chunk")
           .withColumn(out, F.explode(F.sequence(
               F.col("_ex_chunk") * chunk,
               F.least(cnt, (F.col("_ex_chunk") + 1) * chunk) - 1)))
           .drop("_ex_chunk"))
    return small.unionByName(big)


def distinct_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct whole rows with their multiplicity (nulls compare equal).

    The aggregation is combined map-side, so a row repeated a billion times
    costs one row per task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def split_repeated(df: DataFrame, most: int = MAX_REPEATED) -> tuple[DataFrame | None, DataFrame]:
    """The rows that occur once, and all others, among them every row that has an exact copy.

    Only a hash of each row is shuffled to tell them apart, so a table with few
    copies is neither sent over the network nor held in memory.  Rows that merely share
    a hash are among the others, whose values the caller compares.  With more than
    ``most`` repeated hashes, too many to send to every task, there are no single rows
    (None) and the others are the whole table.
    """
    row = F.xxhash64(*df.columns)
    counts = df.select(row.alias("_sr_hash")).groupBy("_sr_hash").agg(F.count(F.lit(1)).alias("_sr_n"))
    repeated = stage(counts.where("_sr_n > 1").select("_sr_hash"), "repeated")
    if repeated.count() > most:
        return None, df
    hashed = df.withColumn("_sr_hash", row)
    once, others = (hashed.join(F.broadcast(repeated), "_sr_hash", how).drop("_sr_hash") for how in ("left_anti", "left_semi"))
    return once, others


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """As ``distinct_with_counts``, for wide rows of which few have copies: only those are shuffled."""
    once, others = split_repeated(df)
    counted = distinct_with_counts(others, count_col)
    return counted if once is None else once.withColumn(count_col, F.lit(1).cast("long")).unionByName(counted)


def index_rows(df: DataFrame, cols: Sequence[str], out: str = "idx", seed: int = 0) -> DataFrame:
    """Indexed pool: every row of ``df[cols]`` (repeats kept) gets one index 0..n-1.

    Equal rows take consecutive indexes.  Built from distinct rows with counts,
    numbered by hash, then expanded, so hot repeated rows are never gathered
    into one task.
    """
    counted = distinct_with_counts(df.select(*cols), "_ix_n")
    numbered = number_by_hash(counted, cols, "_ix_start", base=-1, seed=seed, weight="_ix_n")
    return (expand_counts(numbered, "_ix_n", "_ix_copy")
            .withColumn(out, F.col("_ix_start") + F.col("_ix_copy"))
            .drop("_ix_start", "_ix_copy", "_ix_n"))
