"""Sampling and drawing from tables, repeatably and without gathering data anywhere.

Exact copies of a row are told apart by a copy number (0..m-1 among the
copies), found by counting the rows that repeat; the draw of a copy hashes the row
values, the copy number and the seed.  The outcome therefore depends only on
the multiset of input rows and the seed, never on how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.draws import draw_index, draw_uniform
from starweave.operators.numbering import distinct_with_counts, expand_counts, index_rows, number_by_hash, split_repeated

COPY = "_copy"


def number_copies(df: DataFrame, out: str = COPY) -> DataFrame:
    """The same rows, each with its copy number among exact copies (0 for unique rows)."""
    once, others = split_repeated(df)
    numbered = expand_counts(distinct_with_counts(others, "_nc_n"), "_nc_n", out).drop("_nc_n")
    return numbered if once is None else once.withColumn(out, F.lit(0).cast("long")).unionByName(numbered)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, tag: str = "keep",
                     keep_copy: bool = False) -> DataFrame:
    """Keep each row (each copy independently) with probability ``fraction``."""
    cols = df.columns
    copies = number_copies(df)
    u = draw_uniform(seed, tag, [*cols, COPY])
    kept = copies.where(u < F.lit(float(fraction)))
    return kept if keep_copy else kept.drop(COPY)


def indexed_domain(domain: DataFrame, cols: Sequence[str], seed: int = 0) -> tuple[DataFrame, Column]:
    """(pool with ``_idx`` 0..n-1, n as a scalar subquery) over distinct values of ``cols``."""
    distinct = domain.select(*cols).distinct()
    pool = number_by_hash(distinct, cols, "_idx", base=-1, seed=seed)
    n = distinct.agg(F.count(F.lit(1)).cast("long")).scalar()
    return pool, n


def draw_from(df: DataFrame, identity: Sequence, domain: DataFrame, cols: Sequence[str],
              seed: int, tag: str, rename: dict[str, str] | None = None,
              repeats: bool = False) -> DataFrame:
    """Attach to every row of ``df`` one uniformly drawn row of ``domain[cols]``.

    By default the distinct values of ``cols`` are equally likely; with
    ``repeats`` every domain row counts (repeated values weigh more).  The
    domain is indexed and joined on a drawn index (an equi-join; Spark
    broadcasts the pool when it measures small), so no key list is
    collected.  An empty domain raises an error instead of dropping rows.
    """
    if repeats:
        pool = index_rows(domain.select(*cols), cols, "_idx", seed=seed)
        n = domain.agg(F.count(F.lit(1)).cast("long")).scalar()
    else:
        pool, n = indexed_domain(domain, cols, seed)
    rename = rename or {}
    key, hit = f"_idx_{tag}", f"_hit_{tag}"
    pool = pool.select(F.col("_idx").alias(key), F.lit(True).alias(hit),
                       *[F.col(c).alias(rename.get(c, c)) for c in cols])
    joined = df.withColumn(key, draw_index(seed, tag, identity, n)).join(pool, key, "left")
    missing = F.raise_error(F.lit(f"cannot draw {tag}: the domain is empty")).cast("boolean")
    return joined.where(F.coalesce(F.col(hit), missing)).drop(key, hit)


def assign_foreign_keys(rows: DataFrame, domain: DataFrame, domain_key: str, out: str, seed: int,
                        tag: str = "fk") -> DataFrame:
    """Every row of ``rows`` (copies drawn independently) gets a uniformly drawn key of ``domain``."""
    cols = rows.columns
    with_copy = number_copies(rows)
    drawn = draw_from(with_copy, [*cols, COPY], domain, [domain_key], seed, tag, rename={domain_key: out})
    return drawn.drop(COPY)


def resample(spark: SparkSession, pool_rows: DataFrame, cols: Sequence[str], k: int, seed: int,
             draw_col: str = "draw") -> DataFrame:
    """Exactly ``k`` draws with replacement; every input row (repeats counted) equally likely."""
    draws = spark.range(1, int(k) + 1).select(F.col("id").alias(draw_col))
    return draw_from(draws, [draw_col], pool_rows, list(cols), seed, "resample", repeats=True)
