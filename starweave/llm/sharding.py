"""Random order over shards by a two-pass external shuffle.

The first pass scatters rows by a seeded hash into buckets that fit in memory;
the second shuffles each bucket (Fisher-Yates, as ``shuffle`` does) and appends
it to the shards.  Buckets follow each other in one global order, which is cut
into shards of equal length, so shard sizes differ by one row at most.

A task handles several buckets, one after another.  Rows that occur very often are
counted first and then scattered copy by copy, so they fill no bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.operators.numbering import distinct_with_counts, expand_counts
from starweave.operators.shape import fingerprint
from starweave.session import ensure_checkpoint_dir

BUCKET_BYTES = 16 * 1024 * 1024
TASK_BUCKETS = 8


def _copies_numbered(docs: DataFrame, most: int) -> DataFrame:
    """The rows with ``_copy``: 0, or for rows that occur more than ``most`` times the number of the copy."""
    keys = docs.select(*fingerprint(docs.columns))
    often = keys.groupBy("_fp_a", "_fp_b").agg(F.count("*").alias("n")).where(F.col("n") > most).drop("n").checkpoint()
    if often.isEmpty():
        return docs.withColumn("_copy", F.lit(0).cast("long"))
    # Each of these has more than ``most`` rows, so there are few of them.
    marked = docs.withColumns(dict(zip(("_fp_a", "_fp_b"), fingerprint(docs.columns))))
    single = marked.join(often, ["_fp_a", "_fp_b"], "left_anti").select(*docs.columns, F.lit(0).cast("long").alias("_copy"))
    counted = distinct_with_counts(marked.join(often, ["_fp_a", "_fp_b"], "left_semi").select(*docs.columns), "_n")
    return single.unionByName(expand_counts(counted, "_n", "_copy").drop("_n"))


def shuffle_shards(docs: DataFrame, shards: int = 8, seed: int = 20240229, bucket_bytes: int = BUCKET_BYTES,
                   text_col: str = "text") -> DataFrame:
    """All rows in random order, with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows come out in the order of their slots within a partition.  The order
    depends on the seed, the rows and the bucket size only, not on how the input
    is split.  Columns named shard or slot are replaced; nulls and empty texts are
    rows like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 100
    total, count = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    buckets = max(1, -(-total // bucket_bytes))
    numbered = _copies_numbered(docs, max(16, count // buckets // 4))
    rows = numbered.select(F.pmod(F.xxhash64(F.lit(seed), *docs.columns, "_copy"), F.lit(buckets)).cast("int").alias("_bucket"),
                           F.struct(*docs.columns).alias("_row"))
    # One extra row tells each bucket how many rows lie in the buckets before it.
    before = F.sum("n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    heads = rows.groupBy("_bucket").agg(F.count("*").alias("n")).select(
        "_bucket", F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), F.coalesce(before, F.lit(0)).alias("_before"))
    placed = (rows.withColumn("_before", F.lit(None).cast("long")).unionByName(heads)
              .withColumn("_task", F.floor(F.col("_bucket") / TASK_BUCKETS).cast("int"))
              .repartitionById(-(-buckets // TASK_BUCKETS), F.col("_task")).groupBy("_task", "_bucket")
              .agg(F.sort_array(F.collect_list("_row")).alias("rows"), F.max("_before").alias("_before"))
              .sortWithinPartitions("_bucket")  # a task's shuffles draw from one sequence of numbers
              .select("_before", F.posexplode(F.shuffle("rows", seed)).alias("_place", "_row"))
              .select("_row.*", (F.col("_before") + F.col("_place")).alias("_at")))
    # Shard s starts at floor(s * count / shards).
    shard = F.expr(f"((_at + 1) * {shards} - 1) div {max(1, count)}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_at") - F.expr(f"(shard * {count}L) div {shards}")).drop("_at"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows that ``shuffle_shards`` has placed to one folder for each shard."""
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in random order over eight shards whose row counts differ by one at most."""
    placed = shuffle_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
