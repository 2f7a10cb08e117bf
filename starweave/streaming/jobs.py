"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads new files with a declared schema and keeps its progress (and
any operator state) in a checkpoint folder.  Results are written append-only:
micro-batch ``b`` writes its rows to ``<target>/deltas/batch_id=b``,
overwriting only that folder, so a batch replayed after a failure rewrites
the same files and nothing else.  Readers resolve the deltas per key, and
``compact`` folds them into a versioned base (``<target>/base/through=b``)
so reads stay cheap; nothing is ever deleted by the jobs.  The jobs run with
``availableNow`` triggers, so a scheduler can start them repeatedly and each
run processes whatever arrived since the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.functions.ids import normalise_prefixed
from starweave.operators.shape import fingerprint
from starweave.sources.lake import has_data_files

BATCH = "batch_id"


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _delta_sink(target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/deltas/{BATCH}={batch_id}")
    return sink


def _run(stream: DataFrame, checkpoint: str, target: str, mode: str = "update") -> None:
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # state beyond memory
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(_delta_sink(target)).trigger(availableNow=True).start())
    q.awaitTermination()


def _versions(spark: SparkSession, target: str) -> DataFrame:
    """Base rows of the newest compaction plus every delta written after it, tagged with batch ids."""
    deltas_path, base_path = f"{target}/deltas", f"{target}/base"
    deltas = spark.read.parquet(deltas_path) if has_data_files(spark, deltas_path) else None
    if has_data_files(spark, base_path):
        base_all = spark.read.parquet(base_path)
        through = base_all.agg(F.max("through")).scalar()
        base = base_all.where(F.col("through") == through).withColumnRenamed("through", BATCH)
        if deltas is None:
            return base
        return base.unionByName(deltas.where(F.col(BATCH) > through))
    if deltas is None:
        raise FileNotFoundError(f"{target} holds no results yet")
    return deltas


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The values written by the newest batch for each key (absolute results per batch)."""
    newest = F.max_by(F.struct(*values), F.col(BATCH))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, target: str, resolve) -> int:
    """Fold base and deltas into a new base version ``through=<newest batch>``; returns that batch id."""
    rows = _versions(spark, target)
    newest = rows.agg(F.max(BATCH)).first()[0]
    resolve(rows).write.mode("overwrite").parquet(f"{target}/base/through={newest}")
    return int(newest)

# ---------------------------------------------------------------- daily sales totals

def daily_sales_totals(spark: SparkSession, source: str, schema: StructType, checkpoint: str, target: str,
                       max_files: int | None = None) -> None:
    """Keep per-day line counts and exact sales sums of distinct order lines up to date.

    Rows are deduplicated on a 128-bit fingerprint of the whole row (held in
    the checkpointed state store), so an exact repeat arriving later is not
    counted again; no watermark, so late lines for old days still count.
    Each batch appends the absolute totals of the days it changed.
    """
    lines = _source(spark, source, schema, max_files)
    keyed = lines.select(F.to_date("OrderDate").alias("order_day"), "SalesAmount", *fingerprint(lines.columns))
    totals = (keyed.dropDuplicates(["_fp_a", "_fp_b"])
              .groupBy("order_day").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum("SalesAmount").cast("decimal(29,4)").alias("sales")))
    _run(totals, checkpoint, target)


def resolve_daily_totals(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["order_day"], ["lines", "sales"])


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    return resolve_daily_totals(_versions(spark, target)).select("order_day", "lines", "sales")

# ---------------------------------------------------------------- survey counts

def survey_counts(spark: SparkSession, source: str, schema: StructType, checkpoint: str, target: str,
                  max_files: int | None = None) -> None:
    """Distinct responses per (day, category); a response delivered again is not counted twice."""
    responses = _source(spark, source, schema, max_files)
    counts = (responses.select("SurveyResponseKey", "Date", "ProductCategoryKey")
              .dropDuplicates(["SurveyResponseKey"])
              .groupBy("Date", "ProductCategoryKey").agg(F.count(F.lit(1)).alias("responses")))
    _run(counts, checkpoint, target)


def resolve_survey_counts(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["Date", "ProductCategoryKey"], ["responses"])


def read_survey_counts(spark: SparkSession, target: str) -> DataFrame:
    return resolve_survey_counts(_versions(spark, target)).select(
        "Date", F.col("ProductCategoryKey").cast("long").alias("ProductCategoryKey"), "responses")

# ---------------------------------------------------------------- order-line upsert

UPSERT_KEY = ["order_number", "SalesOrderLineNumber"]
UPSERT_ORDER = ["OrderDate", "ProductKey", "OrderQuantity", "SalesAmount"]


def best_per_key(rows: DataFrame) -> DataFrame:
    """The greatest row per key by (OrderDate, ProductKey, OrderQuantity, SalesAmount), nulls smallest."""
    return (rows.groupBy(*UPSERT_KEY).agg(F.max(F.struct(*UPSERT_ORDER)).alias("_best"))
            .select(*UPSERT_KEY, *[F.col(f"_best.{c}").alias(c) for c in UPSERT_ORDER]))


def order_upsert(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Upsert arriving lines into a table keyed by (normalised order number, line number).

    Each batch appends its greatest row per key; the table's value for a key
    is the greatest over all batches, which does not depend on arrival order
    or on how often a batch is replayed.  No operator state is kept: the
    deltas are the state, and ``compact`` keeps reads cheap.
    """
    lines = _source(spark, source, schema, max_files).select(
        normalise_prefixed("SalesOrderNumber").alias("order_number"), "SalesOrderLineNumber", *UPSERT_ORDER)

    def sink(batch: DataFrame, batch_id: int) -> None:
        best_per_key(batch).write.mode("overwrite").parquet(f"{target}/deltas/{BATCH}={batch_id}")

    q = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    return best_per_key(_versions(spark, target).drop(BATCH)).select(
        "order_number", "SalesOrderLineNumber", "ProductKey", "OrderQuantity", "SalesAmount", "OrderDate")
