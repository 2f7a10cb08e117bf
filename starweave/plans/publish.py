"""Writing results back to the lake: deduplicated facts, routed lines, merges and type-2 commits.

Every writer stages what it computed in the shared work folder before it
replaces anything its plan reads, and replaces only the partitions it owns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.merge import apply_scd2, upsert
from starweave.operators.numbering import count_copies
from starweave.plans.audits import line_audit_counts, line_checks, split_checked_lines
from starweave.plans.facts import shift_facts
from starweave.session import stage
from starweave.sources.lake import has_data_files, write_partitioned
from starweave.sources.versions import last_version, read_table, replace_parts
from starweave.sources.warehouse import Warehouse


def write_deduplicated(spark: SparkSession, root: str, out_path: str) -> int:
    """Write one row per distinct order line with its number of copies; returns rows written."""
    dedup = stage(count_copies(Warehouse(spark, root).fact_reseller_sales, "copies"), "dedupe")
    dedup.write.mode("errorifexists").parquet(out_path)
    return dedup.count()


def route_order_lines(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing lines to the clean fact and failing ones (with reasons) to a quarantine table.

    Returns the counts checked, passed and quarantined.
    """
    w = Warehouse(spark, root)
    checked = stage(line_checks(w.fact_reseller_sales.distinct(), w.dim_product, w.dim_reseller, w.dim_date), "checked")
    clean, bad = split_checked_lines(checked)
    clean.write.mode("errorifexists").parquet(clean_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return line_audit_counts(checked)


def merge_into_day_partitions(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str],
                              day_col: str = "order_day", day_of: str = "OrderDate") -> int:
    """Upsert ``batch`` into a table partitioned by day, rewriting only the affected days.

    Affected days are the batch rows' days and the days of the rows they
    replace; a day whose only rows moved away goes.  All days change in one step,
    so readers see the table before or after the merge.  A batch with a repeated
    key fails before that.  Returns the number of days rewritten.
    """
    target = read_table(spark, target_path)
    batch = batch.withColumn(day_col, F.to_date(day_of))
    batch_keys = batch.select(*keys).distinct()
    replaced_days = target.join(batch_keys, list(keys), "left_semi").select(day_col)
    days = stage(replaced_days.union(batch.select(day_col)).distinct().withColumnRenamed(day_col, "_day"), "days")
    affected = target.join(days, F.col(day_col).eqNullSafe(F.col("_day")), "left_semi")
    touched = {str(row[0] or NO_DAY) for row in days.collect()}  # one row a day
    replace_parts(upsert(affected, batch.select(*target.columns), keys), target_path, day_col,
                  also=touched.__contains__, write=lambda frame, folder: write_partitioned(frame, folder, [day_col]))
    return len(touched)


#: Folder name that Spark gives to rows without a partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def write_shift_days(spark: SparkSession, calendar: DataFrame, path: str, from_date, to_date) -> int:
    """Replace the call-centre shifts of a range of days in a table partitioned by ``Date``; returns rows written.

    Shifts that the table already has keep their ids, so a second run for the
    same days leaves the table as it is; new ones are numbered above all others.
    """
    stored = read_table(spark, path) if last_version(spark, path) else None
    rows = shift_facts(calendar, from_date, to_date, stored)
    if stored is not None:
        ids = stored.groupBy("Date", "Shift").agg(F.min("FactCallCenterID").alias("_id"))
        rows = rows.join(ids, ["Date", "Shift"], "left").withColumn(
            "FactCallCenterID", F.coalesce("_id", "FactCallCenterID")).select(*rows.columns)
    rows = stage(rows, "shifts")
    replace_parts(rows, path, "Date", write=lambda frame, folder: write_partitioned(frame, folder, ["Date"]))
    return rows.count()


def commit_scd2(spark: SparkSession, dim_path: str, versions: DataFrame, key: str, out_path: str) -> int:
    """Write the dimension with closed rows updated and new versions appended in one write job."""
    dim = spark.read.parquet(dim_path)
    updated = stage(apply_scd2(dim, versions.select(*dim.columns, "change"), key), "scd2")
    if has_data_files(spark, out_path):
        raise FileExistsError(f"{out_path} already holds a dimension version")
    updated.write.mode("errorifexists").parquet(out_path)
    return updated.count()
