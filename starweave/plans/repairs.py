"""Mending damaged warehouse tables: persons behind customer records, and tables that repeated loads left faulty."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starweave.functions.dates import calendar_row, date_key
from starweave.operators.graph import connected_components
from starweave.operators.keys import high_water
from starweave.operators.numbering import number_by_hash
from starweave.operators.shape import fingerprint
from starweave.plans.audits import CALENDAR_COLUMNS, calendar_gaps
from starweave.session import ensure_checkpoint_dir, fresh_work_path
from starweave.sources.warehouse import Warehouse

# ---------------------------------------------------------------- persons


@F.pandas_udf(StringType())
def comparable(texts: pd.Series) -> pd.Series:
    """Text without outer white space, in NFC form and lower case; empty becomes null."""
    return texts.map(lambda text: text if text is None else unicodedata.normalize("NFC", text.strip()).lower() or None)


def resolve_persons(customers: DataFrame) -> DataFrame:
    """Group distinct customer records into persons: (CustomerKey, person_id, first_key, records).

    Records with the same email, or with the same first name, last name and birth
    date, belong to one person, also through other records.  Missing values link
    nothing.  Each record links to the first one with the same value, so a value
    that very many records share costs one link for each of them.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    numbered = number_by_hash(customers.distinct(), customers.columns, "record")
    records = numbered.select("record", "CustomerKey", *[comparable(c).alias(c) for c in ("EmailAddress", "FirstName", "LastName")],
                              F.col("BirthDate").cast("string").alias("BirthDate")).checkpoint()
    none = F.lit("")
    email = F.struct(F.col("EmailAddress").alias("x"), none.alias("y"), none.alias("z"))
    name = F.struct(F.col("FirstName").alias("x"), F.col("LastName").alias("y"), F.col("BirthDate").alias("z"))
    values = records.select("record", F.inline(F.array(email, name))).dropna()
    first = values.groupBy("x", "y", "z").agg(F.min("record").alias("b"))
    groups = connected_components(values.join(first, ["x", "y", "z"]).select(F.col("record").alias("a"), "b"))
    placed = records.join(groups, F.col("record") == F.col("node"), "left").select(
        "CustomerKey", F.coalesce("component", "record").alias("person_id"))
    persons = placed.groupBy("person_id").agg(F.min("CustomerKey").alias("first_key"), F.count("*").alias("records"))
    return placed.join(persons, "person_id").select("CustomerKey", "person_id", "first_key", "records")


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each customer record."""
    return resolve_persons(Warehouse(spark, root).dim_customer)

# ---------------------------------------------------------------- damaged tables


class Repair(NamedTuple):
    """Old rows, perhaps repeated, with what they become: ``old`` and ``new`` are structs of all columns; ``added`` are further rows."""

    rows: DataFrame
    added: DataFrame | None = None


#: Each date key of a fact with the date column that it stands for.
ORDER_DATES = {"OrderDateKey": "OrderDate", "DueDateKey": "DueDate", "ShipDateKey": "ShipDate"}
FACT_DATES = {
    "fact_reseller_sales": ORDER_DATES, "fact_internet_sales": ORDER_DATES,
    "fact_product_inventory": {"DateKey": "MovementDate"}, "fact_survey_response": {"DateKey": "Date"},
    "fact_call_center": {"DateKey": "Date"},
}
REPAIRED = ("dim_customer", "dim_date", "dim_reseller", "dim_product_category", *FACT_DATES)


def _replaced(df: DataFrame, values: dict[str, Column]) -> Repair:
    new = [(values[c].cast(df.schema[c].dataType) if c in values else F.col(c)).alias(c) for c in df.columns]
    return Repair(df.select(F.struct(*df.columns).alias("old"), F.struct(*new).alias("new")))


def repair_date_keys(fact: DataFrame, dates: dict[str, str]) -> Repair:
    """Every date key becomes that of its date; where the date is null, the key stays."""
    return _replaced(fact, {key: F.coalesce(date_key(day), F.col(key)) for key, day in dates.items()})


def repair_calendar(calendar: DataFrame) -> Repair:
    """Every day gets its right attributes, and days missing between the first and last are added."""
    right = dict(zip(CALENDAR_COLUMNS, calendar_row("FullDateAlternateKey")))
    return _replaced(calendar, right)._replace(added=calendar_gaps(calendar))


def repair_keys(rows: DataFrame, key: str) -> Repair:
    """Of different rows that share a key one keeps it; the others are numbered on from the highest key."""
    prints = fingerprint(rows.columns)
    marked = rows.distinct().withColumn("_print", F.struct(*prints))
    first = marked.groupBy(key).agg(F.min("_print").alias("_first"))
    judged = marked.join(first, key, "left").withColumn("_keeps", F.coalesce(F.col("_print") == F.col("_first"), F.lit(True)))
    old = F.struct(*rows.columns).alias("old")
    kept = judged.where("_keeps").select(old, F.struct(*rows.columns).alias("new"))
    others = number_by_hash(judged.where("NOT _keeps").select(*rows.columns), rows.columns, "_new", base=high_water(rows, key))
    new = F.struct(*[(F.col("_new").cast(rows.schema[key].dataType) if c == key else F.col(c)).alias(c) for c in rows.columns])
    return Repair(kept.unionByName(others.select(old, new.alias("new"))))


def repair_table(name: str, table: DataFrame) -> Repair:
    """The corrections that a warehouse table needs; tables without any only lose repeated rows."""
    if name in FACT_DATES:
        return repair_date_keys(table, FACT_DATES[name])
    if name == "dim_date":
        return repair_calendar(table)
    return repair_keys(table, "CustomerKey") if name == "dim_customer" else _replaced(table, {})


def repair_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write repaired copies of the tables to ``<target>/<table>.parquet`` and report what changed.

    The old tables stay as they are, so a stop midway loses nothing; start again
    with a new target.  In every written table all rows differ.
    """
    report = []
    for name, table in tables.items():
        repair = repair_table(name, table)
        path = f"{target.rstrip('/')}/{name}.parquet"
        rows = repair.rows.select("new.*")
        added = 0
        if repair.added is not None:
            added = repair.added.count()
            rows = rows.unionByName(repair.added)
        rows.distinct().write.parquet(path)
        corrected = repair.rows.where(~F.col("old").eqNullSafe(F.col("new"))).select("old.*").distinct().count()
        report.append((name, table.count(), spark.read.parquet(path).count(), corrected, added))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, rows_corrected long, days_added long")


def repair_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair date keys, the calendar, reused customer keys and repeated rows; report the changes of each table."""
    warehouse = Warehouse(spark, root)
    return repair_tables(spark, {name: warehouse.table(name) for name in REPAIRED}, target or fresh_work_path(spark, "repaired"))
