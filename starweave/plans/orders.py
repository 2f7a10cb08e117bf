"""Loading order lines that arrive with business codes instead of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.session import stage
from starweave.sources.versions import read_table, replace_parts

DELIVERY = "delivery"
CODES = ("ProductAlternateKey", "ResellerAlternateKey", "EmployeeNationalIDAlternateKey")
LINE_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber", "ProductKey", "ResellerKey", "EmployeeKey", "OrderDateKey",
                "DueDateKey", "ShipDateKey", "OrderQuantity", "SalesAmount")


def _versions(dimension: DataFrame, key: str, code: str) -> DataFrame:
    """(code, ``_<key>``): all versions of what a code stands for, the latest first."""
    version = F.struct(F.col("StartDate").cast("timestamp_ntz").alias("since"), F.col(key).alias("key"),
                       F.col("EndDate").cast("timestamp_ntz").alias("until"))
    return dimension.groupBy(code).agg(F.sort_array(F.collect_set(version), asc=False).alias(f"_{key}"))


def _valid_on(day: str, key: str) -> Column:
    """The key of the latest version that is valid on a day."""
    valid = F.filter(f"_{key}", lambda v: (v.since <= F.col(day)) & (v.until.isNull() | (v.until > F.col(day))))
    return F.get(valid, F.lit(0)).key.alias(key)


def resolve_codes(lines: DataFrame, product: DataFrame, reseller: DataFrame, employee: DataFrame) -> DataFrame:
    """Order lines with the dimension keys that their codes stand for on the order day, one row for each line.

    Products and employees have versions: the one that is valid on ``OrderDate``
    counts, of several the latest.  A reseller's code stands for its largest key.
    A code that is null, unknown or not valid on that day gives a null key, named
    in ``unresolved``.  The codes stay beside the keys.

    A code's versions are gathered in its dimension, so a line meets one row and
    is never multiplied, and lines are not shuffled while the dimensions are small.
    """
    resellers = reseller.groupBy("ResellerAlternateKey").agg(F.max("ResellerKey").alias("ResellerKey"))
    found = (lines.select("SalesOrderNumber", "SalesOrderLineNumber", *CODES, "OrderDate", "DueDate", "ShipDate", "OrderQuantity", "SalesAmount")
             .join(_versions(product, "ProductKey", "ProductAlternateKey"), "ProductAlternateKey", "left")
             .join(resellers, "ResellerAlternateKey", "left")
             .join(_versions(employee, "EmployeeKey", "EmployeeNationalIDAlternateKey"), "EmployeeNationalIDAlternateKey", "left"))
    keyed = found.select("*", _valid_on("OrderDate", "ProductKey"), _valid_on("OrderDate", "EmployeeKey"),
                         *[date_key(f"{day}Date").alias(f"{day}DateKey") for day in ("Order", "Due", "Ship")])
    missing = [F.when(F.col(key).isNull(), F.lit(key)) for key in ("EmployeeKey", "ProductKey", "ResellerKey")]
    return keyed.select(*LINE_COLUMNS, F.array_compact(F.array(*missing)).alias("unresolved"), *CODES)


def load_delivery(lines: DataFrame, product: DataFrame, reseller: DataFrame, employee: DataFrame, sales_path: str,
                  unresolved_path: str, delivery: str) -> DataFrame:
    """Load a delivery of coded order lines; returns all its lines, as ``resolve_codes`` does.

    Lines with all keys go into the sales table, the others with their codes into
    the table of unresolved lines.  Both are partitioned by delivery, and a
    delivery replaces what it has loaded before: loading it again adds nothing, and
    after a dimension was completed it moves the lines that can now be resolved.
    """
    checked = stage(resolve_codes(lines, product, reseller, employee), "delivery").withColumn(DELIVERY, F.lit(delivery))
    whole = F.size("unresolved") == 0
    for rows, path in ((checked.where(whole).select(*LINE_COLUMNS, DELIVERY), sales_path),
                       (checked.where(~whole), unresolved_path)):
        replace_parts(rows, path, DELIVERY, also=lambda name: name == delivery)
    spark = lines.sparkSession
    loaded, aside = (read_table(spark, path).where(F.col(DELIVERY) == delivery) for path in (sales_path, unresolved_path))
    return loaded.withColumn("unresolved", F.array().cast("array<string>")).unionByName(aside, allowMissingColumns=True).drop(DELIVERY)
