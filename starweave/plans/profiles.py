"""Exact profiles of every column of many tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.warehouse import WAREHOUSE_TABLES, Warehouse

PROFILED = (*WAREHOUSE_TABLES, "fact_internet_sales", "fact_call_center")


CELL = ("column", "a", "b", "untidy")


def _cells(table: DataFrame, first: int) -> DataFrame:
    """One row for each value of a table: column number from ``first``, 128-bit hash (null for none), and whether it is untidy text.

    UNPIVOT takes a row's values one by one.  An array of them all makes the generated method
    of a wide table longer than the 8,000 bytes that Java compiles.
    """
    def cell(i: int, column: str, kind: str) -> list[Column]:
        value = F.col(f"`{column}`")
        text = value.startswith(" ") | value.endswith(" ") if kind == "string" else F.lit(False)
        hashes = [F.when(value.isNotNull(), F.xxhash64(F.lit(seed), value)) for seed in (1, 2)]
        parts = (F.lit(first + i), *hashes, F.coalesce(text, F.lit(False)).cast("int"))
        return [part.alias(f"{name}_{i}") for name, part in zip(CELL, parts)]

    wide = table.select(*[part for i, column in enumerate(table.dtypes) for part in cell(i, *column)])
    names, cells = ", ".join(CELL), ", ".join(
        "(" + ", ".join(f"{name}_{i}" for name in CELL) + ")" for i in range(len(table.columns)))
    return table.sparkSession.sql(
        f"SELECT {names} FROM {{wide}} UNPIVOT INCLUDE NULLS (({names}) FOR cell IN ({cells}))", wide=wide)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, rows of the most frequent value and untidy text for each column of each table.

    Returns (table_name, column_name, row_count, null_rows, distinct_values,
    top_rows, untidy_rows), all exact.  Untidy text begins or ends with a blank.
    Values are counted by their hashes, combined in each task first, so wide text
    is never shuffled and a frequent value costs one entry a task; all tables share
    one shuffle.  Columns of empty tables have zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(name, column) for name, table in tables.items() for column in table.columns]
    every = spark.createDataFrame([(i, *pair) for i, pair in enumerate(names)], "column int, table_name string, column_name string")
    values = reduce(DataFrame.unionByName, [_cells(table, names.index((name, table.columns[0]))) for name, table in tables.items()])
    values = values.groupBy("column", "a", "b").agg(F.count("*").alias("n"), F.sum("untidy").alias("untidy"))
    some = F.col("a").isNotNull()
    counts = values.groupBy("column").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~some, F.col("n"))).alias("null_rows"),
        F.count(F.when(some, 1)).alias("distinct_values"), F.max(F.when(some, F.col("n"))).alias("top_rows"),
        F.sum("untidy").alias("untidy_rows"))
    return every.join(counts, "column", "left").drop("column").na.fill(0)


def profile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the warehouse."""
    w = Warehouse(spark, root)
    return profile_tables({name: w.table(name) for name in PROFILED})
