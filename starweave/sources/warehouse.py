"""Access to the warehouse tables stored as ``<root>/<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

DIMENSIONS = (
    "dim_customer", "dim_product", "dim_product_subcategory", "dim_product_category",
    "dim_geography", "dim_reseller", "dim_employee", "dim_promotion", "dim_date",
)
FACTS = ("fact_reseller_sales", "fact_product_inventory", "fact_survey_response")
WAREHOUSE_TABLES = FACTS + DIMENSIONS


class Warehouse:
    """Lazily opened Parquet tables under one root folder.

    Every read goes through ``spark.read.parquet`` so Catalyst prunes columns
    and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_")) or name in {
            "nation", "region", "customer", "supplier", "part", "orders", "lineitem", "events",
        }:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)
