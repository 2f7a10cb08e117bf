"""Invented orders that follow the patterns of real ones, as test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.draws import draw_uniform
from starweave.functions.ids import normalise_prefixed
from starweave.operators.keys import business_high_water
from starweave.operators.numbering import expand_counts, number_by_hash
from starweave.operators.sampling import draw_from
from starweave.operators.shape import distinct_rows
from starweave.sources.warehouse import Warehouse

LINE = ["ProductKey", "OrderQuantity", "UnitPrice", "UnitPriceDiscountPct"]
HEADER = ["SalesOrderNumber", "OrderDate", "ResellerKey", "SalesTerritoryKey"]


def invent_orders(sales: DataFrame, year: int = 2023, seed: int = 42) -> DataFrame:
    """Order lines for the year after ``year``, as many as its real ones.

    An invented order has the month, reseller, territory and length of a real one,
    but another day, and each of its lines is drawn from all real lines of the
    year: product, quantity, price and discount belong together, orders do not
    repeat.  Numbers go on above the highest real one.  A year without sales gives
    no orders.
    """
    real = distinct_rows(sales, [*HEADER, *LINE]).where(F.year("OrderDate") == year)
    header = F.struct(F.xxhash64("OrderDate", "ResellerKey", "SalesTerritoryKey", "ProductKey").alias("draw"),
                      F.month("OrderDate").alias("month"), "ResellerKey", "SalesTerritoryKey")
    orders = (real.groupBy(normalise_prefixed("SalesOrderNumber").alias("order"))
              .agg(F.min(header).alias("header"), F.count("*").alias("length")).select("order", "length", "header.*"))
    numbered = number_by_hash(orders, ["order"], "order_number", seed=seed,
                              base=F.coalesce(business_high_water(sales, "SalesOrderNumber", "SO"), F.lit(0)))
    first = F.make_date(F.lit(year + 1), F.col("month"), F.lit(1))
    day = F.floor(draw_uniform(seed, "day", ["order_number"]) * F.dayofmonth(F.last_day(first))).cast("int")
    lines = expand_counts(numbered.select("order_number", "length", F.date_add(first, day).alias("order_day"),
                                          "ResellerKey", "SalesTerritoryKey"), "length", "line")
    drawn = draw_from(lines, ["order_number", "line"], real, LINE, seed, "line", repeats=True)
    amount = F.col("UnitPrice") * F.col("OrderQuantity") * (1 - F.col("UnitPriceDiscountPct"))
    return drawn.select("order_number", (F.col("line") + 1).cast("int").alias("line_number"), "order_day", "ResellerKey",
                        "SalesTerritoryKey", "ProductKey", "OrderQuantity", "UnitPrice",
                        F.col("UnitPriceDiscountPct").cast("double").alias("UnitPriceDiscountPct"),
                        amount.cast("decimal(19,4)").alias("SalesAmount"))


def realistic_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """A year of invented orders with the patterns of last year's reseller orders."""
    return invent_orders(Warehouse(spark, root).fact_reseller_sales)
