"""Reports over the history of stock movements and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.operators.shape import distinct_rows
from starweave.sources.warehouse import Warehouse

MONEY = "decimal(29,4)"


def first_in_first_out(movements: DataFrame) -> DataFrame:
    """Cost of the units that leave stock each month: (ProductKey, month, units_out, units_costed, cost).

    The k-th unit to leave a product's stock is the k-th that arrived, by day and
    then by cost (unknown last).  So what the first k units cost is a running sum
    over arrivals, and a month costs the difference between two of its points.
    Both sides are summed by day and by month before anything is ordered, which
    keeps a product's history small however many movements it has.
    """
    rows = distinct_rows(movements, ["ProductKey", "MovementDate", "UnitCost", "UnitsIn", "UnitsOut"])
    arrivals = (rows.where("UnitsIn > 0").groupBy("ProductKey", "MovementDate", "UnitCost")
                .agg(F.sum("UnitsIn").alias("units")))
    order = Window.partitionBy("ProductKey").orderBy("MovementDate", F.asc_nulls_last("UnitCost")).rowsBetween(
        Window.unboundedPreceding, -1)

    def earlier(value: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(value).over(order), F.lit(0)).cast(kind)
    known = F.when(F.col("UnitCost").isNotNull(), F.col("units")).otherwise(0)
    price = F.coalesce("UnitCost", F.lit(0)).cast("decimal(19,4)")
    arrivals = arrivals.select(
        "ProductKey", earlier(F.col("units"), "long").alias("at"), F.struct(
            earlier(F.col("units"), "long").alias("start"), "units", price.alias("price"),
            F.col("UnitCost").isNotNull().cast("long").alias("known"),
            earlier(known, "long").alias("known_before"),
            earlier(price * F.col("units"), "decimal(38,4)").alias("cost_before")).alias("arrival"))

    leaving = rows.where("UnitsOut > 0").groupBy("ProductKey", F.trunc("MovementDate", "month").alias("month")).agg(
        F.sum("UnitsOut").alias("units_out"))
    through = F.sum("units_out").over(Window.partitionBy("ProductKey").orderBy("month"))
    leaving = leaving.withColumn("at", through)

    # The arrival that holds each month's last unit is the last one that starts before it.
    both = arrivals.unionByName(leaving, allowMissingColumns=True)
    before = Window.partitionBy("ProductKey").orderBy("at", F.asc_nulls_first("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    a = F.last("arrival", ignorenulls=True).over(before)
    points = both.withColumn("a", a).where("month IS NOT NULL")
    used = F.least(F.col("at") - F.col("a.start"), F.col("a.units"))
    points = points.select(
        "ProductKey", "month", "units_out", F.coalesce(F.col("a.known_before") + used * F.col("a.known"), F.lit(0)).alias("costed"),
        F.coalesce(F.col("a.cost_before") + F.col("a.price") * used, F.lit(0)).cast("decimal(38,4)").alias("spent"))
    previous = Window.partitionBy("ProductKey").orderBy("month")
    return points.select(
        "ProductKey", "month", "units_out",
        (F.col("costed") - F.lag("costed", 1, 0).over(previous)).cast("long").alias("units_costed"),
        (F.col("spent") - F.coalesce(F.lag("spent").over(previous), F.lit(0))).cast(MONEY).alias("cost"))


def fifo_stock_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost of the units that leave stock, first in, first out."""
    return first_in_first_out(Warehouse(spark, root).fact_product_inventory)


FIFO_STOCK_COST_SQL = """
WITH m AS (SELECT DISTINCT * FROM fact_product_inventory),
a AS (SELECT ProductKey, UnitCost, sum(units) OVER w - units AS low, sum(units) OVER w AS high FROM (
        SELECT ProductKey, MovementDate, UnitCost, sum(UnitsIn) AS units FROM m WHERE UnitsIn > 0 GROUP BY ALL)
      WINDOW w AS (PARTITION BY ProductKey ORDER BY MovementDate, UnitCost NULLS LAST)),
d AS (SELECT ProductKey, month, units, sum(units) OVER w - units AS low, sum(units) OVER w AS high FROM (
        SELECT ProductKey, CAST(date_trunc('month', MovementDate) AS DATE) AS month, sum(UnitsOut) AS units
        FROM m WHERE UnitsOut > 0 GROUP BY ALL) WINDOW w AS (PARTITION BY ProductKey ORDER BY month))
SELECT d.ProductKey, d.month, CAST(any_value(d.units) AS BIGINT) AS units_out,
       CAST(coalesce(sum(least(a.high, d.high) - greatest(a.low, d.low)) FILTER (WHERE a.UnitCost IS NOT NULL), 0) AS BIGINT) AS units_costed,
       CAST(coalesce(sum((least(a.high, d.high) - greatest(a.low, d.low)) * a.UnitCost), 0) AS DECIMAL(29,4)) AS cost
FROM d LEFT JOIN a ON a.ProductKey = d.ProductKey AND a.low < d.high AND d.low < a.high
GROUP BY d.ProductKey, d.month
"""


def overdue_reorders(sales: DataFrame, product: DataFrame, min_days: int = 3) -> DataFrame:
    """Products whose last order by a reseller is longer ago than any earlier gap between its orders.

    Versions of a product count as one.  Lines are summed by day before they are
    ordered; a pair needs ``min_days`` different order days.
    """
    lines = distinct_rows(sales, ["ResellerKey", "ProductKey", "OrderDate", "SalesAmount"])
    daily = lines.groupBy("ResellerKey", "ProductKey", F.to_date("OrderDate").alias("day")).agg(F.sum("SalesAmount").alias("sales"))
    named = daily.join(product.select("ProductKey", F.col("ProductAlternateKey").alias("product")), "ProductKey")
    days = named.where("day IS NOT NULL AND product IS NOT NULL").groupBy("ResellerKey", "product", "day").agg(F.sum("sales").alias("sales"))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("ResellerKey", "product").orderBy("day")))
    pairs = days.withColumn("gap", gap).groupBy("ResellerKey", "product").agg(
        F.count("*").alias("order_days"), F.max("day").alias("last_day"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"), F.sum("sales").cast(MONEY).alias("sales"))
    latest = sales.agg(F.max(F.to_date("OrderDate"))).scalar()
    return (pairs.withColumn("days_since", F.datediff(latest, "last_day"))
            .where((F.col("order_days") >= min_days) & (F.col("days_since") > F.col("longest_gap")))
            .select("ResellerKey", "product", "order_days", "last_day", "longest_gap", "days_since", "sales"))


def lapsed_reorders(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Products that a reseller has stopped reordering."""
    w = Warehouse(spark, root)
    return overdue_reorders(w.fact_reseller_sales, w.dim_product, min_days)


LAPSED_REORDERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM fact_reseller_sales),
d AS (SELECT ResellerKey, ProductAlternateKey AS product, CAST(OrderDate AS DATE) AS day, sum(SalesAmount) AS sales
      FROM l JOIN dim_product USING (ProductKey) GROUP BY ALL),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY ResellerKey, product ORDER BY day), day) AS gap FROM d),
p AS (SELECT ResellerKey, product, count(*) AS order_days, max(day) AS last_day, CAST(max(gap) AS INTEGER) AS longest_gap,
             CAST(date_diff('day', max(day), (SELECT max(CAST(OrderDate AS DATE)) FROM l)) AS INTEGER) AS days_since,
             CAST(sum(sales) AS DECIMAL(29,4)) AS sales FROM g GROUP BY ALL)
SELECT * FROM p WHERE order_days >= 3 AND days_since > longest_gap
"""
