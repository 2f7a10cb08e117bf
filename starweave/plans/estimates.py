"""Approximate reports (distinct customers, price quantiles, top products) and the sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import month_start
from starweave.operators.shape import distinct_rows
from starweave.operators.sketches import approx_distinct, approx_quantiles, frequent_over_share
from starweave.plans.reports import product_categories
from starweave.sources.warehouse import Warehouse


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct survey customers per month (HyperLogLog++, about 1% standard error)."""
    survey = Warehouse(spark, root).fact_survey_response
    return approx_distinct(survey, [month_start("Date").alias("month")], "CustomerKey").withColumnRenamed(
        "estimate", "customers_estimate")


def price_quantiles(sales: DataFrame, product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["ProductKey", "UnitPrice"])
    cats = product_categories(product, subcategory, category).select("ProductKey", "ProductCategoryKey")
    q = approx_quantiles(lines.join(cats, "ProductKey", "left"), ["ProductCategoryKey"], "UnitPrice",
                         [0.5, 0.9, 0.99])
    return q.select("ProductCategoryKey", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile unit price per product category, rank error 0.01%."""
    w = Warehouse(spark, root)
    return price_quantiles(w.fact_reseller_sales, w.dim_product, w.dim_product_subcategory, w.dim_product_category)


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least one percent of all order lines, with estimated line counts.

    Spark's summary of frequent items has a fixed size: counts are off by less
    than 0.1% of all lines, so every product at 1% or more is returned and none
    under 0.9%.
    """
    sales = Warehouse(spark, root).fact_reseller_sales
    return (frequent_over_share(sales.select("ProductKey"), "ProductKey", share)
            .select("ProductKey", F.col("estimate").alias("lines_estimate")))

# ---------------------------------------------------------------- forecast

def forecast_sales(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Next ``horizon`` days of sales per territory after the last day of the history.

    A day's forecast is the territory's mean on that weekday since its first
    sale.  Days without sales count as zero, so the level is sales per calendar
    day.  A weekday that the history lacks gets the mean of all days.
    """
    lines = distinct_rows(sales, ["SalesTerritoryKey", "OrderDate", "SalesAmount"]).where(
        "SalesTerritoryKey IS NOT NULL AND OrderDate IS NOT NULL")
    day, amount = F.to_date("OrderDate"), F.col("SalesAmount")
    sums = F.array(*[F.coalesce(F.sum(F.when(F.weekday(day) == k, amount)), F.lit(0)).cast("double") for k in range(7)])
    known = lines.groupBy("SalesTerritoryKey").agg(
        F.min(day).alias("first"), sums.alias("sums"), F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("total"))
    end = lines.agg(F.max(day)).scalar()
    length = F.datediff("end", "first") + 1
    weekday = F.weekday("forecast_day")
    times = F.floor((length - 1 - F.pmod(weekday - F.weekday("first"), F.lit(7))) / 7) + 1
    return (known.withColumn("end", end)
            .withColumn("forecast_day", F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", horizon))))
            .select("SalesTerritoryKey", "forecast_day",
                    F.coalesce(F.try_divide(F.get("sums", weekday), times), F.col("total") / length).alias("forecast_sales"),
                    length.cast("long").alias("history_days")))


def daily_sales_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Forecast of the next 28 days of sales per sales territory."""
    return forecast_sales(Warehouse(spark, root).fact_reseller_sales, horizon)
