import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from starweave.operators.sketches import frequent_over_share
from starweave.plans import estimates as ES
from starweave.sources.warehouse import Warehouse


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, which):
    root = f"{data_root}/{which}"
    exact = dict(duckdb.connect().execute(
        f"SELECT CAST(date_trunc('month', Date) AS DATE), count(DISTINCT CustomerKey) "
        f"FROM '{root}/fact_survey_response.parquet' GROUP BY 1").fetchall())
    got = {r.month: r.customers_estimate for r in ES.approx_distinct_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_quantiles_rank_bounds(spark, data_root, which):
    root = f"{data_root}/{which}"
    con = duckdb.connect()
    for t in ["fact_reseller_sales", "dim_product", "dim_product_subcategory", "dim_product_category"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    lines = con.execute("""
        WITH l AS (SELECT DISTINCT * FROM fact_reseller_sales),
        c AS (SELECT DISTINCT ProductCategoryKey FROM dim_product_category)
        SELECT c.ProductCategoryKey, CAST(l.UnitPrice AS DOUBLE) FROM l
        LEFT JOIN dim_product p ON l.ProductKey = p.ProductKey
        LEFT JOIN dim_product_subcategory s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
        LEFT JOIN c ON s.ProductCategoryKey = c.ProductCategoryKey""").fetchall()
    groups = {}
    for k, price in lines:
        groups.setdefault(k, []).append(price)
    got = {r.ProductCategoryKey: (r.p50, r.p90, r.p99) for r in ES.approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        n = len(prices)
        for q, v in zip((0.5, 0.9, 0.99), got[k]):
            assert v in prices
            assert sum(p < v for p in prices) <= (q + 0.01) * n
            assert sum(p > v for p in prices) <= (1 - q + 0.01) * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_products_bounds(spark, data_root, which):
    root = f"{data_root}/{which}"
    counts = dict(duckdb.connect().execute(
        f"SELECT ProductKey, count(*) FROM '{root}/fact_reseller_sales.parquet' GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.ProductKey: r.lines_estimate for r in ES.approx_top_products(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.009 * n and abs(est - counts[p]) <= 0.001 * n


def test_forecast_is_as_good_as_the_mean_over_held_out_months(spark, data_root):
    fact = Warehouse(spark, f"{data_root}/sf0.1").fact_reseller_sales
    daily = {(r.SalesTerritoryKey, r.day): r.sales for r in fact.distinct().groupBy(
        "SalesTerritoryKey", F.to_date("OrderDate").alias("day")).agg(F.sum("SalesAmount").cast("double").alias("sales")).collect()}
    model = flat = 0.0
    for month in (3, 6, 9, 12):
        start = dt.date(2023, month, 1)
        rows = ES.forecast_sales(fact.where(F.to_date("OrderDate") < F.lit(start))).collect()
        totals = {}
        for (key, day), sales in daily.items():
            if day < start:
                totals[key] = totals.get(key, 0.0) + sales
        assert {(r.SalesTerritoryKey, r.forecast_day) for r in rows} == {
            (key, start + dt.timedelta(days=i)) for key in totals for i in range(28)}
        for r in rows:
            actual = daily.get((r.SalesTerritoryKey, r.forecast_day), 0.0)
            model += (r.forecast_sales - actual) ** 2
            flat += (totals[r.SalesTerritoryKey] / r.history_days - actual) ** 2
    assert model <= 1.005 * flat


def test_forecast_follows_weekdays(spark):
    monday = dt.datetime(2024, 1, 1)
    days = [(1, monday + dt.timedelta(days=i), float(i % 7 == 0) * 70) for i in range(10)]
    rows = spark.createDataFrame(days, "SalesTerritoryKey long, OrderDate timestamp_ntz, SalesAmount double")
    got = {r.forecast_day.weekday(): r.forecast_sales for r in ES.forecast_sales(rows, 7).collect()}
    assert got == {0: 70.0, **{k: 0.0 for k in range(1, 7)}}


def test_frequent_values_among_many_rare_ones(spark):
    rows = spark.range(60000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 != 1, F.col("id") + 100).alias("v"))
    got = {r.v: r.estimate for r in frequent_over_share(rows.repartition(6), "v", 0.01).collect()}
    assert set(got) == {7} and abs(got[7] - 20000) <= 60
    assert frequent_over_share(rows.limit(0), "v", 0.01).collect() == []
