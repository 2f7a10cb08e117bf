import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.operators.keys import business_high_water
from starweave.operators.sampling import draw_from
from starweave.plans import dimensions as D
from starweave.plans.audits import build_bridge
from starweave.plans.columns import milestones, unused_days


def test_empty_dimension_starts_at_one(spark):
    existing = spark.createDataFrame([], "CurrencyKey long, CurrencyAlternateKey string, CurrencyName string")
    incoming = spark.createDataFrame([("EUR", "Euro"), ("JPY", "Yen")], "CurrencyAlternateKey string, CurrencyName string")
    assert sorted(r.CurrencyKey for r in D.add_currencies(existing, incoming).collect()) == [1, 2]


def test_keys_continue_and_rerun_adds_nothing(spark):
    existing = spark.createDataFrame([(1, "AAA", "a"), (5, "BBB", "b")],
                                     "CurrencyKey long, CurrencyAlternateKey string, CurrencyName string")
    incoming = spark.createDataFrame([("CCC", "c"), ("DDD", "d"), ("AAA", "a")],
                                     "CurrencyAlternateKey string, CurrencyName string")
    new = D.add_currencies(existing, incoming)
    assert sorted(r.CurrencyKey for r in new.collect()) == [6, 7]
    again = D.add_currencies(existing.unionByName(new), incoming)
    assert again.count() == 0


def test_customer_clones_number_all_copies_together(spark):
    cols = "CustomerKey long, GeographyKey long, CustomerAlternateKey string, FirstName string"
    customers = spark.createDataFrame([(1, 7, "AW00000001", "a"), (2, 7, "AW00000002", "b"),
                                       (3, 8, "AW00000003", "c")], cols)
    geography = spark.createDataFrame([(7,), (8,)], "GeographyKey long")
    rows = D.clone_customers(customers, geography, dt.date(2024, 2, 5), copies=2).collect()
    assert sorted(r.CustomerKey for r in rows) == [4, 5, 6, 7, 8, 9]
    assert {r.CustomerKey: r.CustomerAlternateKey for r in rows}[4] == "AW00000004"


def test_next_order_number_compares_numerically(spark):
    ids = spark.createDataFrame([("SO99999",), ("SO100000",), ("bad",), (None,)], "SalesOrderNumber string")
    high = spark.range(1).select(business_high_water(ids, "SalesOrderNumber", "SO").alias("h")).first().h
    assert high == 100000


def test_milestones_cross_month_end(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 25),)], "order_day date")
    r = milestones(days, "order_day").first()
    assert (r.ship_key, r.due_key) == (20240204, 20240209)


def test_unused_days_is_never_used_not_multiset_difference(spark):
    calendar = spark.createDataFrame([(1,), (1,), (2,)], "DateKey int")
    sales = spark.createDataFrame([(1,)], "OrderDateKey int")
    assert [r.DateKey for r in unused_days(calendar, sales).collect()] == [2]
    assert sorted(r.DateKey for r in calendar.exceptAll(sales.toDF("DateKey")).collect()) == [1, 2]


def test_members_missing_from_bridge_are_rejected(spark):
    sub = spark.createDataFrame([(1, "a", "a_es", "a_fr", 10), (2, "c", "c_es", "c_fr", 10)],
                                "ProductSubcategoryKey long, EnglishProductSubcategoryName string, "
                                "SpanishProductSubcategoryName string, FrenchProductSubcategoryName string, "
                                "ProductCategoryKey long")
    cat = spark.createDataFrame([(10, "Bikes")], "ProductCategoryKey long, EnglishProductCategoryName string")
    bridge = build_bridge(sub, cat)
    members = spark.createDataFrame([(1, "a", "a", "a"), (2, "b", "b", "b"), (3, "c", "c", "c")],
                                    "ProductSubcategoryKey long, EnglishProductSubcategoryName string, "
                                    "SpanishProductSubcategoryName string, FrenchProductSubcategoryName string")
    existing = spark.createDataFrame([], "ProductSubcategoryKey long, ProductSubcategoryAlternateKey int, "
                                         "EnglishProductSubcategoryName string, ProductCategoryKey long")
    rows, rejects = D.add_subcategories(existing, members, bridge)
    assert sorted(r.ProductSubcategoryKey for r in rows.collect()) == [1, 2]
    assert [(r.EnglishProductSubcategoryName, r.reason) for r in rejects.collect()] == [("b", "no match")]


def test_draws_only_take_domain_values(spark):
    rows = spark.range(500).select(F.col("id").alias("r"))
    domain = spark.createDataFrame([(10,), (1000,)], "k long")
    got = {r.k for r in draw_from(rows, ["r"], domain, ["k"], 42, "k").collect()}
    assert got == {10, 1000}


@pytest.mark.parametrize("key,expected", [(20240229, dt.date(2024, 2, 29)), (20230229, None)])
def test_leap_days(spark, key, expected):
    from starweave.functions.dates import decode_date_key
    row = spark.createDataFrame([(key,)], "k int").select(decode_date_key("k").alias("d")).first()
    assert row.d == expected


def test_key_draws_ignore_partitioning(spark, sf001):
    from starweave.operators.sampling import assign_foreign_keys
    from starweave.sources.warehouse import Warehouse
    w = Warehouse(spark, sf001)
    geo = w.dim_geography
    a = assign_foreign_keys(w.dim_customer, geo, "GeographyKey", "g", 42)
    b = assign_foreign_keys(w.dim_customer.repartition(7, "LastName"), geo.repartition(3), "GeographyKey", "g", 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = assign_foreign_keys(w.dim_customer, geo, "GeographyKey", "g", 7)
    assert a.exceptAll(c).count() > 0
