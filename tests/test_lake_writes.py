import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.operators.numbering import range_bucket
from starweave.operators.shape import distinct_rows
from starweave.plans.dimensions import with_territory_names


def test_rows_that_differ_in_a_late_null_stay_apart(spark):
    columns = [F.lit(1).cast("int").alias(f"c{i}") for i in range(68)]
    rows = spark.range(2).select(*columns, F.when(F.col("id") == 0, 1).alias("c68"), F.when(F.col("id") == 1, 1).alias("c69"))
    assert distinct_rows(rows).count() == 2


def test_an_outlier_leaves_range_buckets_even(spark):
    rows = spark.range(5000).union(spark.range(1).select(F.lit(2**62)))
    buckets = rows.groupBy(range_bucket(rows, "id", 100)).count().agg(F.count("*"), F.max("count")).first()
    assert buckets[0] >= 90 and buckets[1] <= 100


@pytest.mark.parametrize("most", [64, 4096])
def test_dense_stretches_of_keys_are_dealt_evenly(spark, most):
    # Half of the keys lie below a million, half near a trillion.
    near = F.lit(10**12) + F.col("id")
    keys = spark.range(40_000).select((F.col("id") * 25).alias("key")).union(spark.range(40_000).select(near))
    rows = keys.union(spark.createDataFrame([(None,), (-2**63,), (2**63 - 1,)], "key long"))
    dealt = rows.select("key", range_bucket(rows, "key", most).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("bucket").collect()
    # Ranges with an outlier or the gap between the halves hold a thousandth of all rows.
    inner = sorted(r.n for r in dealt)[:-3]
    assert inner[-1] <= 2 * 80_003 / len(dealt) and max(r.n for r in dealt) <= 1.2 * 80_003 / min(most, 1024)
    assert len(dealt) >= 0.8 * min(most, 1024)
    assert all(a.high < b.low for a, b in zip(dealt[1:], dealt[2:])) and dealt[0].low is None


def _lines(spark, rows):
    return spark.createDataFrame(rows, "number string, line int, OrderDate timestamp, units int").withColumn(
        "order_day", F.to_date("OrderDate"))


def test_new_cities_carry_their_territory(spark):
    names = "SalesTerritoryKey long, SalesTerritoryRegion string, SalesTerritoryCountry string, SalesTerritoryGroup string"
    known = spark.createDataFrame([(1, "North", "A", "G")], names)
    others = spark.createDataFrame([(1, "other", "B", "H"), (2, "South", "A", "G")], names)
    new = spark.createDataFrame([(1, "x"), (2, "y")], "SalesTerritoryKey long, City string")
    got = {r.City: r.SalesTerritoryRegion for r in with_territory_names(new, known, others).collect()}
    assert got == {"x": "North", "y": "South"}
