import datetime as dt
import os
from decimal import Decimal
from starweave.streaming import jobs

SCHEMA = ("SalesOrderNumber string, SalesOrderLineNumber int, ProductKey bigint, OrderQuantity int, "
          "SalesAmount decimal(19,4), OrderDate timestamp_ntz")


def _rows():
    d1, d2, old = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2019, 5, 1)
    first = [("SO1", 1, 10, 2, Decimal("5.0000"), d1), ("SO1", 1, 10, 2, Decimal("5.0000"), d1),
             ("so2 ", 1, 11, 1, Decimal("1.5000"), d2), ("SO3", 2, 12, 4, Decimal("2.0000"), d1)]
    # A later arrival: an exact repeat, a late line for an old day, and a competing row for key (SO2, 1).
    second = [("SO1", 1, 10, 2, Decimal("5.0000"), d1), ("SO9", 1, 13, 1, Decimal("7.2500"), old),
              (" SO2", 1, 99, 1, Decimal("0.5000"), d2), ("SO3", 2, None, 9, None, None)]
    return first, second


def _run_twice(spark, scratch, run):
    first, second = _rows()
    src, ck, tgt = (os.path.join(scratch, x) for x in ("src", "ck", "tgt"))
    spark.createDataFrame(first, SCHEMA).repartition(2).write.parquet(os.path.join(src, "a"))
    run(src, ck, tgt)
    spark.createDataFrame(second, SCHEMA).repartition(2).write.parquet(os.path.join(src, "b"))
    run(src, ck, tgt)
    return tgt, first + second


def test_daily_totals_count_distinct_rows_and_late_days(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    tgt, rows = _run_twice(spark, scratch, lambda s, c, t: jobs.daily_sales_totals(spark, s, schema, c, t))
    got = {r.order_day: (r.lines, r.sales) for r in jobs.read_daily_totals(spark, tgt).collect()}
    want = {}
    for r in set(rows):
        day = r[5].date() if r[5] is not None else None
        lines, sales = want.get(day, (0, None))
        if r[4] is not None:
            sales = r[4] if sales is None else sales + r[4]
        want[day] = (lines + 1, sales)
    assert got == want
    assert got[dt.date(2019, 5, 1)] == (1, Decimal("7.2500"))
    assert got[dt.date(2024, 1, 2)][0] == 2


def test_compaction_keeps_results(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    tgt, _ = _run_twice(spark, scratch, lambda s, c, t: jobs.order_upsert(spark, s, schema, t, c))
    before = sorted(map(tuple, jobs.read_upserted(spark, tgt).collect()), key=str)
    through = jobs.compact(spark, tgt, lambda rows: jobs.best_per_key(rows.drop(jobs.BATCH)))
    assert through == 1
    assert sorted(map(tuple, jobs.read_upserted(spark, tgt).collect()), key=str) == before


def test_daily_totals_survive_compaction(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    tgt, _ = _run_twice(spark, scratch, lambda s, c, t: jobs.daily_sales_totals(spark, s, schema, c, t))
    before = sorted(map(tuple, jobs.read_daily_totals(spark, tgt).collect()), key=str)
    jobs.compact(spark, tgt, jobs.resolve_daily_totals)
    assert sorted(map(tuple, jobs.read_daily_totals(spark, tgt).collect()), key=str) == before
