"""Persons behind customer records and repaired tables, against plain Python versions."""

import datetime as dt
import unicodedata

import pytest

from starweave.plans import repairs as R
from starweave.sources.warehouse import Warehouse


def plain_persons(rows):
    """Sorted (CustomerKey, smallest key, records) by merging label sets."""
    label = list(range(len(rows)))
    seen = {}
    for i, row in enumerate(rows):
        text = [unicodedata.normalize("NFC", (v or "").strip()).lower() for v in (row.EmailAddress, row.FirstName, row.LastName)]
        for value in ((text[0],), (text[1], text[2], row.BirthDate)):
            if all(value):
                a, b = label[i], label[seen.setdefault(value, i)]
                if a != b:
                    label = [min(a, b) if x in (a, b) else x for x in label]
    groups = {}
    for i, x in enumerate(label):
        groups.setdefault(x, []).append(rows[i].CustomerKey)
    return sorted((key, min(keys), len(keys)) for keys in groups.values() for key in keys)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_persons_match_a_plain_version(spark, data_root, which):
    root = f"{data_root}/{which}"
    got = R.customer_identities(spark, root).collect()
    assert sorted((r.CustomerKey, r.first_key, r.records) for r in got) == plain_persons(
        Warehouse(spark, root).dim_customer.distinct().collect())


def test_records_link_through_others(spark):
    born = dt.date(1980, 1, 1)
    rows = [(1, " A@x.example", "Ann", "Lee", born), (2, "a@X.example ", "Bo", "Lee", born), (3, None, "BO", "lee", born),
            (3, "", "Cy", "Lee", None), (4, "", "Cy", "Lee", None), (4, "", "Cy", "Lee", None)]
    frame = spark.createDataFrame(rows, "CustomerKey long, EmailAddress string, FirstName string, LastName string, BirthDate date")
    got = R.resolve_persons(frame).collect()
    assert sorted((r.CustomerKey, r.first_key, r.records) for r in got) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 3, 1), (4, 4, 1)]
    assert len({r.person_id for r in got}) == 3
    assert R.resolve_persons(frame.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_repaired_tables_need_no_repair(spark, data_root, scratch, which):
    root = f"{data_root}/{which}"
    report = {r.table_name: r for r in R.repair_warehouse(spark, root, f"{scratch}/once").collect()}
    old, new = (Warehouse(spark, path).dim_customer for path in (root, f"{scratch}/once"))
    keys = sorted(r.CustomerKey for r in new.select("CustomerKey").collect())
    before = {r.CustomerKey for r in old.select("CustomerKey").distinct().collect()}
    extra = old.distinct().count() - len(before)
    assert keys == sorted(before) + [max(before) + 1 + i for i in range(extra)]
    assert report["dim_customer"].rows_corrected == extra
    for row in R.repair_warehouse(spark, f"{scratch}/once", f"{scratch}/twice").collect():
        assert (row.rows_before, row.rows_corrected, row.days_added) == (row.rows_after, 0, 0)
        assert row.rows_before == report[row.table_name].rows_after


def test_calendar_and_date_keys_are_mended(spark):
    day = dt.date(2024, 1, 1)
    fact = spark.createDataFrame([(1, day), (20240101, day), (5, None)], "DateKey int, Date date")
    fixed = R.repair_date_keys(fact, {"DateKey": "Date"}).rows.select("new.*").distinct()
    assert sorted(r.DateKey for r in fixed.collect()) == [5, 20240101]


def test_facts_are_not_shuffled_before_their_correction(spark):
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 1))] * 2, "DateKey int, Date date")
    rows = R.repair_date_keys(fact, {"DateKey": "Date"}).rows
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()
