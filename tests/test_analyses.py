import datetime as dt

import pytest

from starweave.operators.hierarchy import chain_members
from starweave.plans import analyses as A
from tests.oracle import assert_same, duck

CASES = [
    (A.frequent_product_pairs, A.FREQUENT_PRODUCT_PAIRS_SQL),
    (A.team_sales, A.TEAM_SALES_SQL),
    (A.internet_sales_daily, A.INTERNET_SALES_DAILY_SQL),
    (A.synthetic_sales_fidelity, A.SYNTHETIC_SALES_FIDELITY_SQL),
    (A.shift_fact_audit, A.SHIFT_FACT_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_analysis_matches_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)


def test_members_of_long_and_looping_chains(spark):
    rows = [(i, i - 1 if i else None) for i in range(6)] + [(10, 11), (11, 10), (12, 99)]
    got = {tuple(r) for r in chain_members(spark.createDataFrame(rows, "k long, p long"), "k", "p").collect()}
    assert got == ({(a, b) for a in range(6) for b in range(a, 6)}
                   | {(a, b) for a in (10, 11) for b in (10, 11)} | {(12, 12)})


def test_equal_distributions_have_no_gap_and_an_empty_side_has_none(spark):
    one = spark.createDataFrame([(i, i % 7) for i in range(50)], "line int, v int")
    row = A.distribution_gaps(one, one, ("v",)).first()
    assert (row.synthetic_values, row.real_values, row.gap) == (50, 50, 0.0)
    row = A.distribution_gaps(one.limit(0), one, ("v",)).first()
    assert (row.synthetic_values, row.synthetic_mean, row.gap) == (0, None, None)


def test_days_without_shifts_are_missing(spark):
    day = dt.date(2024, 1, 1)
    shift = (20240101, "weekday", "AM", 2, 3, 5, 100, 50, 50, 0, 100, 0.5, day)
    last = (20240103, "weekday", "AM", 2, 3, 5, 100, 50, 50, 0, 100, 0.5, day + dt.timedelta(days=2))
    rows = spark.createDataFrame([shift, last], """DateKey int, WageType string, Shift string, LevelOneOperators int,
        LevelTwoOperators int, TotalOperators int, Calls int, AutomaticResponses int, Orders int, IssueRaised int,
        AverageTimePerIssue int, ServiceGrade double, Date date""")
    got = A.shift_issues(rows).collect()
    assert {r.issue for r in got} == {"missing"} and len(got) == 10


def test_pairs_join_orders_with_frequent_products_instead_of_searching_a_list(spark):
    sales = spark.createDataFrame([(f"SO{i}", key) for i in range(4) for key in (1, 2, 3 + i)],
                                  "SalesOrderNumber string, ProductKey long")
    product = spark.createDataFrame([(i, f"P{i}") for i in range(1, 8)], "ProductKey long, ProductAlternateKey string")
    pairs = A.product_pairs(sales, product, 0.5)
    assert "array_intersect" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.product_a, r.product_b, r.orders_together, r.support, r.lift) for r in pairs.collect()] == [("P1", "P2", 4, 1.0, 1.0)]
