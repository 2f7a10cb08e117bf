"""Stock cost, lapsed reorders and column profiles against plain versions and SQL."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from starweave.plans import profiles, stock
from starweave.sources.warehouse import Warehouse
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(stock.fifo_stock_cost(spark, root), duck(root), stock.FIFO_STOCK_COST_SQL)
    assert_same(stock.lapsed_reorders(spark, root), duck(root), stock.LAPSED_REORDERS_SQL)


def test_units_leave_in_the_order_in_which_they_came(spark):
    draw, rows = random.Random(3), []
    for _ in range(200):
        rows.append((draw.randint(1, 4), dt.date(2024, draw.randint(1, 4), draw.randint(1, 28)), draw.choice([None, Decimal("1.5"), Decimal(2)]),
                     draw.randint(-1, 5), draw.randint(-1, 5)))
    rows += rows[:20]
    frame = spark.createDataFrame(rows, "ProductKey long, MovementDate date, UnitCost decimal(19,4), UnitsIn int, UnitsOut int")
    want = {}
    for product in range(1, 5):
        own = {row for row in rows if row[0] == product}
        came = [cost for _, _, cost, units, _ in sorted(own, key=lambda r: (r[1], r[2] is None, r[2] or 0)) for _ in range(units)]
        gone = [day.replace(day=1) for _, day, _, _, units in sorted(own, key=lambda r: r[1]) for _ in range(units)]
        for k, month in enumerate(gone):
            cost = came[k] if k < len(came) else None
            out, costed, total = want.get((product, month), (0, 0, 0))
            want[product, month] = out + 1, costed + (cost is not None), total + (cost or 0)
    assert {(r.ProductKey, r.month): tuple(r)[2:] for r in stock.first_in_first_out(frame).collect()} == want


def test_profiles_count_exactly(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, 1, 2]), draw.choice([None, "", " a", "a", "A", "a\n", "é", "é "]),
             draw.choice([None, 0.0, -0.0, float("nan"), 1.5]), None) for _ in range(300)]
    frame = spark.createDataFrame(rows, "`a.b` long, text string, x double, none date").repartition(3)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiles.profile_tables({"t": frame, "empty": frame.limit(0)}).collect()}
    for i, name in enumerate(frame.columns):
        values = collections.Counter("nan" if row[i] != row[i] else row[i] for row in rows if row[i] is not None)
        untidy = sum(n for value, n in values.items() if isinstance(value, str) and value != value.strip(" "))
        assert got["t", name] == (300, 300 - values.total(), len(values), max(values.values(), default=0), untidy)
        assert got["empty", name] == (0,) * 5
    assert len(got) == 8


def test_wide_tables_are_profiled_by_compiled_code(spark, sf0001):
    """Java leaves methods of more than 8,000 bytes to its interpreter, which takes several times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cells = profiles._cells(Warehouse(spark, sf0001).fact_reseller_sales, 0)
        parts = cells._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts.size() and max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) <= 8000
