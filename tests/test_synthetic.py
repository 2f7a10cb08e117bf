"""Invented orders against the patterns of the real ones."""

import collections

from starweave.plans.analyses import distribution_gaps
from starweave.plans.synthetic import invent_orders
from starweave.sources.warehouse import Warehouse


def shares(rows, of):
    counts = collections.Counter(map(of, rows))
    return {k: n / len(rows) for k, n in counts.items()}


def test_invented_orders_follow_real_ones(spark, data_root):
    sales = Warehouse(spark, f"{data_root}/sf0.1").fact_reseller_sales
    frame = invent_orders(sales).checkpoint()
    lines = frame.collect()
    real = sales.distinct().where("year(OrderDate) = 2023")
    real_rows = real.collect()
    assert len(lines) == len(real_rows)
    for of_new, of_real in ((lambda r: r.order_day.month, lambda r: r.OrderDate.month),
                            (lambda r: r.ResellerKey, lambda r: r.ResellerKey), (lambda r: r.ProductKey, lambda r: r.ProductKey)):
        new, old = shares(lines, of_new), shares(real_rows, of_real)
        assert set(new) <= set(old) and all(abs(new.get(k, 0) - old[k]) <= 0.02 for k in old)
    orders = collections.defaultdict(list)
    for r in lines:
        orders[r.order_number].append(r)
        assert r.order_day.year == 2024
        assert abs(float(r.SalesAmount) - float(r.UnitPrice) * r.OrderQuantity * (1 - r.UnitPriceDiscountPct)) <= 0.001
    highest = max(int(r.n.strip()[2:]) for r in sales.selectExpr("SalesOrderNumber AS n").distinct().collect()
                  if r.n.strip()[2:].isdigit())
    assert sorted(orders) == list(range(highest + 1, highest + 1 + len(orders)))
    for own in orders.values():
        assert sorted(r.line_number for r in own) == list(range(1, len(own) + 1))
        assert len({(r.order_day, r.ResellerKey, r.SalesTerritoryKey) for r in own}) == 1
    copies = collections.defaultdict(list)
    for r in real_rows:
        copies[r.SalesOrderNumber.strip().upper()].append((r.ProductKey, r.OrderQuantity))
    known = {tuple(sorted(v)) for v in copies.values()}
    long = [tuple(sorted((r.ProductKey, r.OrderQuantity) for r in own)) for own in orders.values() if len(own) >= 6]
    assert sum(own in known for own in long) <= 0.01 * len(long)
    for row in distribution_gaps(frame, real, ("OrderQuantity", "UnitPrice", "SalesAmount")).collect():
        assert row.gap <= 0.05


def test_a_year_without_sales_gives_no_orders(spark, data_root):
    assert invent_orders(Warehouse(spark, f"{data_root}/sf0.001").fact_reseller_sales, year=1950).count() == 0
