import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.operators.sampling import bernoulli_sample as sample
from starweave.plans import dimensions as D
from starweave.plans import draws as R
from starweave.sources.warehouse import Warehouse
from tests.oracle import assert_same, duck

RUN = dt.date(2024, 2, 5)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_calendar_matches_sql(spark, data_root, which):
    root = f"{data_root}/{which}"
    assert_same(D.load_calendar(spark, root), duck(root), D.LOAD_CALENDAR_SQL)


def _keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_customer_laws(spark, data_root, which):
    root = f"{data_root}/{which}"
    w = Warehouse(spark, root)
    out = D.load_customer(spark, root).cache()
    src = w.dim_customer.distinct()
    n = src.count()
    high = w.dim_customer.agg(F.max("CustomerKey")).first()[0]
    assert _keys(out, "CustomerKey") == list(range(high + 1, high + 2 * n + 1))
    geo = {r[0] for r in w.dim_geography.select("GeographyKey").collect()}
    rows = out.collect()
    assert all(r.GeographyKey in geo for r in rows)
    assert all(r.CustomerAlternateKey == f"AW{r.CustomerKey:08d}" for r in rows)
    assert all(r.DateFirstPurchase == RUN - dt.timedelta(days=3) for r in rows)
    assert all(r.FirstName and r.LastName and r.EmailAddress and r.AddressLine1 and r.Phone for r in rows)
    assert all(r.BirthDate < RUN for r in rows)
    kept = ["Title", "MiddleName", "Gender", "YearlyIncome", "CommuteDistance", "AddressLine2"]
    want = Counter(tuple(r[c] for c in kept) for r in src.collect() for _ in range(2))
    assert Counter(tuple(r[c] for c in kept) for r in rows) == want
    again = D.load_customer(spark, root)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_employee_laws(spark, data_root, which):
    root = f"{data_root}/{which}"
    w = Warehouse(spark, root)
    src = {r.EmployeeKey: r for r in w.dim_employee.collect()}
    high = max(src)
    out = {r.EmployeeKey: r for r in D.load_employee(spark, root).collect()}
    ranked = sorted(src)
    assert sorted(out) == [high + i + 1 for i in range(len(ranked))]
    territories = {r[0] for r in w.dim_geography.select("SalesTerritoryKey").collect()}
    days = {r[0] for r in w.dim_date.select("FullDateAlternateKey").collect()}
    for i, old in enumerate(ranked):
        new = out[high + i + 1]
        o = src[old]
        assert new.ParentEmployeeKey == o.ParentEmployeeKey and new.Title == o.Title and new.EndDate == o.EndDate
        assert new.SalesTerritoryKey in territories and new.HireDate in days and new.StartDate == RUN
        assert new.FirstName and new.Phone and new.EmergencyContactPhone and new.BirthDate < RUN


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_reseller_laws(spark, data_root, which):
    root = f"{data_root}/{which}"
    w = Warehouse(spark, root)
    n = w.dim_reseller.distinct().count()
    high = w.dim_reseller.agg(F.max("ResellerKey")).first()[0]
    alt_high = max(int(r[0].strip()[2:]) for r in w.dim_reseller.select("ResellerAlternateKey").collect())
    rows = D.load_reseller(spark, root).collect()
    assert sorted(r.ResellerKey for r in rows) == list(range(high + 1, high + n + 1))
    assert sorted(r.ResellerAlternateKey for r in rows) == [f"AW{alt_high + i:08d}" for i in range(1, n + 1)]
    types = {r[0] for r in w.dim_reseller.select("BusinessType").distinct().collect()}
    geo = {r[0] for r in w.dim_geography.select("GeographyKey").collect()}
    for r in rows:
        assert r.BusinessType in types and r.GeographyKey in geo
        assert (r.NumberEmployees is None) == (r.BusinessType == "Warehouse")
        assert r.NumberEmployees is None or 10 <= r.NumberEmployees <= 25
        assert r.OrderFrequency in {"A", "Q", "S"}
        assert (r.OrderMonth is None) == (r.FirstOrderYear is None) == (r.LastOrderYear is None)
        assert r.LastOrderYear is None or r.LastOrderYear >= r.FirstOrderYear
        assert 8000000 <= r.AnnualSales <= 300000000 and 8000000 <= r.AnnualRevenue <= 300000000
        assert r.MinPaymentType in {1, 2, 3, None}
        assert r.MinPaymentAmount == {2: 300, 3: 600}.get(r.MinPaymentType)
        assert 1984 <= r.YearOpened <= 2004
        assert all([r.ResellerName, r.Phone, r.AddressLine1, r.AddressLine2, r.BankName, r.ProductLine])


def test_bernoulli_sample_laws(spark, data_root):
    fact = Warehouse(spark, f"{data_root}/sf0.1").fact_reseller_sales
    n = fact.count()
    kept = sample(fact, 0.75, 42)
    k = kept.count()
    assert 0.73 <= k / n <= 0.77
    shuffled = sample(fact.repartition(11, "ProductKey").orderBy(F.rand(3)), 0.75, 42)
    assert kept.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(kept).count() == 0
    assert sample(fact, 0.0, 42).count() == 0 and sample(fact, 1.0, 42).count() == n
    assert sample(fact, 0.75, 7).exceptAll(kept).count() > 0


def test_bernoulli_decides_copies_independently(spark):
    df = spark.createDataFrame([("same",)] * 4000, "v string")
    k = sample(df, 0.5, 1).count()
    assert 1800 < k < 2200


def test_draw_queries(spark, sf001):
    w = Warehouse(spark, sf001)
    n_cust = w.dim_customer.count()
    fk = R.assign_foreign_keys(spark, sf001).collect()
    geo = {r[0] for r in w.dim_geography.select("GeographyKey").collect()}
    assert len(fk) == n_cust and all(r.GeographyKey in geo for r in fk)
    rs = R.resample_rows(spark, sf001).collect()
    assert sorted(r.draw for r in rs) == list(range(1, 1001))
    pairs = {(r.CustomerKey, r.GeographyKey) for r in w.dim_customer.collect()}
    assert all((r.CustomerKey, r.GeographyKey) in pairs for r in rs)
    cat = R.fill_categorical(spark, sf001).collect()
    assert {r.OrderFrequency for r in cat} <= {"A", "Q", "S", None}
    num = R.fill_numeric(spark, sf001).collect()
    assert all(8000000 <= r.AnnualSales <= 300000000 and 1984 <= r.YearOpened <= 2004
               and 0.01 <= r.MinPaymentShare < 0.60 for r in num)
    dep = R.fill_dependent(spark, sf001).collect()
    assert all((r.NumberEmployees is None) == (r.BusinessType == "Warehouse") for r in dep)
    ident = R.substitute_identities(spark, sf001).collect()
    assert len(ident) == n_cust
    for r in ident:
        assert r.EmailAddress.count("@") == 1 and "." in r.EmailAddress.split("@")[1]
        assert dt.date(1930, 1, 1) <= r.BirthDate <= dt.date(2006, 2, 5)
        assert set(r.Phone) <= set("0123456789 ()-") and r.AddressLine1.split(" ")[0].isdigit()


def test_empty_domain_raises(spark):
    from starweave.operators.sampling import assign_foreign_keys
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    empty = spark.createDataFrame([], "g long")
    with pytest.raises(Exception):
        assign_foreign_keys(rows, empty, "g", "g", 42).collect()


def _before_windows(df):
    """Columns that reach the tasks that number rows."""
    return re.findall(r"Window .*\n\W*(Project \[[^\n]*)", df._jdf.queryExecution().optimizedPlan().toString())


def test_new_members_are_numbered_without_columns_that_are_replaced(spark, tmp_path):
    spark.createDataFrame([(1, 1, "a@b.c", "keep")], "CustomerKey long, GeographyKey long, EmailAddress string, Title string") \
         .write.parquet(f"{tmp_path}/customers")
    customers = spark.read.parquet(f"{tmp_path}/customers")
    cloned = D.clone_customers(customers, customers, RUN)
    assert [r.CustomerKey for r in cloned.orderBy("CustomerKey").collect()] == [2, 3]
    windows = [columns for columns in _before_windows(cloned) if "_clone" in columns or "_rid_a" in columns]
    assert windows and not any(re.search(r"(?:\[|, )EmailAddress#", columns) for columns in windows)
