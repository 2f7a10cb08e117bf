"""Analyses across facts: products bought together, team sales, synthetic against real sales, shift checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.operators.hierarchy import chain_members
from starweave.operators.shape import distinct_rows
from starweave.session import ensure_checkpoint_dir
from starweave.sources.warehouse import Warehouse

MONEY_SUM = "decimal(29,4)"

# ---------------------------------------------------------------- products bought together


def product_pairs(sales: DataFrame, product: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all orders hold together, with support and lift.

    Only products that are frequent by themselves can form a frequent pair.
    There are at most (products per order) / ``min_share`` of them, few enough for
    every task to hold, so orders are cut down to these before pairs are formed.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    number = F.upper(F.trim("SalesOrderNumber"))
    names = product.select("ProductKey", "ProductAlternateKey").distinct()
    orders = (sales.select(number.alias("order_number"), "ProductKey").where("order_number IS NOT NULL").distinct()
              .join(names, "ProductKey", "left").groupBy("order_number")
              .agg(F.sort_array(F.collect_set("ProductAlternateKey")).alias("products"))
              .select("products").checkpoint())
    n = orders.count()
    least = Decimal(str(min_share)) * n
    single = (orders.select(F.explode("products").alias("product")).groupBy("product")
              .agg(F.count("*").alias("orders")).where(F.col("orders") >= F.lit(least)).checkpoint())
    together = (orders.withColumn("number", F.monotonically_increasing_id())
                .select("number", F.explode("products").alias("product"))
                .join(F.broadcast(single.select("product")), "product")
                .groupBy("number").agg(F.sort_array(F.collect_list("product")).alias("products"))
                .select("products", F.posexplode("products").alias("place", "product_a"))
                .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
                .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
                .where(F.col("orders_together") >= F.lit(least)))
    for side in ("a", "b"):
        together = together.join(single.select(F.col("product").alias(f"product_{side}"),
                                               F.col("orders").cast("double").alias(f"orders_{side}")), f"product_{side}")
    count = F.col("orders_together")
    return together.select("product_a", "product_b", "orders_together", (count / F.lit(float(max(n, 1)))).alias("support"),
                           (count * F.lit(float(n)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products found together in a thousandth of all reseller orders or more."""
    w = Warehouse(spark, root)
    return product_pairs(w.fact_reseller_sales, w.dim_product)


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH o AS (SELECT DISTINCT upper(trim(SalesOrderNumber)) AS nr, ProductAlternateKey AS p
           FROM fact_reseller_sales LEFT JOIN dim_product USING (ProductKey)),
n AS (SELECT count(DISTINCT nr) AS n FROM o),
s AS (SELECT p, count(*) AS c FROM o WHERE p IS NOT NULL GROUP BY p),
t AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
      FROM o a JOIN o b ON a.nr = b.nr AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / n AS support,
       orders_together * CAST(n AS DOUBLE) / (x.c * y.c) AS lift
FROM t, n JOIN s x ON x.p = product_a JOIN s y ON y.p = product_b WHERE orders_together * 1000 >= n
"""

# ---------------------------------------------------------------- team sales


def sales_of_teams(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Sales for each employee and year: their own, and those of everyone whose managers lead to them."""
    own = (distinct_rows(sales, ["EmployeeKey", "OrderDate", "SalesAmount"])
           .groupBy("EmployeeKey", F.year("OrderDate").alias("year"))
           .agg(F.coalesce(F.sum("SalesAmount"), F.lit(0)).cast(MONEY_SUM).alias("sales"), F.count("*").alias("lines")))
    teams = chain_members(employees, "EmployeeKey", "ParentEmployeeKey")
    found = teams.join(own, teams.member == own.EmployeeKey).drop("EmployeeKey")
    return found.groupBy(F.col("top").alias("EmployeeKey"), "year").agg(
        F.coalesce(F.sum(F.when(F.col("member") == F.col("top"), F.col("sales"))), F.lit(0)).cast(MONEY_SUM).alias("own_sales"),
        F.sum("sales").cast(MONEY_SUM).alias("team_sales"), F.sum("lines").alias("team_lines"), F.count("*").alias("sellers"))


def team_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly reseller sales of every employee's whole team."""
    w = Warehouse(spark, root)
    return sales_of_teams(w.fact_reseller_sales, w.dim_employee)


TEAM_SALES_SQL = """
WITH RECURSIVE t(top, member) AS (
  SELECT EmployeeKey, EmployeeKey FROM dim_employee
  UNION SELECT t.top, e.EmployeeKey FROM t JOIN dim_employee e ON e.ParentEmployeeKey = t.member),
own AS (SELECT EmployeeKey AS member, year(OrderDate) AS year, sum(SalesAmount) AS s, count(*) AS n
        FROM (SELECT DISTINCT * FROM fact_reseller_sales) GROUP BY ALL)
SELECT top AS EmployeeKey, year, coalesce(sum(s) FILTER (top = member), 0) AS own_sales, sum(s) AS team_sales,
       sum(n) AS team_lines, count(*) AS sellers
FROM t JOIN own USING (member) GROUP BY ALL
"""

# ---------------------------------------------------------------- synthetic against real sales


def daily_sales_of_both(internet: DataFrame, reseller: DataFrame) -> DataFrame:
    """Lines and sales a day of both facts; a fact without lines on a day has zeros."""
    sides = {"internet": internet, "reseller": reseller}
    days = [distinct_rows(fact, ["OrderDate", "SalesAmount"]).where("OrderDate IS NOT NULL")
            .groupBy(F.to_date("OrderDate").alias("order_day"))
            .agg(F.count("*").alias(f"{side}_lines"), F.sum("SalesAmount").cast(MONEY_SUM).alias(f"{side}_sales"))
            for side, fact in sides.items()]
    both = days[0].join(days[1], "order_day", "full")
    return both.select("order_day", *[
        F.coalesce(f"{side}_{what}", F.lit(0)).cast(kind).alias(f"{side}_{what}")
        for side in sides for what, kind in (("lines", "long"), ("sales", MONEY_SUM))])


def internet_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines and sales of the created order lines beside those of the reseller fact."""
    w = Warehouse(spark, root)
    return daily_sales_of_both(w.fact_internet_sales, w.fact_reseller_sales)


INTERNET_SALES_DAILY_SQL = """
WITH l AS (SELECT CAST(OrderDate AS DATE) AS d, SalesAmount AS i, NULL AS r, 1 AS ni, 0 AS nr
           FROM (SELECT DISTINCT * FROM fact_internet_sales)
           UNION ALL SELECT CAST(OrderDate AS DATE), NULL, SalesAmount, 0, 1
           FROM (SELECT DISTINCT * FROM fact_reseller_sales))
SELECT d AS order_day, sum(ni) AS internet_lines, coalesce(sum(i), 0) AS internet_sales, sum(nr) AS reseller_lines,
       coalesce(sum(r), 0) AS reseller_sales FROM l WHERE d IS NOT NULL GROUP BY d
"""

COMPARED = ("OrderQuantity", "UnitPrice", "UnitPriceDiscountPct", "DiscountAmount", "ProductStandardCost",
            "SalesAmount", "TaxAmt", "Freight")


def distribution_gaps(synthetic: DataFrame, real: DataFrame, measures: tuple[str, ...] = COMPARED) -> DataFrame:
    """For each measure the counts and means of both sides and the largest gap between their distributions.

    Equal values are counted first.  The counts are then sorted over ranges of
    (measure, value), and each range adds its running shares to those of the
    ranges before it, so no task sees all values of a measure.
    """
    ensure_checkpoint_dir(real.sparkSession)

    def values(fact: DataFrame, s: int, r: int) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).cast("decimal(19,4)").alias("value"))
                           for m in measures])
        return distinct_rows(fact, measures).select(F.inline(listed)).where("value IS NOT NULL").groupBy(
            "column_name", "value").agg((F.count("*") * s).alias("s"), (F.count("*") * r).alias("r"))

    counts = (values(synthetic, 1, 0).unionAll(values(real, 0, 1)).groupBy("column_name", "value")
              .agg(F.sum("s").alias("s"), F.sum("r").alias("r")))
    # The range number of a row must not change on a retry, so it is written with the row.
    ranged = (counts.repartitionByRange("column_name", "value")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    parts = ranged.groupBy("column_name", "part").agg(F.sum("s").alias("s"), F.sum("r").alias("r")).select(
        "column_name", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "sr"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "sr"])
    inside = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(c: str) -> Column:
        return F.try_divide(F.sum(c).over(inside) + F.col(f"{c}_before"), F.col(f"{c}_all"))

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(c)).cast("double"), F.sum(c).cast("double"))

    found = (ranged.join(parts, ["column_name", "part"]).withColumn("gap", F.abs(share("s") - share("r")))
             .groupBy("column_name").agg(F.sum("s").alias("synthetic_values"), F.sum("r").alias("real_values"),
                                         mean("s").alias("synthetic_mean"), mean("r").alias("real_mean"),
                                         F.max("gap").alias("gap")))
    named = real.sparkSession.createDataFrame([(m,) for m in measures], "column_name string")
    return named.join(found, "column_name", "left").fillna(0, ["synthetic_values", "real_values"])


def synthetic_sales_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """How closely the measures of created order lines follow those of reseller lines."""
    w = Warehouse(spark, root)
    return distribution_gaps(w.fact_internet_sales, w.fact_reseller_sales)


SYNTHETIC_SALES_FIDELITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_internet_sales), r AS (SELECT DISTINCT * FROM fact_reseller_sales),
v AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, CAST({m} AS DECIMAL(19,4)) AS value, {a} AS s, {1 - a} AS r FROM {side}"
    for m in COMPARED for side, a in (("s", 1), ("r", 0))) + """),
c AS (SELECT *, sum(s) OVER w / nullif(sum(s) OVER (PARTITION BY column_name), 0) AS fs,
             sum(r) OVER w / nullif(sum(r) OVER (PARTITION BY column_name), 0) AS fr
      FROM v WHERE value IS NOT NULL WINDOW w AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, sum(s) AS synthetic_values, sum(r) AS real_values, avg(value) FILTER (s = 1) AS synthetic_mean,
       avg(value) FILTER (r = 1) AS real_mean, max(abs(fs - fr)) AS gap FROM c GROUP BY column_name
"""

# ---------------------------------------------------------------- shift checks

SHIFTS = ("AM", "PM1", "PM2", "Midnight")
#: Smallest and largest allowed value of each measure.
SHIFT_RANGES = {
    "LevelOneOperators": (1, 29), "LevelTwoOperators": (1, 29), "Calls": (100, 399), "AverageTimePerIssue": (100, 399),
    "AutomaticResponses": (50, 199), "Orders": (50, 559), "IssueRaised": (0, 5),
}


def shift_issues(shifts: DataFrame) -> DataFrame:
    """One row for each day, shift and issue: missing, repeated or unknown shifts and wrong or impossible values."""
    weekday = F.dayofweek("Date").between(2, 6)
    fine = {m: F.col(m).between(*limits) for m, limits in SHIFT_RANGES.items()}
    fine["ServiceGrade"] = (F.col("ServiceGrade") >= 0.01) & (F.col("ServiceGrade") < 0.6)
    faulty = {m: ~F.coalesce(ok, F.lit(False)) for m, ok in sorted(fine.items())}
    wrong = {
        "unknown_shift": ~F.coalesce(F.col("Shift").isin(*SHIFTS), F.lit(False)),
        "wrong_date_key": ~F.col("DateKey").eqNullSafe(date_key("Date")),
        "wrong_wage_type": ~F.col("WageType").eqNullSafe(F.when(weekday, "weekday").otherwise("holiday")),
        "wrong_total": ~F.col("TotalOperators").eqNullSafe(F.col("LevelOneOperators") + F.col("LevelTwoOperators")),
        "out_of_range": F.array_contains(F.array(*faulty.values()), True),
    }
    counted = shifts.where("Date IS NOT NULL").groupBy("Date", "Shift").agg(
        F.count("*").alias("repeated"), *[F.count_if(test).alias(issue) for issue, test in wrong.items()],
        F.array_compact(F.array(*[F.when(F.max(test), m) for m, test in faulty.items()])).alias("measures"))
    issues = F.array(F.struct(F.lit("repeated").alias("issue"), F.when(F.col("repeated") > 1, F.col("repeated")).alias("rows")),
                     *[F.struct(F.lit(issue).alias("issue"), F.nullif(F.col(issue), F.lit(0)).alias("rows")) for issue in wrong])
    found = counted.select("Date", "Shift", "measures", F.inline(issues)).where("rows IS NOT NULL").select(
        "Date", "Shift", "issue", "rows", F.when(F.col("issue") == "out_of_range", F.array_join("measures", ",")).alias("detail"))
    days = shifts.agg(F.min("Date").alias("low"), F.max("Date").alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high")).alias("Date"))
    missing = days.select("Date", F.explode(F.array(*map(F.lit, SHIFTS))).alias("Shift")).join(
        shifts.select("Date", "Shift").distinct(), ["Date", "Shift"], "left_anti")
    return found.unionByName(missing.select("Date", "Shift", F.lit("missing").alias("issue"),
                                            F.lit(0).cast("long").alias("rows"), F.lit(None).cast("string").alias("detail")))


def shift_fact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Faults of the call-centre fact by day and shift."""
    return shift_issues(Warehouse(spark, root).fact_call_center)


SHIFT_FACT_AUDIT_SQL = """
WITH m AS (SELECT *, list_filter([
    CASE WHEN AutomaticResponses BETWEEN 50 AND 199 THEN NULL ELSE 'AutomaticResponses' END,
    CASE WHEN AverageTimePerIssue BETWEEN 100 AND 399 THEN NULL ELSE 'AverageTimePerIssue' END,
    CASE WHEN Calls BETWEEN 100 AND 399 THEN NULL ELSE 'Calls' END,
    CASE WHEN IssueRaised BETWEEN 0 AND 5 THEN NULL ELSE 'IssueRaised' END,
    CASE WHEN LevelOneOperators BETWEEN 1 AND 29 THEN NULL ELSE 'LevelOneOperators' END,
    CASE WHEN LevelTwoOperators BETWEEN 1 AND 29 THEN NULL ELSE 'LevelTwoOperators' END,
    CASE WHEN Orders BETWEEN 50 AND 559 THEN NULL ELSE 'Orders' END,
    CASE WHEN ServiceGrade >= 0.01 AND ServiceGrade < 0.6 THEN NULL ELSE 'ServiceGrade' END], lambda x: x IS NOT NULL) AS bad
  FROM fact_call_center WHERE Date IS NOT NULL),
i AS (
  SELECT Date, Shift, 'repeated' AS issue, count(*) AS rows, NULL AS detail FROM m GROUP BY ALL HAVING count(*) > 1
  UNION ALL SELECT Date, Shift, 'unknown_shift', count(*), NULL FROM m
    WHERE coalesce(Shift NOT IN ('AM', 'PM1', 'PM2', 'Midnight'), true) GROUP BY ALL
  UNION ALL SELECT Date, Shift, 'wrong_date_key', count(*), NULL FROM m
    WHERE DateKey IS DISTINCT FROM CAST(strftime(Date, '%Y%m%d') AS INT) GROUP BY ALL
  UNION ALL SELECT Date, Shift, 'wrong_wage_type', count(*), NULL FROM m
    WHERE WageType IS DISTINCT FROM CASE WHEN isodow(Date) <= 5 THEN 'weekday' ELSE 'holiday' END GROUP BY ALL
  UNION ALL SELECT Date, Shift, 'wrong_total', count(*), NULL FROM m
    WHERE TotalOperators IS DISTINCT FROM LevelOneOperators + LevelTwoOperators GROUP BY ALL
  UNION ALL SELECT Date, Shift, 'out_of_range', count(*),
    array_to_string(list_sort(list_distinct(flatten(list(bad)))), ',') FROM m WHERE len(bad) > 0 GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM fact_call_center)
SELECT * FROM i UNION ALL
SELECT d.Date, s.Shift, 'missing', 0, NULL FROM d, (SELECT unnest(['AM', 'PM1', 'PM2', 'Midnight']) AS Shift) s
WHERE NOT EXISTS (SELECT 1 FROM fact_call_center f WHERE f.Date = d.Date AND f.Shift = s.Shift)
"""
