"""Data-quality audits of the warehouse: orphans, conflicts, calendar faults, late orders,
product versions, line validation and hierarchies."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starweave.functions.dates import CALENDAR_COLUMNS, calendar_row, date_key, decode_date_key
from starweave.functions.ids import normalise_prefixed, parse_prefixed_number
from starweave.operators.hierarchy import resolve_chains
from starweave.operators.numbering import distinct_with_counts, range_bucket
from starweave.operators.shape import distinct_rows
from starweave.sources.warehouse import Warehouse

# ---------------------------------------------------------------- orphan_foreign_keys

FOREIGN_KEYS = [
    ("fact_reseller_sales", "ProductKey", "dim_product", "ProductKey"),
    ("fact_reseller_sales", "ResellerKey", "dim_reseller", "ResellerKey"),
    ("fact_reseller_sales", "EmployeeKey", "dim_employee", "EmployeeKey"),
    ("fact_reseller_sales", "PromotionKey", "dim_promotion", "PromotionKey"),
    ("fact_reseller_sales", "SalesTerritoryKey", "dim_geography", "SalesTerritoryKey"),
    ("fact_reseller_sales", "OrderDateKey", "dim_date", "DateKey"),
    ("fact_reseller_sales", "ShipDateKey", "dim_date", "DateKey"),
    ("fact_product_inventory", "ProductKey", "dim_product", "ProductKey"),
    ("fact_product_inventory", "DateKey", "dim_date", "DateKey"),
    ("fact_survey_response", "CustomerKey", "dim_customer", "CustomerKey"),
    ("fact_survey_response", "ProductSubcategoryKey", "dim_product_subcategory", "ProductSubcategoryKey"),
    ("fact_survey_response", "ProductCategoryKey", "dim_product_category", "ProductCategoryKey"),
    ("dim_customer", "GeographyKey", "dim_geography", "GeographyKey"),
    ("dim_reseller", "GeographyKey", "dim_geography", "GeographyKey"),
    ("dim_employee", "ParentEmployeeKey", "dim_employee", "EmployeeKey"),
    ("dim_product", "ProductSubcategoryKey", "dim_product_subcategory", "ProductSubcategoryKey"),
]


def orphan_counts(tables: dict[str, DataFrame], relationships=FOREIGN_KEYS) -> DataFrame:
    """Per relationship: child rows and distinct keys whose non-null key has no parent.

    Child keys are counted per key first (combined map-side), so only distinct
    keys meet the parent keys in the anti join.
    """
    parts = []
    for child, ccol, parent, pcol in relationships:
        keys = (tables[child].where(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        orphans = keys.join(parents, "_k", "left_anti")
        parts.append(orphans.agg(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys whose foreign key matches no row of the referenced table, per relationship."""
    w = Warehouse(spark, root)
    names = {t for rel in FOREIGN_KEYS for t in (rel[0], rel[2])}
    return orphan_counts({t: w.table(t) for t in names})


ORPHAN_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{cc}' AS column_name, count(*) AS orphan_rows, "
    f"count(DISTINCT c.{cc}) AS orphan_keys FROM {c} c "
    f"WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pc} = c.{cc})"
    for c, cc, p, pc in FOREIGN_KEYS)

# ---------------------------------------------------------------- customer_key_conflicts

def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    counted = distinct_with_counts(df, "_copies")
    return (counted.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                     F.sum("_copies").cast("long").alias("rows"))
            .where(F.col("versions") >= 2))


def customer_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys reused for different people (not mere exact repeats)."""
    return key_conflicts(Warehouse(spark, root).dim_customer, "CustomerKey")


CUSTOMER_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM dim_customer GROUP BY ALL)
SELECT CustomerKey, count(*) AS versions, sum(c) AS rows FROM d GROUP BY CustomerKey HAVING count(*) >= 2
"""

# ---------------------------------------------------------------- customer_email_duplicates

def _normalise_email_text(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value.strip()).casefold()
    return text or None


@F.pandas_udf(StringType())
def normalise_email(emails: pd.Series) -> pd.Series:
    """Trim white space, compose accents (NFC) and case-fold; empty becomes null."""
    return emails.map(_normalise_email_text)


def email_duplicates(customers: DataFrame) -> DataFrame:
    pairs = customers.select("CustomerKey", "EmailAddress").distinct()
    normalised = pairs.select("CustomerKey", normalise_email("EmailAddress").alias("email"))
    return (normalised.where(F.col("email").isNotNull() & F.col("CustomerKey").isNotNull())
            .groupBy("email")
            .agg(F.count_distinct("CustomerKey").alias("customers"),
                 F.min("CustomerKey").alias("min_key"), F.max("CustomerKey").alias("max_key"))
            .where(F.col("customers") >= 2))


def customer_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing an email once blanks, case and accent composition are normalised."""
    return email_duplicates(Warehouse(spark, root).dim_customer)

# ---------------------------------------------------------------- calendar_audit / fill_calendar_gaps

def _missing_days(calendar: DataFrame) -> DataFrame:
    bounds = calendar.agg(F.min("FullDateAlternateKey").alias("lo"), F.max("FullDateAlternateKey").alias("hi"))
    span = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    present = calendar.select(F.col("FullDateAlternateKey").alias("day")).distinct()
    return span.join(present, "day", "left_anti")


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Full calendar rows for days missing between the calendar's first and last day."""
    return _missing_days(calendar).select(*calendar_row("day"))


def fill_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for the days missing between the first and last day of the calendar."""
    return calendar_gaps(Warehouse(spark, root).dim_date)


def audit_calendar(calendar: DataFrame) -> DataFrame:
    expected = dict(zip(CALENDAR_COLUMNS, calendar_row("FullDateAlternateKey")))
    rows = calendar.select(*CALENDAR_COLUMNS)
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(expected[name]), F.lit(name)) for name in CALENDAR_COLUMNS]))
    wrong = (rows.select("DateKey", diffs.alias("_d")).where(F.size("_d") > 0)
             .groupBy("DateKey").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_d")))).alias("_d"))
             .select("DateKey", F.lit("wrong_value").alias("issue"), F.concat_ws(",", "_d").alias("detail")))
    dup = (rows.groupBy("DateKey").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .select("DateKey", F.lit("duplicate").alias("issue"), F.lit(None).cast("string").alias("detail")))
    missing = _missing_days(calendar).select(date_key("day").alias("DateKey"), F.lit("missing").alias("issue"),
                                             F.lit(None).cast("string").alias("detail"))
    return dup.unionByName(missing).unionByName(wrong)


def calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, missing and wrong days of the calendar dimension."""
    return audit_calendar(Warehouse(spark, root).dim_date)


_DAY_EN = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"
_DAY_ES = "['domingo','lunes','martes','miércoles','jueves','viernes','sábado']"
_DAY_FR = "['dimanche','lundi','mardi','mercredi','jeudi','vendredi','samedi']"
_MON_EN = ("['January','February','March','April','May','June','July','August','September','October',"
           "'November','December']")
_MON_ES = ("['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre',"
           "'noviembre','diciembre']")
_MON_FR = ("['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre',"
           "'novembre','décembre']")
_F = "(d + INTERVAL 3 MONTH)"
CALENDAR_EXPECTED_SQL = {
    "DateKey": "CAST(strftime(d, '%Y%m%d') AS INTEGER)",
    "FullDateAlternateKey": "d",
    "DayNumberOfWeek": "dayofweek(d) + 1",
    "EnglishDayNameOfWeek": f"{_DAY_EN}[dayofweek(d) + 1]",
    "SpanishDayNameOfWeek": f"{_DAY_ES}[dayofweek(d) + 1]",
    "FrenchDayNameOfWeek": f"{_DAY_FR}[dayofweek(d) + 1]",
    "DayNumberOfMonth": "day(d)",
    "DayNumberOfYear": "dayofyear(d)",
    "WeekNumberOfYear": "week(d)",
    "EnglishMonthName": f"{_MON_EN}[month(d)]",
    "SpanishMonthName": f"{_MON_ES}[month(d)]",
    "FrenchMonthName": f"{_MON_FR}[month(d)]",
    "MonthNumberOfYear": "month(d)",
    "CalendarQuarter": "quarter(d)",
    "CalendarYear": "year(d)",
    "CalendarSemester": "CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END",
    "FiscalQuarter": f"quarter({_F})",
    "FiscalYear": f"year({_F})",
    "FiscalSemester": f"CASE WHEN month({_F}) <= 6 THEN 1 ELSE 2 END",
}

CALENDAR_AUDIT_SQL = """
WITH e AS (SELECT *, FullDateAlternateKey AS d FROM dim_date),
w AS (SELECT DateKey, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM ({x}) THEN '{c}' END" for c, x in CALENDAR_EXPECTED_SQL.items()) + """],
      lambda x: x IS NOT NULL) AS diffs FROM e)
SELECT DateKey, 'duplicate' AS issue, NULL AS detail FROM dim_date GROUP BY DateKey HAVING count(*) > 1
UNION ALL
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER), 'missing', NULL
FROM (SELECT unnest(generate_series(min(FullDateAlternateKey), max(FullDateAlternateKey), INTERVAL 1 DAY))::DATE AS d
      FROM dim_date) s
WHERE d NOT IN (SELECT FullDateAlternateKey FROM dim_date WHERE FullDateAlternateKey IS NOT NULL)
UNION ALL
SELECT DateKey, 'wrong_value', array_to_string(list_sort(list_distinct(flatten(list(diffs)))), ',')
FROM w WHERE len(diffs) > 0 GROUP BY DateKey
"""

FILL_CALENDAR_GAPS_SQL = """
SELECT """ + ", ".join(f"{x} AS {c}" for c, x in CALENDAR_EXPECTED_SQL.items()) + """
FROM (SELECT unnest(generate_series(min(FullDateAlternateKey), max(FullDateAlternateKey), INTERVAL 1 DAY))::DATE AS d
      FROM dim_date) s
WHERE d NOT IN (SELECT FullDateAlternateKey FROM dim_date WHERE FullDateAlternateKey IS NOT NULL)
"""

# ---------------------------------------------------------------- late_orders

def late_order_days(sales: DataFrame) -> DataFrame:
    """Orders dated before some order with a smaller number, with the lag in days.

    The running maximum over order numbers is computed in two phases (per
    bucket of numbers, then a prefix over the small bucket table), so no
    single task sees every order.
    """
    orders = (sales.select(parse_prefixed_number("SalesOrderNumber", "SO").alias("order_number"),
                           F.to_date("OrderDate").alias("day"))
              .where(F.col("order_number").isNotNull())
              .groupBy("order_number").agg(F.min("day").alias("order_day")))
    orders = orders.withColumn("_bucket", range_bucket(orders, "order_number"))
    per_bucket = orders.groupBy("_bucket").agg(F.max("order_day").alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_prefix"))
    inside = Window.partitionBy("_bucket").orderBy("order_number").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_prefix"), F.max("order_day").over(inside))
    return (orders.join(prefix, "_bucket").withColumn("_prior", prior)
            .where(F.col("order_day") < F.col("_prior"))
            .select("order_number", "order_day",
                    F.datediff("_prior", "order_day").cast("int").alias("lag_days")))


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders entered late: dated earlier than an order with a smaller number."""
    return late_order_days(Warehouse(spark, root).fact_reseller_sales)


LATE_ORDERS_SQL = """
WITH o AS (
  SELECT CAST(substr(trim(SalesOrderNumber), 3) AS BIGINT) AS order_number, min(CAST(OrderDate AS DATE)) AS order_day
  FROM fact_reseller_sales WHERE regexp_full_match(trim(SalesOrderNumber), '(?i)SO[0-9]+') GROUP BY 1),
p AS (SELECT *, max(order_day) OVER (ORDER BY order_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM o)
SELECT order_number, order_day, CAST(date_diff('day', order_day, prior_max) AS INTEGER) AS lag_days
FROM p WHERE order_day < prior_max
"""

# ---------------------------------------------------------------- current_product_versions

def current_versions(product: DataFrame) -> DataFrame:
    is_current = F.col("Status") == F.lit("Current")
    payload = F.struct("StartDate", "ProductKey", "StandardCost", "ListPrice")
    agg = (product.groupBy("ProductAlternateKey")
           .agg(F.count(F.lit(1)).alias("versions"),
                F.count(F.when(is_current, 1)).alias("_n_current"),
                F.max(F.when(is_current, payload)).alias("_current"),
                F.max(payload).alias("_latest")))
    pick = F.when(F.col("_n_current") == 1, F.col("_current")).otherwise(F.col("_latest"))
    return agg.select("ProductAlternateKey", pick.ProductKey.alias("ProductKey"),
                      pick.StandardCost.alias("StandardCost"), pick.ListPrice.alias("ListPrice"),
                      pick.StartDate.alias("StartDate"), "versions")


def current_product_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every product in the product history."""
    return current_versions(Warehouse(spark, root).dim_product)


CURRENT_PRODUCT_VERSIONS_SQL = """
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY ProductAlternateKey) AS versions,
         count(*) FILTER (WHERE Status = 'Current') OVER (PARTITION BY ProductAlternateKey) AS n_current
  FROM dim_product),
k AS (SELECT *, row_number() OVER (PARTITION BY ProductAlternateKey
        ORDER BY CASE WHEN n_current = 1 AND Status = 'Current' THEN 0 ELSE 1 END, StartDate DESC, ProductKey DESC) AS rn FROM r)
SELECT ProductAlternateKey, ProductKey, StandardCost, ListPrice, StartDate, versions FROM k WHERE rn = 1
"""

# ---------------------------------------------------------------- product_cost_as_of_order

def cost_as_of_order(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Product version valid on each line's order date and its cost.

    Lines are reduced to distinct (product family, order time) points before
    meeting the version history, so the lookup grows with families x days,
    not with the fact.
    """
    lines = distinct_rows(sales, ["SalesOrderNumber", "SalesOrderLineNumber", "ProductKey", "OrderDate",
                                  "ProductStandardCost"])
    family = product.select("ProductKey", F.col("ProductAlternateKey").alias("_family"))
    lines = lines.join(family, "ProductKey", "left")
    points = lines.select("_family", "OrderDate").where(F.col("_family").isNotNull()).distinct()
    versions = product.select(F.col("ProductAlternateKey").alias("_family"), F.col("ProductKey").alias("_vkey"),
                              "StartDate", "EndDate", "StandardCost")
    valid = (points.join(versions, "_family")
             .where((F.col("StartDate") <= F.col("OrderDate"))
                    & (F.col("EndDate").isNull() | (F.col("OrderDate") < F.col("EndDate"))))
             .groupBy("_family", "OrderDate")
             .agg(F.max(F.struct("StartDate", "_vkey", "StandardCost")).alias("_v")))
    out = lines.join(valid, ["_family", "OrderDate"], "left")
    return out.select("SalesOrderNumber", "SalesOrderLineNumber", "ProductKey", "OrderDate",
                      F.col("_v._vkey").alias("asof_product_key"), F.col("_v.StandardCost").alias("asof_cost"),
                      (F.col("ProductStandardCost") != F.col("_v.StandardCost")).alias("cost_differs"))


def product_cost_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Product version and standard cost valid on each order line's date, flagging cost differences."""
    w = Warehouse(spark, root)
    return cost_as_of_order(w.fact_reseller_sales, w.dim_product)


PRODUCT_COST_AS_OF_ORDER_SQL = """
WITH lines AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM fact_reseller_sales)),
l AS (SELECT lines.*, p.ProductAlternateKey AS fam FROM lines LEFT JOIN dim_product p ON lines.ProductKey = p.ProductKey),
v AS (SELECT l.lid, l.SalesOrderNumber, l.SalesOrderLineNumber, l.ProductKey, l.OrderDate, l.ProductStandardCost,
             p.ProductKey AS vkey, p.StandardCost AS vcost,
             row_number() OVER (PARTITION BY l.lid ORDER BY p.StartDate DESC NULLS LAST, p.ProductKey DESC NULLS LAST) AS rn
      FROM l LEFT JOIN dim_product p ON p.ProductAlternateKey = l.fam AND p.StartDate <= l.OrderDate
           AND (p.EndDate IS NULL OR l.OrderDate < p.EndDate))
SELECT SalesOrderNumber, SalesOrderLineNumber, ProductKey, OrderDate, vkey AS asof_product_key, vcost AS asof_cost,
       ProductStandardCost <> vcost AS cost_differs
FROM v WHERE rn = 1
"""

# ---------------------------------------------------------------- order_line_validation

ORDER_LINE_VALIDATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
c AS (SELECT l.*, list_sort(list_filter([
   CASE WHEN try_strptime(lpad(CAST(DueDateKey AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL OR DueDateKey < 0 THEN 'bad_due_key' END,
   CASE WHEN ExtendedAmount <> UnitPrice * OrderQuantity THEN 'bad_extended' END,
   CASE WHEN NOT coalesce(regexp_full_match(upper(trim(SalesOrderNumber)), 'SO[0-9]+'), false) THEN 'bad_order_number' END,
   CASE WHEN OrderQuantity <= 0 THEN 'bad_quantity' END,
   CASE WHEN SalesAmount <> ExtendedAmount - DiscountAmount THEN 'bad_sales' END,
   CASE WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = l.OrderDateKey) THEN 'unknown_order_day' END,
   CASE WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.ProductKey = l.ProductKey) THEN 'unknown_product' END,
   CASE WHEN NOT EXISTS (SELECT 1 FROM dim_reseller r WHERE r.ResellerKey = l.ResellerKey) THEN 'unknown_reseller' END
   ], lambda x: x IS NOT NULL)) AS reasons FROM lines l)
SELECT SalesOrderNumber, SalesOrderLineNumber, ProductKey, ResellerKey, OrderDateKey, reasons FROM c WHERE len(reasons) > 0
"""


def _flag(df: DataFrame, key: str, parent: DataFrame, pkey: str, name: str) -> DataFrame:
    keys = parent.select(F.col(pkey).alias(key)).where(F.col(key).isNotNull()).distinct() \
        .withColumn(name, F.lit(True))
    return df.join(keys, key, "left").withColumn(name, F.col(name).isNull())


def line_checks(sales: DataFrame, product: DataFrame, reseller: DataFrame, calendar: DataFrame) -> DataFrame:
    """The lines, repeats included, with the sorted list of checks each one fails (empty when clean)."""
    lines = _flag(sales, "ProductKey", product, "ProductKey", "_unknown_product")
    lines = _flag(lines, "ResellerKey", reseller, "ResellerKey", "_unknown_reseller")
    lines = _flag(lines, "OrderDateKey", calendar, "DateKey", "_unknown_order_day")
    qty = F.col("OrderQuantity")
    checks: list[tuple[str, Column]] = [
        ("bad_due_key", decode_date_key("DueDateKey").isNull()),
        ("bad_extended", F.col("ExtendedAmount") != F.col("UnitPrice") * qty.cast("decimal(10,0)")),
        ("bad_order_number", ~F.coalesce(normalise_prefixed("SalesOrderNumber").rlike("^SO[0-9]+$"), F.lit(False))),
        ("bad_quantity", qty <= 0),
        ("bad_sales", F.col("SalesAmount") != F.col("ExtendedAmount") - F.col("DiscountAmount")),
        ("unknown_order_day", F.col("_unknown_order_day")),
        ("unknown_product", F.col("_unknown_product")),
        ("unknown_reseller", F.col("_unknown_reseller")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])))
    return (lines.withColumn("reasons", reasons)
            .drop("_unknown_product", "_unknown_reseller", "_unknown_order_day"))


def split_checked_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with reasons)."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return clean, bad


def order_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Order lines failing measure, date-key, order-number or dimension-key checks, with reasons."""
    w = Warehouse(spark, root)
    checked = line_checks(w.fact_reseller_sales, w.dim_product, w.dim_reseller, w.dim_date)
    _, bad = split_checked_lines(checked)
    return bad.distinct().select("SalesOrderNumber", "SalesOrderLineNumber", "ProductKey", "ResellerKey",
                      "OrderDateKey", "reasons")

#: The columns that the checks read.
CHECKED = ("ProductKey", "ResellerKey", "OrderDateKey", "DueDateKey", "SalesOrderNumber", "OrderQuantity", "UnitPrice",
           "ExtendedAmount", "DiscountAmount", "SalesAmount")


def line_audit_counts(checked: DataFrame) -> DataFrame:
    """One row: distinct lines checked, passed and quarantined."""
    failed = F.size("reasons") > 0
    return checked.agg(F.count(F.lit(1)).alias("checked"),
                       F.count(F.when(~failed, 1)).alias("passed"),
                       F.count(F.when(failed, 1)).alias("quarantined"))


def order_line_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines checked, passed on and quarantined by the line validation."""
    w = Warehouse(spark, root)
    lines = distinct_rows(w.fact_reseller_sales, CHECKED)
    return line_audit_counts(line_checks(lines, w.dim_product, w.dim_reseller, w.dim_date))


ORDER_LINE_AUDIT_COUNTS_SQL = """
WITH v AS (""" + ORDER_LINE_VALIDATION_SQL + """)
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_reseller_sales)) AS checked,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_reseller_sales)) - (SELECT count(*) FROM v) AS passed,
       (SELECT count(*) FROM v) AS quarantined
"""

# ---------------------------------------------------------------- employee_hierarchy

def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Depth, top manager and broken/loop flag of every employee's management chain."""
    emp = Warehouse(spark, root).dim_employee
    return resolve_chains(emp.select("EmployeeKey", "ParentEmployeeKey"), "EmployeeKey", "ParentEmployeeKey")

EMPLOYEE_HIERARCHY_SQL = """
WITH RECURSIVE chain(start_key, node, parent, depth, path) AS (
  SELECT EmployeeKey, EmployeeKey, ParentEmployeeKey, 1, [EmployeeKey] FROM dim_employee
  UNION ALL
  SELECT c.start_key, e.EmployeeKey, e.ParentEmployeeKey, c.depth + 1, list_append(c.path, e.EmployeeKey)
  FROM chain c JOIN dim_employee e ON e.EmployeeKey = c.parent
  WHERE NOT list_contains(c.path, e.EmployeeKey)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_key ORDER BY depth DESC) AS rn FROM chain)
         WHERE rn = 1)
SELECT start_key AS EmployeeKey,
  CAST(CASE WHEN parent IS NULL OR parent NOT IN (SELECT EmployeeKey FROM dim_employee) THEN depth END AS INTEGER) AS level,
  CASE WHEN parent IS NULL OR parent NOT IN (SELECT EmployeeKey FROM dim_employee) THEN node END AS top_key,
  NOT (parent IS NULL) AS broken
FROM last
"""

# ---------------------------------------------------------------- bridge and hierarchy lookups

def build_bridge(subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Subcategory English name -> category id and name; Spanish/French names of the smallest key."""
    cats = category.select(F.col("ProductCategoryKey").alias("id"),
                           F.trim("EnglishProductCategoryName").alias("productcategory")).distinct()
    members = subcategory.where(F.col("ProductCategoryKey").isNotNull()).select(
        F.trim("EnglishProductSubcategoryName").alias("EnglishProductSubcategoryName"),
        F.col("ProductCategoryKey").alias("id"),
        F.struct("ProductSubcategoryKey",
                 F.trim("SpanishProductSubcategoryName").alias("es"),
                 F.trim("FrenchProductSubcategoryName").alias("fr")).alias("_m"))
    grouped = members.groupBy("EnglishProductSubcategoryName", "id").agg(F.min("_m").alias("_m"))
    return (grouped.join(cats, "id")
            .select("id", "productcategory", "EnglishProductSubcategoryName",
                    F.col("_m.es").alias("SpanishProductSubcategoryName"),
                    F.col("_m.fr").alias("FrenchProductSubcategoryName"))
            .where(F.col("productcategory").isNotNull() & F.col("EnglishProductSubcategoryName").isNotNull()
                   & F.col("SpanishProductSubcategoryName").isNotNull()
                   & F.col("FrenchProductSubcategoryName").isNotNull()))


def load_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The subcategory-name to category bridge built from the product hierarchy."""
    w = Warehouse(spark, root)
    return build_bridge(w.dim_product_subcategory, w.dim_product_category)


LOAD_BRIDGE_SQL = """
WITH cats AS (SELECT DISTINCT ProductCategoryKey AS id, trim(EnglishProductCategoryName) AS productcategory FROM dim_product_category),
m AS (SELECT trim(EnglishProductSubcategoryName) AS en, ProductCategoryKey AS id,
             arg_min(trim(SpanishProductSubcategoryName), ProductSubcategoryKey) AS es,
             arg_min(trim(FrenchProductSubcategoryName), ProductSubcategoryKey) AS fr
      FROM dim_product_subcategory WHERE ProductCategoryKey IS NOT NULL GROUP BY 1, 2)
SELECT m.id, c.productcategory, m.en AS EnglishProductSubcategoryName, m.es AS SpanishProductSubcategoryName,
       m.fr AS FrenchProductSubcategoryName
FROM m JOIN cats c ON m.id = c.id
"""


def lookup_through_bridge(members: DataFrame, bridge: DataFrame, name_col: str) -> DataFrame:
    """Each member's category by exact English name: matched, ambiguous or no_match."""
    per_name = bridge.groupBy(F.col("EnglishProductSubcategoryName").alias("_name")).agg(
        F.count(F.lit(1)).alias("_matches"), F.min("id").alias("_id"))
    out = members.join(per_name, members[name_col] == per_name["_name"], "left")
    status = (F.when(F.col("_matches") == 1, F.lit("matched"))
              .when(F.col("_matches") > 1, F.lit("ambiguous")).otherwise(F.lit("no_match")))
    return (out.withColumn("status", status)
            .withColumn("_bridge_id", F.when(F.col("_matches") == 1, F.col("_id")).cast("long"))
            .drop("_name", "_matches", "_id"))


def bridge_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each subcategory's category through the bridge by exact English name, with match status."""
    w = Warehouse(spark, root)
    bridge = build_bridge(w.dim_product_subcategory, w.dim_product_category)
    members = w.dim_product_subcategory.select(
        "ProductSubcategoryKey", F.trim("EnglishProductSubcategoryName").alias("EnglishProductSubcategoryName"))
    return (lookup_through_bridge(members, bridge, "EnglishProductSubcategoryName")
            .select("ProductSubcategoryKey", "EnglishProductSubcategoryName",
                    F.col("_bridge_id").alias("ProductCategoryKey"), "status"))


BRIDGE_LOOKUP_SQL = """
WITH bridge AS (""" + LOAD_BRIDGE_SQL + """),
per AS (SELECT EnglishProductSubcategoryName AS n, count(*) AS c, min(id) AS id FROM bridge GROUP BY 1)
SELECT s.ProductSubcategoryKey, trim(s.EnglishProductSubcategoryName) AS EnglishProductSubcategoryName,
       CASE WHEN per.c = 1 THEN per.id END AS ProductCategoryKey,
       CASE WHEN per.c = 1 THEN 'matched' WHEN per.c > 1 THEN 'ambiguous' ELSE 'no_match' END AS status
FROM dim_product_subcategory s LEFT JOIN per ON trim(s.EnglishProductSubcategoryName) = per.n
"""


def flatten_product_hierarchy(subcategory: DataFrame, category: DataFrame) -> DataFrame:
    cats = category.select("ProductCategoryKey", "EnglishProductCategoryName").distinct()
    return (subcategory.select("ProductSubcategoryKey", "EnglishProductSubcategoryName", "ProductCategoryKey")
            .join(cats, "ProductCategoryKey")
            .select("ProductCategoryKey", "EnglishProductCategoryName", "ProductSubcategoryKey",
                    "EnglishProductSubcategoryName"))


def flatten_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each product subcategory joined to its category, keeping both keys and English names."""
    w = Warehouse(spark, root)
    return flatten_product_hierarchy(w.dim_product_subcategory, w.dim_product_category)


FLATTEN_HIERARCHY_SQL = """
SELECT c.ProductCategoryKey, c.EnglishProductCategoryName, s.ProductSubcategoryKey, s.EnglishProductSubcategoryName
FROM dim_product_subcategory s JOIN (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category) c
  ON s.ProductCategoryKey = c.ProductCategoryKey
"""
