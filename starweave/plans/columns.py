"""Column transforms over the warehouse tables: ids, date keys, calendar names, pricing, schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import (CALENDAR_COLUMNS, calendar_row, date_key, day_names, decode_date_key,
                                       month_names)
from starweave.functions.ids import format_prefixed, parse_prefixed_number
from starweave.functions.money import DEFAULT_PROMOTION_RATES, DEFAULT_RATE, first_match_rate, price_line
from starweave.operators.numbering import count_copies, distinct_with_counts
from starweave.operators.shape import conform, fingerprint, override_by_key as override_rows
from starweave.sources.warehouse import WAREHOUSE_TABLES, Warehouse

# ---------------------------------------------------------------- split_ids / format_ids

def split_ids(spark: SparkSession, root: str) -> DataFrame:
    """The number inside each raw sales order number, tolerant of blanks and case."""
    fact = Warehouse(spark, root).fact_reseller_sales
    return (fact.select("SalesOrderNumber").distinct()
            .withColumn("order_number", parse_prefixed_number("SalesOrderNumber", "SO")))


SPLIT_IDS_SQL = """
SELECT DISTINCT SalesOrderNumber,
  CASE WHEN regexp_full_match(trim(SalesOrderNumber), '(?i)SO[0-9]+')
       THEN TRY_CAST(substr(trim(SalesOrderNumber), 3) AS BIGINT) END AS order_number
FROM fact_reseller_sales
"""


def format_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys as 'AW' + at least 8 digits."""
    cust = Warehouse(spark, root).dim_customer
    return (cust.select("CustomerKey").distinct()
            .withColumn("alternate_key", format_prefixed("CustomerKey", "AW", 8)))


FORMAT_IDS_SQL = """
SELECT DISTINCT CustomerKey,
  CASE WHEN CustomerKey IS NOT NULL THEN 'AW' || lpad(CAST(CustomerKey AS VARCHAR),
       CAST(greatest(8, length(CAST(CustomerKey AS VARCHAR))) AS INTEGER), '0') END AS alternate_key
FROM dim_customer
"""

# ---------------------------------------------------------------- date keys

def encode_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """yyyyMMdd keys of movement dates, flagging stored keys that disagree."""
    inv = Warehouse(spark, root).fact_product_inventory
    pairs = inv.select("MovementDate", "DateKey").distinct()
    key = date_key("MovementDate")
    return pairs.select("MovementDate", "DateKey", key.alias("date_key"),
                        (F.col("DateKey") == key).alias("matches"))


ENCODE_DATE_KEYS_SQL = """
SELECT MovementDate, DateKey,
  CAST(year(MovementDate) * 10000 + month(MovementDate) * 100 + day(MovementDate) AS INTEGER) AS date_key,
  DateKey = CAST(year(MovementDate) * 10000 + month(MovementDate) * 100 + day(MovementDate) AS INTEGER) AS matches
FROM (SELECT DISTINCT MovementDate, DateKey FROM fact_product_inventory)
"""


def decode_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Due-date keys back to dates; keys that are not real days give null."""
    fact = Warehouse(spark, root).fact_reseller_sales
    d = decode_date_key("DueDateKey")
    return (fact.select("DueDateKey").distinct()
            .select("DueDateKey", d.alias("due_date"), d.isNotNull().alias("valid")))


DECODE_DATE_KEYS_SQL = """
SELECT DueDateKey, d AS due_date, d IS NOT NULL AS valid FROM (
  SELECT DueDateKey, CAST(try_strptime(lpad(CAST(DueDateKey AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
  FROM (SELECT DISTINCT DueDateKey FROM fact_reseller_sales))
"""


def milestones(days: DataFrame, day_col: str, ship_days: int = 10, due_days: int = 15) -> DataFrame:
    """Ship and due dates (and keys) by adding calendar days, never key numbers."""
    ship = F.date_add(day_col, ship_days)
    due = F.date_add(day_col, due_days)
    return days.select(F.col(day_col), ship.alias("ship_date"), due.alias("due_date"),
                       date_key(ship).alias("ship_key"), date_key(due).alias("due_key"))


def order_milestones(spark: SparkSession, root: str, ship_days: int = 10, due_days: int = 15) -> DataFrame:
    """Ship and due dates and keys for every order day of the sales fact."""
    fact = Warehouse(spark, root).fact_reseller_sales
    days = fact.select(F.to_date("OrderDate").alias("order_day")).distinct()
    return milestones(days, "order_day", ship_days, due_days)


ORDER_MILESTONES_SQL = """
SELECT order_day, CAST(order_day + 10 AS DATE) AS ship_date, CAST(order_day + 15 AS DATE) AS due_date,
  CAST(strftime(order_day + 10, '%Y%m%d') AS INTEGER) AS ship_key,
  CAST(strftime(order_day + 15, '%Y%m%d') AS INTEGER) AS due_key
FROM (SELECT DISTINCT CAST(OrderDate AS DATE) AS order_day FROM fact_reseller_sales)
"""

# ---------------------------------------------------------------- calendar attributes and names

def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Numeric calendar and fiscal attributes of every day the calendar holds."""
    days = Warehouse(spark, root).dim_date.select("FullDateAlternateKey").distinct()
    attrs = dict(zip(CALENDAR_COLUMNS, calendar_row("FullDateAlternateKey")))
    names = {
        "date_key": "DateKey", "day_of_week": "DayNumberOfWeek", "day_of_month": "DayNumberOfMonth",
        "day_of_year": "DayNumberOfYear", "iso_week": "WeekNumberOfYear", "month": "MonthNumberOfYear",
        "quarter": "CalendarQuarter", "year": "CalendarYear", "semester": "CalendarSemester",
        "fiscal_quarter": "FiscalQuarter", "fiscal_year": "FiscalYear", "fiscal_semester": "FiscalSemester",
    }
    return days.select("FullDateAlternateKey", *[attrs[c].alias(out) for out, c in names.items()])


CALENDAR_ATTRIBUTES_SQL = """
SELECT d AS FullDateAlternateKey,
  CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(week(d) AS INTEGER) AS iso_week,
  CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester,
  CAST(quarter(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_quarter,
  CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
  CASE WHEN month(d + INTERVAL 3 MONTH) <= 6 THEN 1 ELSE 2 END AS fiscal_semester
FROM (SELECT DISTINCT FullDateAlternateKey AS d FROM dim_date)
"""


def localized_date_names(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and month names of every calendar day in English, Spanish and French."""
    days = Warehouse(spark, root).dim_date.select("FullDateAlternateKey").distinct()
    d_en, d_es, d_fr = day_names("FullDateAlternateKey")
    m_en, m_es, m_fr = month_names("FullDateAlternateKey")
    return days.select("FullDateAlternateKey", d_en.alias("day_en"), d_es.alias("day_es"),
                       d_fr.alias("day_fr"), m_en.alias("month_en"), m_es.alias("month_es"),
                       m_fr.alias("month_fr"))


LOCALIZED_DATE_NAMES_SQL = """
SELECT d AS FullDateAlternateKey,
  ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(d) + 1] AS day_en,
  ['domingo','lunes','martes','miércoles','jueves','viernes','sábado'][dayofweek(d) + 1] AS day_es,
  ['dimanche','lundi','mardi','mercredi','jeudi','vendredi','samedi'][dayofweek(d) + 1] AS day_fr,
  ['January','February','March','April','May','June','July','August','September','October','November','December'][month(d)] AS month_en,
  ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'][month(d)] AS month_es,
  ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(d)] AS month_fr
FROM (SELECT DISTINCT FullDateAlternateKey AS d FROM dim_date)
"""

# ---------------------------------------------------------------- pricing and codes

def price_lines(sales: DataFrame) -> DataFrame:
    amounts = price_line("UnitPrice", "OrderQuantity", "UnitPriceDiscountPct", "ProductStandardCost")
    return sales.select("SalesOrderNumber", "SalesOrderLineNumber",
                        *[c.alias(n) for n, c in amounts.items()])


def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Extended, discount, sales, tax and total cost of every order line in exact decimals."""
    return price_lines(Warehouse(spark, root).fact_reseller_sales)


PRICE_ORDER_LINES_SQL = """
WITH a AS (SELECT SalesOrderNumber, SalesOrderLineNumber, ProductStandardCost, OrderQuantity,
                  CAST(round(UnitPrice * OrderQuantity, 4) AS DECIMAL(19,4)) AS extended,
                  CAST(UnitPriceDiscountPct AS DECIMAL(5,4)) AS rate FROM fact_reseller_sales),
b AS (SELECT *, CAST(round(extended * rate, 4) AS DECIMAL(19,4)) AS discount FROM a),
c AS (SELECT *, CAST(extended - discount AS DECIMAL(19,4)) AS sales FROM b)
SELECT SalesOrderNumber, SalesOrderLineNumber, extended, discount, sales,
       CAST(round(sales * 0.12, 4) AS DECIMAL(19,4)) AS tax,
       CAST(round(OrderQuantity * ProductStandardCost, 4) AS DECIMAL(19,4)) AS total_cost
FROM c
"""


def map_rates(sales: DataFrame, rules=DEFAULT_PROMOTION_RATES, default=DEFAULT_RATE) -> DataFrame:
    return (sales.groupBy("PromotionKey").agg(F.count(F.lit(1)).alias("lines"))
            .select("PromotionKey", first_match_rate("PromotionKey", rules, default).alias("rate"), "lines"))


def map_codes(spark: SparkSession, root: str) -> DataFrame:
    """Discount rate of each promotion key on order lines, by first-matching rule, with line counts."""
    return map_rates(Warehouse(spark, root).fact_reseller_sales)


MAP_CODES_SQL = """
SELECT PromotionKey,
  CAST(CASE WHEN PromotionKey IN (17, 18) THEN 0.20 WHEN PromotionKey = 19 THEN 0
            WHEN PromotionKey = 3 THEN 0.05 WHEN PromotionKey = 4 THEN 0.10
            WHEN PromotionKey = 7 THEN 0.35 WHEN PromotionKey IN (2, 6) THEN 0.02 ELSE 0 END AS DECIMAL(5,4)) AS rate,
  count(*) AS lines
FROM fact_reseller_sales GROUP BY PromotionKey
"""

# ---------------------------------------------------------------- schemas, distinct members, dedupe

SALES_FACT_DDL = (
    "ProductKey bigint, OrderDateKey int, DueDateKey int, ShipDateKey int, ResellerKey bigint, "
    "EmployeeKey bigint, PromotionKey bigint, CurrencyKey bigint, SalesTerritoryKey bigint, "
    "SalesOrderNumber string, SalesOrderLineNumber int, RevisionNumber int, OrderQuantity int, "
    "UnitPrice decimal(19,4), ExtendedAmount decimal(19,4), UnitPriceDiscountPct decimal(5,4), "
    "DiscountAmount decimal(19,4), ProductStandardCost decimal(19,4), TotalProductCost decimal(19,4), "
    "SalesAmount decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4), OrderDate date, "
    "DueDate date, ShipDate date")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Order lines in the target fact layout: fixed order and types, extra columns dropped."""
    return conform(Warehouse(spark, root).fact_reseller_sales, SALES_FACT_DDL, strict=True)


CONFORM_SCHEMA_SQL = """
SELECT ProductKey, OrderDateKey, DueDateKey, ShipDateKey, ResellerKey, EmployeeKey, PromotionKey,
  CurrencyKey, SalesTerritoryKey, SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, OrderQuantity,
  UnitPrice, ExtendedAmount, CAST(UnitPriceDiscountPct AS DECIMAL(5,4)) AS UnitPriceDiscountPct,
  DiscountAmount, ProductStandardCost, TotalProductCost, SalesAmount, TaxAmt, Freight,
  CAST(OrderDate AS DATE) AS OrderDate, CAST(DueDate AS DATE) AS DueDate, CAST(ShipDate AS DATE) AS ShipDate
FROM fact_reseller_sales
"""


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product, standard cost) pairs carried by order lines; null cost is its own value."""
    fact = Warehouse(spark, root).fact_reseller_sales
    return fact.select("ProductKey", "ProductStandardCost").distinct()


DISTINCT_MEMBERS_SQL = "SELECT DISTINCT ProductKey, ProductStandardCost FROM fact_reseller_sales"


def dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct order line with its number of copies."""
    return count_copies(Warehouse(spark, root).fact_reseller_sales, "copies")


DEDUPE_ORDER_LINES_SQL = "SELECT *, count(*) AS copies FROM fact_reseller_sales GROUP BY ALL"


def unused_days(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    used = sales.select(F.col("OrderDateKey").alias("DateKey")).where(F.col("DateKey").isNotNull()).distinct()
    return calendar.select("DateKey").distinct().join(used, "DateKey", "left_anti")


def unused_keys(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days with no order line, the days new orders may be drawn on."""
    w = Warehouse(spark, root)
    return unused_days(w.dim_date, w.fact_reseller_sales)


UNUSED_KEYS_SQL = """
SELECT DISTINCT DateKey FROM dim_date d
WHERE NOT EXISTS (SELECT 1 FROM fact_reseller_sales f WHERE f.OrderDateKey = d.DateKey)
"""


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per table, as one union of small aggregates.

    Only a 128-bit hash of each distinct row is shuffled, whatever the table's width.
    """
    parts = []
    for name, df in tables.items():
        counted = distinct_with_counts(df.select(*fingerprint(df.columns)), "_copies")
        parts.append(counted.agg(F.lit(name).alias("table_name"),
                                 F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(spark: SparkSession, root: str, tables: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Rows and distinct rows of every warehouse table, for load audits."""
    w = Warehouse(spark, root)
    return table_row_counts({t: w.table(t) for t in tables})


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in WAREHOUSE_TABLES)


# ---------------------------------------------------------------- override_by_key

def reschedule_promotion(promotion: DataFrame, key: int = 18, run_date="2024-02-05", start_offset: int = 12,
                         end_offset: int = 18) -> DataFrame:
    """Move one promotion's validity to run_date + start_offset .. run_date + end_offset."""
    day = F.to_date(F.lit(str(run_date)))
    return override_rows(promotion, "PromotionKey", key, {"StartDate": F.date_add(day, start_offset),
                                                          "EndDate": F.date_add(day, end_offset)})


def override_by_key(spark: SparkSession, root: str, key: int = 18, run_date="2024-02-05") -> DataFrame:
    """The promotion table with new start and end dates on the row with the given key."""
    promo = Warehouse(spark, root).dim_promotion
    return reschedule_promotion(promo, key, run_date).select(
        "PromotionKey", "EnglishPromotionName", "DiscountPct", "StartDate", "EndDate", "MinQty", "MaxQty")


OVERRIDE_BY_KEY_SQL = """
SELECT PromotionKey, EnglishPromotionName, DiscountPct,
       CASE WHEN PromotionKey = 18 THEN DATE '2024-02-17' ELSE StartDate END AS StartDate,
       CASE WHEN PromotionKey = 18 THEN DATE '2024-02-23' ELSE EndDate END AS EndDate, MinQty, MaxQty
FROM dim_promotion
"""
