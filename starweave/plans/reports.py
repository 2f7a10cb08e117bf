"""Sales, survey and inventory reports over the star schema.

Every report counts the *distinct* fact rows, since reruns left exact copies
in the facts.  Facts are pre-aggregated to (period, key) before they meet a
dimension, so joins see a few thousand rows instead of the fact, and
dimensions are joined by Spark's size-checked broadcast.  Each report has a
SQL text beside it that states the same result over the same tables, used to
check the DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import month_start
from starweave.functions.ids import normalise_prefixed
from starweave.operators.shape import distinct_rows
from starweave.sources.warehouse import Warehouse

SUM = "decimal(29,4)"


def product_categories(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """ProductKey -> (ProductCategoryKey, EnglishProductCategoryName); a missing link gives nulls."""
    cat = category.select("ProductCategoryKey", "EnglishProductCategoryName").distinct()
    sub = subcategory.select("ProductSubcategoryKey", F.col("ProductCategoryKey").alias("_sub_cat"))
    return (product.select("ProductKey", "ProductSubcategoryKey")
            .join(sub, "ProductSubcategoryKey", "left")
            .join(cat, F.col("_sub_cat") == cat.ProductCategoryKey, "left")
            .select("ProductKey", cat.ProductCategoryKey, "EnglishProductCategoryName"))


def territory_attributes(geography: DataFrame) -> DataFrame:
    return geography.select("SalesTerritoryKey", "SalesTerritoryGroup", "SalesTerritoryRegion").distinct()


# ---------------------------------------------------------------- category_margin

def margin_by_category(sales: DataFrame, product: DataFrame, subcategory: DataFrame,
                       category: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["OrderDate", "ProductKey", "SalesAmount", "TotalProductCost"])
    has_cost = F.col("TotalProductCost").isNotNull()
    per_product = (lines.groupBy(F.year("OrderDate").alias("year"), "ProductKey")
                   .agg(F.sum("SalesAmount").alias("sales"),
                        F.sum("TotalProductCost").alias("cost"),
                        F.sum(F.when(has_cost, F.col("SalesAmount") - F.col("TotalProductCost"))).alias("margin"),
                        F.count(F.when(~has_cost, 1)).alias("lines_without_cost")))
    cats = product_categories(product, subcategory, category)
    return (per_product.join(cats, "ProductKey", "left")
            .groupBy("year", "ProductCategoryKey")
            .agg(F.first("EnglishProductCategoryName", ignorenulls=True).alias("EnglishProductCategoryName"),
                 F.sum("sales").cast(SUM).alias("sales"),
                 F.sum("cost").cast(SUM).alias("cost"),
                 F.sum("margin").cast(SUM).alias("margin"),
                 F.sum("lines_without_cost").cast("long").alias("lines_without_cost"))
            .select(F.col("year").cast("int").alias("year"), "ProductCategoryKey",
                    "EnglishProductCategoryName", "sales", "cost", "margin", "lines_without_cost"))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost and margin per product category and order year."""
    w = Warehouse(spark, root)
    return margin_by_category(w.fact_reseller_sales, w.dim_product, w.dim_product_subcategory,
                              w.dim_product_category)


CATEGORY_MARGIN_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
cat AS (SELECT DISTINCT ProductCategoryKey, EnglishProductCategoryName FROM dim_product_category),
pc AS (
  SELECT p.ProductKey, c.ProductCategoryKey, c.EnglishProductCategoryName
  FROM dim_product p
  LEFT JOIN dim_product_subcategory s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
  LEFT JOIN cat c ON s.ProductCategoryKey = c.ProductCategoryKey)
SELECT CAST(year(l.OrderDate) AS INTEGER) AS year, pc.ProductCategoryKey,
       max(pc.EnglishProductCategoryName) AS EnglishProductCategoryName,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales,
       CAST(sum(l.TotalProductCost) AS DECIMAL(29,4)) AS cost,
       CAST(sum(CASE WHEN l.TotalProductCost IS NOT NULL THEN l.SalesAmount - l.TotalProductCost END) AS DECIMAL(29,4)) AS margin,
       count(*) FILTER (WHERE l.TotalProductCost IS NULL) AS lines_without_cost
FROM lines l LEFT JOIN pc ON l.ProductKey = pc.ProductKey
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- sales_by_territory_month

def territory_month_sales(sales: DataFrame, geography: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["SalesTerritoryKey", "OrderDate", "SalesOrderNumber",
                                  "OrderQuantity", "SalesAmount"])
    per_month = (lines.groupBy("SalesTerritoryKey", month_start("OrderDate").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_distinct(normalise_prefixed("SalesOrderNumber")).alias("orders"),
                      F.sum("OrderQuantity").cast("long").alias("quantity"),
                      F.sum("SalesAmount").cast(SUM).alias("sales")))
    return (per_month.join(territory_attributes(geography), "SalesTerritoryKey", "left")
            .select("SalesTerritoryKey", "SalesTerritoryGroup", "SalesTerritoryRegion", "month",
                    "lines", "orders", "quantity", "sales"))


def sales_by_territory_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, orders, units and sales per sales territory."""
    w = Warehouse(spark, root)
    return territory_month_sales(w.fact_reseller_sales, w.dim_geography)


SALES_BY_TERRITORY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
terr AS (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup, SalesTerritoryRegion FROM dim_geography)
SELECT l.SalesTerritoryKey, t.SalesTerritoryGroup, t.SalesTerritoryRegion,
       CAST(date_trunc('month', l.OrderDate) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT upper(trim(l.SalesOrderNumber))) AS orders,
       sum(l.OrderQuantity) AS quantity, CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales
FROM lines l LEFT JOIN terr t ON l.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------- top_resellers_by_year

def top_resellers(sales: DataFrame, reseller: DataFrame, top_n: int = 10) -> DataFrame:
    lines = distinct_rows(sales, ["OrderDate", "ResellerKey", "SalesAmount"])
    per_year = (lines.groupBy(F.year("OrderDate").cast("int").alias("year"), "ResellerKey")
                .agg(F.sum("SalesAmount").cast(SUM).alias("sales"), F.count(F.lit(1)).alias("lines")))
    ranked = per_year.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("sales").desc(), F.col("ResellerKey").asc())))
    names = reseller.groupBy("ResellerKey").agg(F.min("ResellerName").alias("ResellerName"))
    return (ranked.where(F.col("rank") <= top_n)
            .join(names, "ResellerKey", "left")
            .select("year", F.col("rank").cast("int").alias("rank"), "ResellerKey", "ResellerName",
                    "sales", "lines"))


def top_resellers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten resellers with the highest sales in each order year."""
    w = Warehouse(spark, root)
    return top_resellers(w.fact_reseller_sales, w.dim_reseller)


TOP_RESELLERS_BY_YEAR_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
per AS (SELECT CAST(year(OrderDate) AS INTEGER) AS year, ResellerKey,
               CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales, count(*) AS lines
        FROM lines GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY sales DESC, ResellerKey) AS INTEGER) AS rank FROM per),
names AS (SELECT ResellerKey, min(ResellerName) AS ResellerName FROM dim_reseller GROUP BY 1)
SELECT r.year, r.rank, r.ResellerKey, n.ResellerName, r.sales, r.lines
FROM ranked r LEFT JOIN names n ON r.ResellerKey = n.ResellerKey WHERE r.rank <= 10
"""

# ---------------------------------------------------------------- sales_rollup

def rollup_sales(sales: DataFrame, geography: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["OrderDate", "SalesTerritoryKey", "SalesAmount"])
    per_key = (lines.groupBy(F.year("OrderDate").cast("int").alias("year"), "SalesTerritoryKey")
               .agg(F.sum("SalesAmount").alias("sales"), F.count(F.lit(1)).alias("lines")))
    joined = per_key.join(territory_attributes(geography), "SalesTerritoryKey", "left")
    rolled = (joined.rollup("year", "SalesTerritoryGroup", "SalesTerritoryRegion")
              .agg(F.sum("sales").cast(SUM).alias("sales"), F.sum("lines").cast("long").alias("lines"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "year", "SalesTerritoryGroup",
                         "SalesTerritoryRegion", "sales", "lines")


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales by year, territory group and region, with subtotals and a grand total."""
    w = Warehouse(spark, root)
    return rollup_sales(w.fact_reseller_sales, w.dim_geography)


SALES_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
terr AS (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup, SalesTerritoryRegion FROM dim_geography),
j AS (SELECT CAST(year(l.OrderDate) AS INTEGER) AS year, t.SalesTerritoryGroup, t.SalesTerritoryRegion, l.SalesAmount
      FROM lines l LEFT JOIN terr t ON l.SalesTerritoryKey = t.SalesTerritoryKey)
SELECT CAST(CASE grouping(year, SalesTerritoryGroup, SalesTerritoryRegion)
         WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       year, SalesTerritoryGroup, SalesTerritoryRegion,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales, count(*) AS lines
FROM j GROUP BY ROLLUP (year, SalesTerritoryGroup, SalesTerritoryRegion)
"""

# ---------------------------------------------------------------- promotion_effect

def promotion_comparison(sales: DataFrame, promotion: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["PromotionKey", "ExtendedAmount", "DiscountAmount", "SalesAmount"])
    per_key = (lines.groupBy("PromotionKey")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("ExtendedAmount").alias("extended"),
                    F.sum("DiscountAmount").alias("discount"), F.sum("SalesAmount").alias("sales")))
    types = promotion.select("PromotionKey", "EnglishPromotionType")
    out = (per_key.join(types, "PromotionKey", "left")
           .groupBy("EnglishPromotionType")
           .agg(F.sum("lines").cast("long").alias("lines"), F.sum("extended").cast(SUM).alias("extended"),
                F.sum("discount").cast(SUM).alias("discount"), F.sum("sales").cast(SUM).alias("sales")))
    share = F.when(F.col("extended") != 0, F.col("discount").cast("double") / F.col("extended").cast("double"))
    return out.withColumn("discount_share", share)


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Lines, amounts and discount share per promotion type."""
    w = Warehouse(spark, root)
    return promotion_comparison(w.fact_reseller_sales, w.dim_promotion)


PROMOTION_EFFECT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales)
SELECT p.EnglishPromotionType, count(*) AS lines,
       CAST(sum(l.ExtendedAmount) AS DECIMAL(29,4)) AS extended,
       CAST(sum(l.DiscountAmount) AS DECIMAL(29,4)) AS discount,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales,
       CASE WHEN sum(l.ExtendedAmount) <> 0 THEN CAST(sum(l.DiscountAmount) AS DOUBLE) / CAST(sum(l.ExtendedAmount) AS DOUBLE) END AS discount_share
FROM lines l LEFT JOIN dim_promotion p ON l.PromotionKey = p.PromotionKey
GROUP BY 1
"""

# ---------------------------------------------------------------- running_reseller_sales

def running_sales(sales: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["ResellerKey", "OrderDate", "SalesAmount"])
    monthly = (lines.groupBy("ResellerKey", month_start("OrderDate").alias("month"))
               .agg(F.sum("SalesAmount").cast(SUM).alias("month_sales")))
    upto = Window.partitionBy("ResellerKey").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_sales", F.sum("month_sales").over(upto).cast(SUM))


def running_reseller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each reseller's monthly sales and running total."""
    return running_sales(Warehouse(spark, root).fact_reseller_sales)


RUNNING_RESELLER_SALES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
m AS (SELECT ResellerKey, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
             CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS month_sales FROM lines GROUP BY 1, 2)
SELECT ResellerKey, month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY ResellerKey ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS cumulative_sales
FROM m
"""

# ---------------------------------------------------------------- ship_lag_by_territory

def ship_lag(sales: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["SalesTerritoryKey", "OrderDate", "ShipDate"])
    lag = F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate"))
    return (lines.groupBy("SalesTerritoryKey")
            .agg(F.count("ShipDate").alias("shipped"), F.avg(lag).cast("double").alias("avg_lag_days"),
                 F.count(F.when(F.col("ShipDate").isNull(), 1)).alias("unshipped")))


def ship_lag_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Average order-to-ship days and unshipped lines per sales territory."""
    return ship_lag(Warehouse(spark, root).fact_reseller_sales)


SHIP_LAG_BY_TERRITORY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales)
SELECT SalesTerritoryKey, count(ShipDate) AS shipped,
       avg(date_diff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))) AS avg_lag_days,
       count(*) FILTER (WHERE ShipDate IS NULL) AS unshipped
FROM lines GROUP BY 1
"""

# ---------------------------------------------------------------- survey_interest_by_category

def survey_interest(survey: DataFrame) -> DataFrame:
    responses = survey.select("SurveyResponseKey", month_start("Date").alias("month"),
                              "ProductCategoryKey", "CustomerKey").distinct()
    per_cat = (responses.groupBy("month", "ProductCategoryKey")
               .agg(F.count_distinct("SurveyResponseKey").alias("responses"),
                    F.count_distinct("CustomerKey").alias("customers")))
    per_month = (responses.groupBy("month")
                 .agg(F.count_distinct("SurveyResponseKey").alias("_month_responses")))
    return (per_cat.join(per_month, "month")
            .withColumn("share", F.col("responses").cast("double") / F.col("_month_responses").cast("double"))
            .drop("_month_responses"))


def survey_interest_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly survey responses, customers and share per product category."""
    return survey_interest(Warehouse(spark, root).fact_survey_response)


SURVEY_INTEREST_BY_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT SurveyResponseKey, CAST(date_trunc('month', Date) AS DATE) AS month,
                  ProductCategoryKey, CustomerKey FROM fact_survey_response),
m AS (SELECT month, count(DISTINCT SurveyResponseKey) AS total FROM r GROUP BY 1)
SELECT r.month, r.ProductCategoryKey, count(DISTINCT r.SurveyResponseKey) AS responses,
       count(DISTINCT r.CustomerKey) AS customers,
       CAST(count(DISTINCT r.SurveyResponseKey) AS DOUBLE) / max(m.total) AS share
FROM r JOIN m ON r.month = m.month GROUP BY 1, 2
"""

# ---------------------------------------------------------------- inventory_monthly_movement

def monthly_movement(inventory: DataFrame) -> DataFrame:
    rows = inventory.distinct()
    return (rows.groupBy("ProductKey", month_start("MovementDate").alias("month"))
            .agg(F.sum("UnitsIn").cast("long").alias("units_in"),
                 F.sum("UnitsOut").cast("long").alias("units_out"),
                 F.count(F.lit(1)).alias("movements"))
            .withColumn("net", F.col("units_in") - F.col("units_out"))
            .select("ProductKey", "month", "units_in", "units_out", "net", "movements"))


def inventory_monthly_movement(spark: SparkSession, root: str) -> DataFrame:
    """Units in, out and net change per product and month."""
    return monthly_movement(Warehouse(spark, root).fact_product_inventory)


INVENTORY_MONTHLY_MOVEMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM fact_product_inventory)
SELECT ProductKey, CAST(date_trunc('month', MovementDate) AS DATE) AS month,
       CAST(sum(UnitsIn) AS BIGINT) AS units_in, CAST(sum(UnitsOut) AS BIGINT) AS units_out,
       CAST(sum(UnitsIn) - sum(UnitsOut) AS BIGINT) AS net, count(*) AS movements
FROM r GROUP BY 1, 2
"""

# ---------------------------------------------------------------- reseller_sales_by_business_type

def business_type_sales(sales: DataFrame, reseller: DataFrame, geography: DataFrame) -> DataFrame:
    lines = distinct_rows(sales, ["OrderDate", "ResellerKey", "SalesAmount"])
    per_reseller = (lines.groupBy(F.year("OrderDate").cast("int").alias("year"), "ResellerKey")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("sales")))
    res = reseller.select("ResellerKey", "BusinessType", "GeographyKey").distinct()
    geo = geography.select("GeographyKey", "EnglishCountryRegionName")
    return (per_reseller.join(res, "ResellerKey", "left").join(geo, "GeographyKey", "left")
            .groupBy("year", "BusinessType", "EnglishCountryRegionName")
            .agg(F.count_distinct("ResellerKey").alias("resellers"),
                 F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(SUM).alias("sales")))


def reseller_sales_by_business_type(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per reseller business type and country."""
    w = Warehouse(spark, root)
    return business_type_sales(w.fact_reseller_sales, w.dim_reseller, w.dim_geography)


RESELLER_SALES_BY_BUSINESS_TYPE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_reseller_sales),
res AS (SELECT DISTINCT ResellerKey, BusinessType, GeographyKey FROM dim_reseller)
SELECT CAST(year(l.OrderDate) AS INTEGER) AS year, r.BusinessType, g.EnglishCountryRegionName,
       count(DISTINCT l.ResellerKey) AS resellers, count(*) AS lines,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales
FROM lines l LEFT JOIN res r ON l.ResellerKey = r.ResellerKey
LEFT JOIN dim_geography g ON r.GeographyKey = g.GeographyKey
GROUP BY 1, 2, 3
"""
