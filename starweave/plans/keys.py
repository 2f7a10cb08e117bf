"""Key bookkeeping: high-water marks, key ranges, key domains and renumbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.ids import format_prefixed, parse_prefixed_number
from starweave.operators.keys import business_high_water, high_water
from starweave.operators.numbering import expand_counts, number_by_hash, number_by_value
from starweave.sources.warehouse import Warehouse

KEYED_COLUMNS = [
    ("dim_customer", "CustomerKey"), ("dim_product", "ProductKey"), ("dim_reseller", "ResellerKey"),
    ("dim_employee", "EmployeeKey"), ("dim_promotion", "PromotionKey"),
    ("dim_geography", "GeographyKey"), ("fact_survey_response", "SurveyResponseKey"),
]


def high_water_marks(tables: dict[str, DataFrame], keyed: Sequence[tuple[str, str]]) -> DataFrame:
    parts = [tables[t].agg(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                           F.coalesce(F.max(F.col(c).cast("long")), F.lit(0).cast("long")).alias("high"))
             for t, c in keyed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Highest surrogate key of each keyed table (0 when empty), the base for new keys."""
    w = Warehouse(spark, root)
    return high_water_marks({t: w.table(t) for t, _ in KEYED_COLUMNS}, KEYED_COLUMNS)


HIGH_WATER_MARK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, coalesce(max({c}), 0) AS high FROM {t}"
    for t, c in KEYED_COLUMNS)


def key_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest response and customer key of the survey fact, in one pass."""
    fact = Warehouse(spark, root).fact_survey_response
    return fact.agg(F.min("SurveyResponseKey").alias("min_response_key"),
                    F.max("SurveyResponseKey").alias("max_response_key"),
                    F.min("CustomerKey").alias("min_customer_key"),
                    F.max("CustomerKey").alias("max_customer_key"))


KEY_RANGE_SQL = """
SELECT min(SurveyResponseKey) AS min_response_key, max(SurveyResponseKey) AS max_response_key,
       min(CustomerKey) AS min_customer_key, max(CustomerKey) AS max_customer_key
FROM fact_survey_response
"""

BUSINESS_ID_COLUMNS = [("fact_reseller_sales", "SalesOrderNumber", "SO", 0),
                       ("dim_reseller", "ResellerAlternateKey", "AW", 8)]


def business_key_high_waters(tables: dict[str, DataFrame], specs) -> DataFrame:
    parts = []
    for table, column, prefix, width in specs:
        high = F.max(parse_prefixed_number(column, prefix))
        parts.append(tables[table].agg(
            F.lit(f"{table}.{column}").alias("column_name"), F.lit(prefix).alias("prefix"),
            high.alias("high"),
            format_prefixed(F.coalesce(high, F.lit(0)) + 1, prefix, width).alias("next_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_key_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Highest number among prefixed business ids, compared numerically, and the next id."""
    w = Warehouse(spark, root)
    return business_key_high_waters({"fact_reseller_sales": w.fact_reseller_sales,
                                     "dim_reseller": w.dim_reseller}, BUSINESS_ID_COLUMNS)


BUSINESS_KEY_HIGH_WATER_SQL = """
WITH so AS (SELECT max(CASE WHEN regexp_full_match(trim(SalesOrderNumber), '(?i)SO[0-9]+')
                   THEN TRY_CAST(substr(trim(SalesOrderNumber), 3) AS BIGINT) END) AS high FROM fact_reseller_sales),
aw AS (SELECT max(CASE WHEN regexp_full_match(trim(ResellerAlternateKey), '(?i)AW[0-9]+')
                   THEN TRY_CAST(substr(trim(ResellerAlternateKey), 3) AS BIGINT) END) AS high FROM dim_reseller)
SELECT 'fact_reseller_sales.SalesOrderNumber' AS column_name, 'SO' AS prefix, high,
       'SO' || CAST(coalesce(high, 0) + 1 AS VARCHAR) AS next_id FROM so
UNION ALL
SELECT 'dim_reseller.ResellerAlternateKey', 'AW', high,
       'AW' || lpad(CAST(coalesce(high, 0) + 1 AS VARCHAR), CAST(greatest(8, length(CAST(coalesce(high, 0) + 1 AS VARCHAR))) AS INTEGER), '0') FROM aw
"""


def indexed_domain(df: DataFrame, column: str, out_idx: str = "idx", out_value: str = "value") -> DataFrame:
    """Every non-null value of ``column`` (repeats kept) with a gapless 0-based index in value order.

    Values are counted first and numbered by value with their counts as
    weights, then expanded; a value repeated a billion times is spread over
    tasks instead of being gathered into one list.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("long").alias(out_value)).agg(F.count(F.lit(1)).alias("_kd_n")))
    numbered = number_by_value(counts, [out_value], "_kd_start", base=-1, weight="_kd_n")
    return (expand_counts(numbered, "_kd_n", "_kd_copy")
            .select((F.col("_kd_start") + F.col("_kd_copy")).alias(out_idx), out_value))


def key_domain(spark: SparkSession, root: str) -> DataFrame:
    """Indexed table of all reseller keys, repeats included, to draw keys from by index."""
    return indexed_domain(Warehouse(spark, root).dim_reseller, "ResellerKey")


KEY_DOMAIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ResellerKey) - 1 AS BIGINT) AS idx, ResellerKey AS value
FROM dim_reseller WHERE ResellerKey IS NOT NULL
"""


def renumber_in_order(df: DataFrame, key: str, out: str, base) -> DataFrame:
    """New gapless keys base+1.. that keep the order of ``key``."""
    return number_by_value(df.select(key), [key], out, base=base)


def ordered_keys(spark: SparkSession, root: str) -> DataFrame:
    """Employees renumbered above the highest key, keeping the order of their old keys."""
    emp = Warehouse(spark, root).dim_employee
    return renumber_in_order(emp, "EmployeeKey", "new_key", high_water(emp, "EmployeeKey"))


ORDERED_KEYS_SQL = """
SELECT EmployeeKey, (SELECT max(EmployeeKey) FROM dim_employee) + row_number() OVER (ORDER BY EmployeeKey) AS new_key
FROM dim_employee
"""


def assign_surrogate_keys(members: DataFrame, identity: Sequence[str], out: str, base, seed: int = 0) -> DataFrame:
    """Gapless keys base+1..base+n for distinct members, assigned by a hash of their identity."""
    distinct = members.select(*identity).distinct()
    return number_by_hash(distinct, identity, out, base=base, seed=seed)


def issue_business_keys(incoming: DataFrame, identity: Sequence[str], existing: DataFrame,
                        id_column: str, prefix: str, out: str, width: int = 0, seed: int = 0) -> DataFrame:
    """Continue a prefixed id sequence: one new id per distinct incoming member."""
    base = F.coalesce(business_high_water(existing, id_column, prefix), F.lit(0))
    numbered = assign_surrogate_keys(incoming, identity, "_bk_n", base, seed)
    return numbered.withColumn(out, format_prefixed("_bk_n", prefix, width)).drop("_bk_n")
