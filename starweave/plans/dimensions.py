"""Dimension loads: each computes only the rows a run adds to its dimension.

Loads that extend a dimension with members anti-join the members against the
dimension on the natural key, so a rerun for the same run date adds nothing,
and number the new rows gaplessly above the current highest key (two-phase
numbering, no single-task window).  Clone loads copy every existing row with
new keys and invented attributes, drawn by hashing row identity and a seed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import calendar_row
from starweave.functions.draws import with_identity
from starweave.functions.ids import format_prefixed
from starweave.operators import fills
from starweave.operators.keys import business_high_water, high_water
from starweave.operators.numbering import count_copies, number_by_hash, number_by_value
from starweave.operators.sampling import draw_from
from starweave.plans.audits import lookup_through_bridge
from starweave.sources.warehouse import Warehouse

RUN_DATE = dt.date(2024, 2, 5)
SEED = 42


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))

# ---------------------------------------------------------------- calendar

def new_calendar_days(calendar: DataFrame, run_date=RUN_DATE, days_before: int = 6,
                      days_after: int = 24) -> DataFrame:
    """Calendar rows for run_date-6 .. run_date+24 whose DateKey the calendar lacks."""
    run_date = _date(run_date)
    spark = calendar.sparkSession
    days = spark.range(-days_before, days_after + 1).select(
        F.date_add(F.lit(run_date), F.col("id").cast("int")).alias("day"))
    rows = days.select(*calendar_row("day"))
    return rows.join(calendar.select("DateKey").distinct(), "DateKey", "left_anti")


def load_calendar(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Calendar days around the run date that the calendar lacks, with trilingual names."""
    return new_calendar_days(Warehouse(spark, root).dim_date, run_date)


def load_calendar_sql(run_date=RUN_DATE) -> str:
    from starweave.plans.audits import CALENDAR_EXPECTED_SQL
    run_date = _date(run_date)
    cols = ", ".join(f"{x} AS {c}" for c, x in CALENDAR_EXPECTED_SQL.items())
    return (f"SELECT {cols} FROM (SELECT CAST(DATE '{run_date.isoformat()}' + CAST(i AS INTEGER) AS DATE) AS d "
            f"FROM range(-6, 25) t(i)) s WHERE CAST(strftime(d, '%Y%m%d') AS INTEGER) NOT IN "
            f"(SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL)")


LOAD_CALENDAR_SQL = load_calendar_sql()

# ---------------------------------------------------------------- currency

def add_currencies(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming (code, name) pairs absent from the currency dimension, keyed above its highest key."""
    members = incoming.groupBy("CurrencyAlternateKey").agg(F.min("CurrencyName").alias("CurrencyName"))
    known = existing.select("CurrencyAlternateKey").distinct()
    new = members.join(known, "CurrencyAlternateKey", "left_anti")
    numbered = number_by_hash(new, ["CurrencyAlternateKey"], "CurrencyKey", base=high_water(existing, "CurrencyKey"))
    return numbered.select("CurrencyKey", "CurrencyAlternateKey", "CurrencyName")

# ---------------------------------------------------------------- category

def add_categories(existing: DataFrame, members: DataFrame, order_col: str) -> DataFrame:
    """Trilingual categories whose trimmed English name the dimension lacks; alternate key = key.

    Members sharing an English name take the other names of the member with
    the smallest ``order_col``.
    """
    m = members.select(
        F.trim("EnglishName").alias("EnglishProductCategoryName"),
        F.struct(F.col(order_col).alias("o"), F.trim("SpanishName").alias("es"),
                 F.trim("FrenchName").alias("fr")).alias("_m"))
    per_name = m.groupBy("EnglishProductCategoryName").agg(F.min("_m").alias("_m"))
    known = existing.select(F.trim("EnglishProductCategoryName").alias("EnglishProductCategoryName")).distinct()
    new = per_name.join(known, "EnglishProductCategoryName", "left_anti")
    numbered = number_by_hash(new, ["EnglishProductCategoryName"], "ProductCategoryKey",
                              base=high_water(existing, "ProductCategoryKey"))
    return numbered.select("ProductCategoryKey", F.col("ProductCategoryKey").alias("ProductCategoryAlternateKey"),
                           "EnglishProductCategoryName", F.col("_m.es").alias("SpanishProductCategoryName"),
                           F.col("_m.fr").alias("FrenchProductCategoryName"))

# ---------------------------------------------------------------- territory

def add_territories(existing: DataFrame, members: DataFrame) -> DataFrame:
    """Territories whose (country, region) the dimension lacks; alternate key = key; no image."""
    per_key = (members.groupBy("SalesTerritoryCountry", "SalesTerritoryRegion")
               .agg(F.min("SalesTerritoryGroup").alias("SalesTerritoryGroup")))
    known = existing.select("SalesTerritoryCountry", "SalesTerritoryRegion").distinct()
    new = per_key.join(known, ["SalesTerritoryCountry", "SalesTerritoryRegion"], "left_anti")
    numbered = number_by_hash(new, ["SalesTerritoryCountry", "SalesTerritoryRegion"], "SalesTerritoryKey",
                              base=high_water(existing, "SalesTerritoryKey"))
    return numbered.select("SalesTerritoryKey", F.col("SalesTerritoryKey").alias("SalesTerritoryAlternateKey"),
                           "SalesTerritoryRegion", "SalesTerritoryCountry", "SalesTerritoryGroup",
                           F.lit(None).cast("binary").alias("SalesTerritoryImage"))

# ---------------------------------------------------------------- geography

GEOGRAPHY_KEY = ["CountryRegionCode", "StateProvinceName", "City"]


def add_geography(existing: DataFrame, members: DataFrame, seed: int = SEED) -> DataFrame:
    """One geography row per new city of state members carrying city lists.

    Country names come from the rows the dimension already has for the
    country code; postal code and IPv4 address are drawn per city.
    """
    cities = members.select("SalesTerritoryKey", "StateProvinceName", "StateProvinceCode", "CountryRegionCode",
                            F.explode("cities").alias("City"))
    per_city = cities.groupBy(*GEOGRAPHY_KEY).agg(
        F.min(F.struct("SalesTerritoryKey", "StateProvinceCode")).alias("_m"))
    known = existing.select(*GEOGRAPHY_KEY).distinct()
    new = per_city.join(known, GEOGRAPHY_KEY, "left_anti")
    names = existing.groupBy("CountryRegionCode").agg(F.min(F.struct(
        "EnglishCountryRegionName", "SpanishCountryRegionName", "FrenchCountryRegionName")).alias("_n"))
    numbered = number_by_hash(new.join(names, "CountryRegionCode", "left"), GEOGRAPHY_KEY, "GeographyKey",
                              base=high_water(existing, "GeographyKey"))
    ident = GEOGRAPHY_KEY
    return numbered.select(
        "GeographyKey", "City", F.col("_m.StateProvinceCode").alias("StateProvinceCode"), "StateProvinceName",
        "CountryRegionCode", F.col("_n.EnglishCountryRegionName").alias("EnglishCountryRegionName"),
        F.col("_n.SpanishCountryRegionName").alias("SpanishCountryRegionName"),
        F.col("_n.FrenchCountryRegionName").alias("FrenchCountryRegionName"),
        fills.fill_int(seed, "postal", ident, 100072, 800072).cast("string").alias("PostalCode"),
        F.col("_m.SalesTerritoryKey").alias("SalesTerritoryKey"),
        fills.ipv4(seed, ident).alias("IpAddressLocator"))



def with_territory_names(new: DataFrame, existing: DataFrame, territories: DataFrame) -> DataFrame:
    """Add region, country and group of each row's sales territory, from known cities or else the territories."""
    names = ["SalesTerritoryRegion", "SalesTerritoryCountry", "SalesTerritoryGroup"]
    known = existing.select("SalesTerritoryKey", *names, F.lit(0).alias("_from")).unionByName(
        territories.select("SalesTerritoryKey", *names, F.lit(1).alias("_from")))
    each = known.groupBy("SalesTerritoryKey").agg(F.min(F.struct("_from", *names)).alias("_t"))
    return new.join(each, "SalesTerritoryKey", "left").select(*new.columns, *[F.col("_t")[n].alias(n) for n in names])

# ---------------------------------------------------------------- promotion

PROMOTION_TEXT = ["EnglishPromotionName", "SpanishPromotionName", "FrenchPromotionName",
                  "EnglishPromotionType", "SpanishPromotionType", "FrenchPromotionType",
                  "EnglishPromotionCategory", "SpanishPromotionCategory", "FrenchPromotionCategory"]


def add_promotions(existing: DataFrame, members: DataFrame, order_col: str, run_date=RUN_DATE,
                   discount: float = 0.20, days: int = 7, min_qty: int = 0) -> DataFrame:
    """Promotions offered from the run date at ``discount`` for ``days`` days.

    Natural key (English name, start date), so a rerun adds nothing; members
    sharing an English name keep the texts of the smallest ``order_col``.
    """
    run_date = _date(run_date)
    texts = [c for c in PROMOTION_TEXT if c != "EnglishPromotionName"]
    per_name = members.groupBy("EnglishPromotionName").agg(
        F.min(F.struct(F.col(order_col).alias("_o"), *texts)).alias("_m"))
    offered = per_name.select("EnglishPromotionName", *[F.col(f"_m.{c}").alias(c) for c in texts],
                              F.lit(run_date).alias("StartDate"))
    known = existing.select("EnglishPromotionName", F.to_date("StartDate").alias("StartDate")).distinct()
    new = offered.join(known, ["EnglishPromotionName", "StartDate"], "left_anti")
    numbered = number_by_hash(new, ["EnglishPromotionName", "StartDate"], "PromotionKey",
                              base=high_water(existing, "PromotionKey"))
    return numbered.select(
        "PromotionKey", F.col("PromotionKey").alias("PromotionAlternateKey"),
        "EnglishPromotionName", "SpanishPromotionName", "FrenchPromotionName",
        F.lit(float(discount)).alias("DiscountPct"),
        "EnglishPromotionType", "SpanishPromotionType", "FrenchPromotionType",
        "EnglishPromotionCategory", "SpanishPromotionCategory", "FrenchPromotionCategory",
        "StartDate", F.date_add("StartDate", days).alias("EndDate"),
        F.lit(min_qty).cast("int").alias("MinQty"), F.lit(None).cast("int").alias("MaxQty"))

# ---------------------------------------------------------------- subcategory

def add_subcategories(existing: DataFrame, members: DataFrame, bridge: DataFrame,
                      order_col: str = "ProductSubcategoryKey") -> tuple[DataFrame, DataFrame]:
    """(new subcategory rows, rejected members with reason).

    A member takes its category from the bridge when exactly one bridge row
    has its English name; otherwise it is rejected ('no match' or 'several').
    Both key sequences continue gaplessly above their highest values.
    """
    m = members.select(F.col(order_col).alias("_o"),
                       F.trim("EnglishProductSubcategoryName").alias("EnglishProductSubcategoryName"),
                       F.trim("SpanishProductSubcategoryName").alias("SpanishProductSubcategoryName"),
                       F.trim("FrenchProductSubcategoryName").alias("FrenchProductSubcategoryName"))
    looked = lookup_through_bridge(m, bridge, "EnglishProductSubcategoryName")
    rejects = (looked.where(F.col("status") != "matched")
               .select(F.col("_o").alias(order_col), "EnglishProductSubcategoryName",
                       F.when(F.col("status") == "ambiguous", F.lit("several"))
                       .otherwise(F.lit("no match")).alias("reason")))
    accepted = (looked.where(F.col("status") == "matched")
                .groupBy(F.col("_bridge_id").alias("ProductCategoryKey"), "EnglishProductSubcategoryName")
                .agg(F.min(F.struct("_o", "SpanishProductSubcategoryName",
                                    "FrenchProductSubcategoryName")).alias("_m")))
    known = existing.select("ProductCategoryKey",
                            F.trim("EnglishProductSubcategoryName").alias("EnglishProductSubcategoryName")).distinct()
    new = accepted.join(known, ["ProductCategoryKey", "EnglishProductSubcategoryName"], "left_anti")
    ranked = number_by_hash(new, ["ProductCategoryKey", "EnglishProductSubcategoryName"], "_rank")
    rows = ranked.select(
        (high_water(existing, "ProductSubcategoryKey") + F.col("_rank")).alias("ProductSubcategoryKey"),
        (high_water(existing, "ProductSubcategoryAlternateKey") + F.col("_rank")).alias("ProductSubcategoryAlternateKey"),
        "EnglishProductSubcategoryName", F.col("_m.SpanishProductSubcategoryName").alias("SpanishProductSubcategoryName"),
        F.col("_m.FrenchProductSubcategoryName").alias("FrenchProductSubcategoryName"),
        F.col("ProductCategoryKey").cast("long").alias("ProductCategoryKey"))
    return rows, rejects

# ---------------------------------------------------------------- customer clones

CUSTOMER_COLUMNS = [
    "CustomerKey", "GeographyKey", "CustomerAlternateKey", "Title", "FirstName", "MiddleName", "LastName",
    "NameStyle", "BirthDate", "MaritalStatus", "Suffix", "Gender", "EmailAddress", "YearlyIncome",
    "TotalChildren", "NumberChildrenAtHome", "EnglishEducation", "SpanishEducation", "FrenchEducation",
    "EnglishOccupation", "SpanishOccupation", "FrenchOccupation", "HouseOwnerFlag", "NumberCarsOwned",
    "AddressLine1", "AddressLine2", "Phone", "DateFirstPurchase", "CommuteDistance",
]


def clone_customers(customers: DataFrame, geography: DataFrame, run_date=RUN_DATE, copies: int = 2,
                    seed: int = SEED) -> DataFrame:
    """``copies`` new customers per distinct customer row, with new keys and invented identities."""
    run_date = _date(run_date)
    src = count_copies(customers).drop("copies")
    cols = src.columns
    cloned = src.withColumn("_clone", F.explode(F.sequence(F.lit(1), F.lit(int(copies)))))
    cloned, identity = with_identity(cloned, [*cols, "_clone"])  # first, so that replaced columns are not shuffled
    numbered = number_by_hash(cloned, [*cols, "_clone"], "_new_key", base=high_water(customers, "CustomerKey"),
                              seed=seed)
    drawn = draw_from(numbered, identity, geography.where(F.col("GeographyKey").isNotNull()),
                      ["GeographyKey"], seed, "geography", rename={"GeographyKey": "_new_geo"})
    invented = fills.substitute_identity_columns(seed, identity, run_date)
    replaced = {
        "CustomerKey": F.col("_new_key"),
        "GeographyKey": F.col("_new_geo"),
        "CustomerAlternateKey": format_prefixed("_new_key", "AW", 8),
        "DateFirstPurchase": F.date_sub(F.lit(run_date), 3),
        **invented,
    }
    return drawn.select(*[(replaced[c] if c in replaced else F.col(c)).cast(src.schema[c].dataType).alias(c)
                          for c in CUSTOMER_COLUMNS if c in cols])


def load_customer(spark: SparkSession, root: str, run_date=RUN_DATE, copies: int = 2,
                  seed: int = SEED) -> DataFrame:
    """Every distinct customer cloned ``copies`` times as new customers for the run date."""
    w = Warehouse(spark, root)
    return clone_customers(w.dim_customer, w.dim_geography, run_date, copies, seed)

# ---------------------------------------------------------------- employee clones

def clone_employees(employees: DataFrame, calendar: DataFrame, geography: DataFrame, run_date=RUN_DATE,
                    seed: int = SEED) -> DataFrame:
    """One clone per employee in key order, with invented contacts, drawn territory and hire date."""
    run_date = _date(run_date)
    cols = employees.columns
    numbered = number_by_value(employees, ["EmployeeKey"], "_new_key", base=high_water(employees, "EmployeeKey"))
    identity = ["EmployeeKey", "_new_key"]
    drawn = draw_from(numbered, identity, geography.where(F.col("SalesTerritoryKey").isNotNull()),
                      ["SalesTerritoryKey"], seed, "territory", rename={"SalesTerritoryKey": "_territory"})
    drawn = draw_from(drawn, identity, calendar.where(F.col("FullDateAlternateKey").isNotNull()),
                      ["FullDateAlternateKey"], seed, "hire", rename={"FullDateAlternateKey": "_hire"})
    first = fills.invented_first_name(seed, identity)
    last = fills.invented_last_name(seed, identity)
    replaced = {
        "EmployeeKey": F.col("_new_key"),
        "FirstName": first,
        "LastName": last,
        "EmailAddress": fills.invented_email(seed, identity, first, last),
        "Phone": fills.invented_phone(seed, identity),
        "EmergencyContactPhone": fills.invented_phone(seed, identity, "emergency"),
        "BirthDate": fills.invented_birth_date(seed, identity, run_date),
        "SalesTerritoryKey": F.col("_territory"),
        "HireDate": F.col("_hire"),
        "StartDate": F.lit(run_date),
    }
    return drawn.select(*[(replaced[c].cast(employees.schema[c].dataType) if c in replaced else F.col(c)).alias(c)
                          for c in cols])


def load_employee(spark: SparkSession, root: str, run_date=RUN_DATE, seed: int = SEED) -> DataFrame:
    """One clone of every employee, keyed in the order of the old keys."""
    w = Warehouse(spark, root)
    return clone_employees(w.dim_employee, w.dim_date, w.dim_geography, run_date, seed)

# ---------------------------------------------------------------- reseller clones

RESELLER_COLUMNS = [
    "ResellerKey", "GeographyKey", "ResellerAlternateKey", "Phone", "BusinessType", "ResellerName",
    "NumberEmployees", "OrderFrequency", "OrderMonth", "FirstOrderYear", "LastOrderYear", "ProductLine",
    "AddressLine1", "AddressLine2", "AnnualSales", "BankName", "MinPaymentType", "MinPaymentAmount",
    "AnnualRevenue", "YearOpened",
]


def clone_resellers(resellers: DataFrame, geography: DataFrame, seed: int = SEED) -> DataFrame:
    """One regenerated reseller per distinct reseller row, continuing both key sequences."""
    src = resellers.distinct()
    numbered = number_by_hash(src, src.columns, "_rank", base=0, seed=seed)
    numbered, identity = with_identity(numbered, src.columns)
    key_base = high_water(resellers, "ResellerKey")
    alt_base = F.coalesce(business_high_water(resellers, "ResellerAlternateKey", "AW"), F.lit(0).cast("long"))
    d = draw_from(numbered, identity, geography.where(F.col("GeographyKey").isNotNull()), ["GeographyKey"], seed,
                  "geography", rename={"GeographyKey": "_geo"})
    for col in ("BusinessType", "ProductLine", "BankName"):
        d = draw_from(d, identity, resellers.where(F.col(col).isNotNull()), [col], seed, col.lower(),
                      rename={col: f"_{col}"})
    month = fills.fill_categorical(seed, "order_month", identity, list(range(1, 13)) + [None])
    d = d.withColumn("_month", month.cast("int"))
    first_year, last_year = fills.order_years(seed, identity, F.col("_month"))
    pay_type = fills.fill_categorical(seed, "pay_type", identity, [1, 2, 3, None]).cast("int")
    d = d.withColumn("_pay", pay_type)
    out = {
        "ResellerKey": key_base + F.col("_rank"),
        "GeographyKey": F.col("_geo"),
        "ResellerAlternateKey": format_prefixed(alt_base + F.col("_rank"), "AW", 8),
        "Phone": fills.invented_phone(seed, identity),
        "BusinessType": F.col("_BusinessType"),
        "ResellerName": fills.invented_shop_name(seed, identity),
        "NumberEmployees": fills.staff_by_business_type(seed, identity, F.col("_BusinessType")),
        "OrderFrequency": fills.fill_categorical(seed, "frequency", identity, ["A", "Q", "S"]),
        "OrderMonth": F.col("_month"),
        "FirstOrderYear": first_year,
        "LastOrderYear": last_year,
        "ProductLine": F.col("_ProductLine"),
        "AddressLine1": fills.invented_street(seed, identity),
        "AddressLine2": F.concat(F.lit("Suite "), fills.fill_int(seed, "suite", identity, 1, 999).cast("string")),
        "AnnualSales": fills.fill_int(seed, "annual_sales", identity, 8000000, 300000000).cast("decimal(19,4)"),
        "BankName": F.col("_BankName"),
        "MinPaymentType": F.col("_pay"),
        "MinPaymentAmount": fills.payment_amount(F.col("_pay")),
        "AnnualRevenue": fills.fill_int(seed, "annual_revenue", identity, 8000000, 300000000).cast("decimal(19,4)"),
        "YearOpened": fills.fill_int(seed, "year_opened", identity, 1984, 2004).cast("int"),
    }
    types = dict(resellers.dtypes)
    return d.select(*[out[c].cast(types.get(c, "string")).alias(c) for c in RESELLER_COLUMNS])


def load_reseller(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One new reseller per existing reseller with regenerated attributes."""
    w = Warehouse(spark, root)
    return clone_resellers(w.dim_reseller, w.dim_geography, seed)
