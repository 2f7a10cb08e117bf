"""Repeatable random draws over the warehouse tables: samples, keys, fills and invented identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.draws import with_identity
from starweave.operators import fills
from starweave.operators.sampling import COPY, assign_foreign_keys as assign_keys, bernoulli_sample as sample
from starweave.operators.sampling import number_copies, resample
from starweave.plans.dimensions import RUN_DATE, SEED, _date
from starweave.sources.warehouse import Warehouse

SAMPLE_COLUMNS = ["ProductKey", "SalesOrderNumber", "SalesOrderLineNumber", "OrderQuantity", "SalesAmount",
                  "OrderDate"]


def bernoulli_sample(spark: SparkSession, root: str, fraction: float = 0.75, seed: int = SEED) -> DataFrame:
    """Order lines kept with probability ``fraction``, decided by the seed and the row alone."""
    return sample(Warehouse(spark, root).fact_reseller_sales, fraction, seed).select(*SAMPLE_COLUMNS)


def assign_foreign_keys(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every customer row with a geography key drawn uniformly from the geography dimension."""
    w = Warehouse(spark, root)
    drawn = assign_keys(w.dim_customer, w.dim_geography.where(F.col("GeographyKey").isNotNull()),
                        "GeographyKey", "_drawn_geography", seed, "geography")
    return drawn.select("CustomerKey", F.col("_drawn_geography").alias("GeographyKey"))


def resample_rows(spark: SparkSession, root: str, k: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly k customer rows drawn with replacement, as a pool for synthetic responses."""
    cust = Warehouse(spark, root).dim_customer
    return resample(spark, cust, ["CustomerKey", "GeographyKey"], k, seed).select(
        "draw", "CustomerKey", "GeographyKey")


def _reseller_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    res = Warehouse(spark, root).dim_reseller
    return with_identity(number_copies(res), [*res.columns, COPY])


def fill_categorical(spark: SparkSession, root: str, seed: int = SEED,
                     values=("A", "Q", "S", "S", None)) -> DataFrame:
    """Reseller order frequency drawn from a weighted list that may contain null."""
    rows, ident = _reseller_rows(spark, root)
    return rows.select("ResellerKey", fills.fill_categorical(seed, "frequency", ident, list(values))
                       .alias("OrderFrequency"))


def fill_numeric(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reseller sales, opening year and payment share drawn from inclusive and half-open ranges."""
    rows, ident = _reseller_rows(spark, root)
    return rows.select(
        "ResellerKey",
        fills.fill_int(seed, "annual_sales", ident, 8000000, 300000000).cast("decimal(19,4)").alias("AnnualSales"),
        fills.fill_int(seed, "year_opened", ident, 1984, 2004).cast("int").alias("YearOpened"),
        fills.fill_real(seed, "payment_share", ident, 0.01, 0.60).alias("MinPaymentShare"))


def fill_dependent(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reseller staff, payment amount and order years filled according to the columns they depend on."""
    rows, ident = _reseller_rows(spark, root)
    first, last = fills.order_years(seed, ident, F.col("OrderMonth"))
    return rows.select(
        "ResellerKey", "BusinessType",
        fills.staff_by_business_type(seed, ident, F.col("BusinessType")).alias("NumberEmployees"),
        "MinPaymentType", fills.payment_amount(F.col("MinPaymentType")).alias("MinPaymentAmount"),
        "OrderMonth", first.alias("FirstOrderYear"), last.alias("LastOrderYear"))


def substitute_identities(spark: SparkSession, root: str, seed: int = SEED, run_date=RUN_DATE) -> DataFrame:
    """Customers with invented names, email, birth date, phone and street; other columns kept."""
    cust = Warehouse(spark, root).dim_customer
    keyed, identity = with_identity(cust, cust.columns)
    out = keyed.withColumns(fills.substitute_identity_columns(seed, identity, _date(run_date)))
    return out.select("CustomerKey", "FirstName", "LastName", "EmailAddress", "BirthDate", "Phone",
                      "AddressLine1", "GeographyKey", "YearlyIncome")
