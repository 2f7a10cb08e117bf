import re

import pytest

from starweave.plans import audits, columns, dimensions, draws, estimates, keys, reports

QUERIES = [
    reports.category_margin, reports.sales_by_territory_month, reports.top_resellers_by_year, reports.sales_rollup,
    columns.price_order_lines, columns.dedupe_order_lines, keys.key_domain, keys.ordered_keys,
    audits.late_orders, audits.product_cost_as_of_order, audits.order_line_validation,
    audits.customer_email_duplicates, dimensions.load_customer, dimensions.load_reseller,
     draws.bernoulli_sample, draws.resample_rows,
    estimates.approx_price_quantiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_at_a_time_python(spark, sf001, query):
    assert "BatchEvalPython" not in _plan(query(spark, sf001))


def test_dimension_scans_are_pruned(spark, sf001):
    df = reports.category_margin(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    product = [s for s in schemas if "ProductSubcategoryKey" in s and "StandardCost" not in s and "UnitPrice" not in s]
    assert product and all("EnglishDescription" not in s for s in product)
