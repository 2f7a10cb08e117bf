import pytest

from starweave.plans import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.category_margin, R.CATEGORY_MARGIN_SQL),
    (R.sales_by_territory_month, R.SALES_BY_TERRITORY_MONTH_SQL),
    (R.top_resellers_by_year, R.TOP_RESELLERS_BY_YEAR_SQL),
    (R.sales_rollup, R.SALES_ROLLUP_SQL),
    (R.promotion_effect, R.PROMOTION_EFFECT_SQL),
    (R.running_reseller_sales, R.RUNNING_RESELLER_SALES_SQL),
    (R.ship_lag_by_territory, R.SHIP_LAG_BY_TERRITORY_SQL),
    (R.survey_interest_by_category, R.SURVEY_INTEREST_BY_CATEGORY_SQL),
    (R.inventory_monthly_movement, R.INVENTORY_MONTHLY_MOVEMENT_SQL),
    (R.reseller_sales_by_business_type, R.RESELLER_SALES_BY_BUSINESS_TYPE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)
