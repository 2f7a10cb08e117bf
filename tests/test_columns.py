import datetime as dt
from decimal import Decimal

import pytest

from starweave.plans import columns as C
from starweave.plans import keys as K
from tests.oracle import assert_same, duck

CASES = [
    (C.split_ids, C.SPLIT_IDS_SQL),
    (C.format_ids, C.FORMAT_IDS_SQL),
    (C.encode_date_keys, C.ENCODE_DATE_KEYS_SQL),
    (C.decode_date_keys, C.DECODE_DATE_KEYS_SQL),
    (C.order_milestones, C.ORDER_MILESTONES_SQL),
    (C.calendar_attributes, C.CALENDAR_ATTRIBUTES_SQL),
    (C.localized_date_names, C.LOCALIZED_DATE_NAMES_SQL),
    (C.price_order_lines, C.PRICE_ORDER_LINES_SQL),
    (C.map_codes, C.MAP_CODES_SQL),
    (C.conform_schema, C.CONFORM_SCHEMA_SQL),
    (C.override_by_key, C.OVERRIDE_BY_KEY_SQL),
    (C.distinct_members, C.DISTINCT_MEMBERS_SQL),
    (C.dedupe_order_lines, C.DEDUPE_ORDER_LINES_SQL),
    (C.unused_keys, C.UNUSED_KEYS_SQL),
    (C.row_counts, C.ROW_COUNTS_SQL),
    (K.high_water_mark, K.HIGH_WATER_MARK_SQL),
    (K.key_range, K.KEY_RANGE_SQL),
    (K.business_key_high_water, K.BUSINESS_KEY_HIGH_WATER_SQL),
    (K.key_domain, K.KEY_DOMAIN_SQL),
    (K.ordered_keys, K.ORDERED_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_column_query_matches_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)
