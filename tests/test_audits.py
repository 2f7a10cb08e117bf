import unicodedata

import duckdb
import pytest

from starweave.operators.hierarchy import resolve_chains
from starweave.plans import audits as A
from tests.oracle import assert_same, duck

CASES = [
    (A.orphan_foreign_keys, A.ORPHAN_FOREIGN_KEYS_SQL),
    (A.customer_key_conflicts, A.CUSTOMER_KEY_CONFLICTS_SQL),
    (A.calendar_audit, A.CALENDAR_AUDIT_SQL),
    (A.fill_calendar_gaps, A.FILL_CALENDAR_GAPS_SQL),
    (A.late_orders, A.LATE_ORDERS_SQL),
    (A.current_product_versions, A.CURRENT_PRODUCT_VERSIONS_SQL),
    (A.product_cost_as_of_order, A.PRODUCT_COST_AS_OF_ORDER_SQL),
    (A.order_line_validation, A.ORDER_LINE_VALIDATION_SQL),
    (A.load_bridge, A.LOAD_BRIDGE_SQL),
    (A.bridge_lookup, A.BRIDGE_LOOKUP_SQL),
    (A.flatten_hierarchy, A.FLATTEN_HIERARCHY_SQL),
    (A.employee_hierarchy, A.EMPLOYEE_HIERARCHY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)


def _python_email_groups(root):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT CustomerKey, EmailAddress FROM '{root}/dim_customer.parquet'").fetchall()
    groups = {}
    for key, email in rows:
        if email is None or key is None:
            continue
        norm = unicodedata.normalize("NFC", email.strip()).casefold()
        if norm:
            groups.setdefault(norm, set()).add(key)
    return {e: (len(k), min(k), max(k)) for e, k in groups.items() if len(k) >= 2}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_email_duplicates_brute_force(spark, data_root, which):
    root = f"{data_root}/{which}"
    got = {r.email: (r.customers, r.min_key, r.max_key)
           for r in A.customer_email_duplicates(spark, root).collect()}
    assert got == _python_email_groups(root)


def test_email_normalisation_handles_case_blanks_and_accents(spark):
    # Invented addresses for the test: decomposed vs composed accent, case and blanks.
    decomposed = "Jose" + "́" + "@Example.com"
    rows = [(1, "  josé@example.com "), (2, decomposed), (3, "other@example.com"), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "CustomerKey long, EmailAddress string")
    out = A.email_duplicates(df).collect()
    assert [(r.email, r.customers, r.min_key, r.max_key) for r in out] == [("josé@example.com", 2, 1, 2)]


def _python_chains(pairs):
    parent = dict(pairs)
    out = {}
    for start in parent:
        seen, node, level = {start}, start, 1
        while True:
            p = parent[node]
            if p is None:
                out[start] = (level, node, False)
                break
            if p not in parent:
                out[start] = (level, node, True)
                break
            if p in seen:
                out[start] = (None, None, True)
                break
            seen.add(p)
            node, level = p, level + 1
    return out


def test_hierarchy_matches_brute_force(spark):
    pairs = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10), (11, 4)]
    df = spark.createDataFrame(pairs, "EmployeeKey long, ParentEmployeeKey long")
    got = {r.EmployeeKey: (r.level, r.top_key, r.broken)
           for r in resolve_chains(df, "EmployeeKey", "ParentEmployeeKey").collect()}
    assert got == _python_chains(pairs)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_employee_hierarchy_on_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    pairs = duckdb.connect().execute(
        f"SELECT EmployeeKey, ParentEmployeeKey FROM '{root}/dim_employee.parquet'").fetchall()
    got = {r.EmployeeKey: (r.level, r.top_key, r.broken) for r in A.employee_hierarchy(spark, root).collect()}
    assert got == _python_chains(pairs)
