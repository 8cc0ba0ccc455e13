"""Each batch job against the SQL that states its result, on DuckDB, at two data sets.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a regular scale.
"""

from __future__ import annotations

import pytest

from shiprev import jobs
from tests.conftest import assert_same_rows, data_dir, duck_rows

# (job, its SQL, whether row order is part of the result)
CASES = {
    "shipping_priority": (jobs.shipping_priority, jobs.SHIPPING_PRIORITY_SQL, False),
    "shipping_priority_dedupe": (jobs.shipping_priority_dedupe, jobs.SHIPPING_PRIORITY_DEDUPE_SQL, False),
    "shipping_priority_top10": (jobs.shipping_priority_top10, jobs.SHIPPING_PRIORITY_TOP10_SQL, True),
    "shipping_priority_all_segments": (jobs.shipping_priority_all_segments, jobs.SHIPPING_PRIORITY_ALL_SEGMENTS_SQL, False),
    "shipping_priority_by_params": (jobs.shipping_priority_by_params, jobs.SHIPPING_PRIORITY_BY_PARAMS_SQL, False),
    "filter_segment": (jobs.filter_segment, jobs.FILTER_SEGMENT_SQL, False),
    "filter_order_date": (jobs.filter_order_date, jobs.FILTER_ORDER_DATE_SQL, False),
    "filter_ship_date": (jobs.filter_ship_date, jobs.FILTER_SHIP_DATE_SQL, False),
    "line_revenue": (jobs.line_revenue_job, jobs.LINE_REVENUE_SQL, False),
    "join_customer_orders": (jobs.join_customer_orders, jobs.JOIN_CUSTOMER_ORDERS_SQL, False),
    "join_order_lines": (jobs.join_order_lines, jobs.JOIN_ORDER_LINES_SQL, False),
    "waiting_orders": (jobs.waiting_orders, jobs.WAITING_ORDERS_SQL, False),
    "waiting_lines": (jobs.waiting_lines, jobs.WAITING_LINES_SQL, False),
    "order_revenue": (jobs.order_revenue, jobs.ORDER_REVENUE_SQL, False),
    "distinct_customers": (jobs.distinct_customers, jobs.DISTINCT_CUSTOMERS_SQL, False),
    "distinct_lines": (jobs.distinct_lines, jobs.DISTINCT_LINES_SQL, False),
    "running_revenue": (jobs.running_revenue, jobs.RUNNING_REVENUE_SQL, False),
    "sort_by_revenue": (jobs.sort_by_revenue, jobs.SORT_BY_REVENUE_SQL, True),
    "key_conflicts": (jobs.key_conflicts, jobs.KEY_CONFLICTS_SQL, False),
    "orphan_rows": (jobs.orphan_rows, jobs.ORPHAN_ROWS_SQL, False),
    "match_release_delay": (jobs.match_release_delay, jobs.MATCH_RELEASE_DELAY_SQL, False),
    "hot_keys": (jobs.hot_keys, jobs.HOT_KEYS_SQL, False),
    "shipping_backlog": (jobs.shipping_backlog, jobs.SHIPPING_BACKLOG_SQL, False),
    "refresh_revenue": (jobs.refresh_revenue, jobs.REFRESH_REVENUE_SQL, False),
    "retention_loss": (jobs.retention_loss, jobs.RETENTION_LOSS_SQL, False),
    "join_state_size": (jobs.join_state_size, jobs.JOIN_STATE_SIZE_SQL, False),
    "delaying_suppliers": (jobs.delaying_suppliers, jobs.DELAYING_SUPPLIERS_SQL, True),
    "row_history": (jobs.row_history, jobs.ROW_HISTORY_SQL, False),
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, sf):
    job, sql, ordered = CASES[name]
    folder = data_dir(sf)
    cols, expected = duck_rows(folder, sql)
    got = job(spark, folder)
    assert_same_rows(got, cols, expected, ordered=ordered)


def test_sorted_result_order(spark):
    """The flagship result is sorted by revenue descending, then order date."""
    folder = data_dir("sf0.01")
    cols, expected = duck_rows(folder, jobs.SORT_BY_REVENUE_SQL)
    got = jobs.shipping_priority(spark, folder).collect()
    keys = [(r["l_orderkey"], r["o_orderdate"].isoformat(), r["o_shippriority"]) for r in got]
    want = [(r[1], r[3], r[4]) for r in expected]
    assert keys == want
