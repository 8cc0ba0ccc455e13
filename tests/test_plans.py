"""What the result cannot show: pushed filters, pruned scans, pre-aggregation, no Python."""

from __future__ import annotations

import re

import pytest

from shiprev import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scans(spark):
    plan = plan_of(jobs.shipping_priority(spark, data_dir("sf0.01")))
    assert "EqualTo(c_mktsegment,BUILDING)" in plan
    assert "LessThan(o_orderdate,1995-03-15)" in plan
    assert "GreaterThan(l_shipdate,1993-03-15)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", jobs.shipping_priority(spark, data_dir("sf0.01"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    line_scan = [s for s in schemas if "l_orderkey" in s]
    assert line_scan == ["struct<l_orderkey:bigint,l_extendedprice:decimal(15,2),l_discount:decimal(4,2),l_shipdate:date>"]


def test_lines_are_summed_before_the_shuffle(spark):
    plan = plan_of(jobs.order_revenue(spark, data_dir("sf0.01")))
    # A partial sum of line revenue feeds the exchange on the order key.
    assert re.search(r"Exchange hashpartitioning\(l_orderkey#\d+L?, \d+\).*\n\s*\+- HashAggregate\(keys=\[l_orderkey#\d+L?\], functions=\[partial_sum", plan)


BATCH = [
    "shipping_priority", "shipping_priority_dedupe", "shipping_priority_top10", "shipping_priority_all_segments",
    "shipping_priority_by_params", "filter_segment", "filter_order_date", "filter_ship_date", "line_revenue_job",
    "join_customer_orders", "join_order_lines", "waiting_orders", "waiting_lines", "order_revenue",
    "distinct_customers", "distinct_lines", "running_revenue", "sort_by_revenue", "key_conflicts", "orphan_rows",
    "match_release_delay", "hot_keys", "join_state_size", "scan_customer", "scan_orders", "scan_lineitem", "feed_rejects",
]


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans_stay_in_the_jvm_without_cross_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["feed_rejects", "scan_lineitem"])
def test_the_feed_is_read_once(spark, name):
    assert plan_of(getattr(jobs, name)(spark, data_dir("sf0.01"))).count("FileScan") == 1


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The stream tables in several files each, as a large table would be."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("cust_stream", "order_stream", "line_stream"):
        table = spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        table.repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


HOT = [
    "waiting_orders",
    "waiting_lines",
    "join_customer_orders",
    "join_order_lines",
    "order_revenue",
    "orphan_rows",
    "join_state_size",
    "match_release_delay",
]


@pytest.mark.parametrize("name", HOT)
def test_hot_keys_are_split_over_tasks(spark, many_files, name):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = getattr(jobs, name)(spark, many_files)
        df.collect()
        assert "skew=true" in plan_of(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
