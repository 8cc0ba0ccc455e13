"""Matches found batch by batch, with rows that wait for their partners in any order."""

from __future__ import annotations

import glob
import os

import pytest

from shiprev.sources.buckets import BucketedTable
from shiprev.storage import stored
from shiprev.streaming import jobs as sj
from shiprev.streaming import matching, sources
from tests import fixtures as fx
from tests.conftest import rows_of
from tests.test_streaming import Arrivals


def batches(spark):
    """The three relations with rows of each in both batches, and copies of one customer."""
    c, o, l = fx.customers_df(spark), fx.orders_df(spark), fx.lines_df(spark)
    odd = lambda df, key, n: df.where(f"{key} % 2 = {n}")
    return [
        (odd(c, "c_custkey", 0), odd(o, "o_orderkey", 1), odd(l, "l_linenumber", n)) if n == 0 else
        (odd(c, "c_custkey", 1).unionAll(odd(c, "c_custkey", 1)), odd(o, "o_orderkey", 0), odd(l, "l_linenumber", n))
        for n in (0, 1)
    ]


def test_batches_find_together_what_one_batch_finds(spark, scratch):
    found, first, second = [], *batches(spark)
    m = matching.Matching(os.path.join(scratch, "ckpt"))
    m.order_lines(*first, 0)
    for batch_id, batch in enumerate((first, second)):
        found += rows_of(m.order_lines(*batch, batch_id))  # the first batch comes again, as after a failure
    whole = matching.Matching(os.path.join(scratch, "whole")).order_lines(*[a.unionAll(b) for a, b in zip(first, second)], 0)
    assert found and sorted(found, key=str) == sorted(rows_of(whole), key=str)


def test_a_checkpoint_without_earlier_rows_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="lacks the rows of earlier batches"):
        matching.Matching(os.path.join(scratch, "ckpt")).customer_orders(*batches(spark)[0][:2], 1)


@pytest.mark.parametrize("start", ["order_lines", "shipping_priority"])
def test_waiting_rows_are_kept_on_disk_and_not_in_memory(spark, scratch, start):
    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for key, df in {"l": fx.lines_df(spark), "o": fx.orders_df(spark), "c": fx.customers_df(spark)}.items():
        arrivals.deliver(key, df)
        if start == "shipping_priority":
            query = sj.start_shipping_priority(spark, os.path.join(scratch, "inbox"), out, ckpt)
        else:
            query = sj.start_order_lines(spark, *[arrivals.inbox[k] for k in "col"], out, ckpt)
        sj.run_until_done(query, 600)
        assert not query.lastProgress["stateOperators"]
    if start == "order_lines":
        assert matching.read_matches(spark, out).count() == 4


def test_batches_bring_only_the_columns_that_the_query_uses(spark, scratch):
    rows = sources.arriving_rows(spark, scratch)
    assert set(rows.columns) == {c for used in sources.USED.values() for c in used}
    assert not {"c_comment", "o_comment", "l_comment"} & set(rows.columns)
    assert [t.columns for t in sources.split_tables(rows)] == list(sources.USED.values())


def test_a_merge_gives_every_task_its_share_of_the_buckets(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "table"), "k long, v long", ["k"], buckets=8)
    changes = stored(spark.range(1000).selectExpr("id AS k", "id AS v"), "changes")
    assert table.merge(changes, None, 0) == list(range(8))
    files = glob.glob(os.path.join(scratch, "table", "rows", "*", "*", "part-*"))
    assert len({os.path.basename(f).split("-")[1] for f in files}) == 8  # the number of the task that wrote it
    assert sorted(table.read(0).collect()) == [(k, k) for k in range(1000)]
