"""Replays and crashes: outputs keyed by batch stay exactly-once."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiprev import schemas
from shiprev.plans import ingest
from shiprev.sources import feed
from shiprev.storage import checkpoint_root
from shiprev.streaming import snapshot
from tests.conftest import data_dir, rows_of, sort_key

T0 = dt.datetime(2026, 1, 5)


def matches(spark, rows):
    """Matches (order, hours after T0, revenue) of orders dated 1995-01-01."""
    schema = (
        "o_orderkey long, o_orderdate date, o_shippriority int, released_at timestamp, "
        "l_extendedprice decimal(15,2), l_discount decimal(4,2)"
    )
    day = dt.date(1995, 1, 1)
    return spark.createDataFrame(
        [(k, day, 0, T0 + dt.timedelta(hours=h), None if r is None else Decimal(r), Decimal(0)) for k, h, r in rows],
        schema,
    )


def sink(root, checkpoint="ckpt", output="out"):
    return snapshot.RevenueSink(os.path.join(root, output), os.path.join(root, checkpoint))


def test_totals_go_on_across_batches_replays_and_restarts(spark, scratch):
    out = os.path.join(scratch, "out")
    first = matches(spark, [(1, 1, "10"), (1, 2, "15"), (2, 2, "7"), (3, 3, None)])
    sink(scratch)(first, 0)
    sink(scratch)(first, 0)  # the same batch again, as after a failure before its commit
    later = matches(spark, [(1, 5, "5"), (3, 5, "1"), (2, 1, "2")])  # the last was released earlier
    sink(scratch)(later, 1)
    sink(scratch)(later, 1)
    snap = {r[0]: r[3:] for r in rows_of(snapshot.read_snapshot(spark, out))}
    hour = lambda h: (T0 + dt.timedelta(hours=h)).isoformat()
    assert snap == {1: ("30", 3, hour(5)), 2: ("9", 2, hour(2)), 3: ("1", 2, hour(5))}
    log = sorted((r[0], r[3], r[5]) for r in rows_of(snapshot.read_update_log(spark, out)))
    assert log == [(1, 1, "10"), (1, 2, "25"), (1, 3, "30"), (2, 1, "7"), (2, 2, "9"), (3, 1, None), (3, 2, "1")]
    for batch in range(2, 6):  # old versions go, whichever run wrote them
        sink(scratch)(matches(spark, [(4, 9, "1")]), batch)
    assert len(snapshot.snapshot_versions(spark, out)) == snapshot.SLOTS
    assert {r[0]: r[3] for r in rows_of(snapshot.read_snapshot(spark, out))}[4] == "4"


def test_no_matches_stay_behind(spark, scratch):
    left = lambda: set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "*")))
    before = left()
    for batch in range(6):
        sink(scratch)(matches(spark, [(1, batch, "1")]), batch)
    assert not [f for f in left() - before if "matches" in f or "latest" in f]
    assert rows_of(snapshot.read_snapshot(spark, os.path.join(scratch, "out")))[0][3:5] == ("6", 6)


def test_a_restored_checkpoint_goes_on_from_its_own_totals(spark, scratch):
    out = os.path.join(scratch, "out")
    for batch in range(4):
        if batch == 2:
            shutil.copytree(os.path.join(scratch, "ckpt"), os.path.join(scratch, "older"))
        sink(scratch)(matches(spark, [(1, batch, "1"), (10 + batch, batch, "5")]), batch)
    # From the copy, batch 2 comes with other rows; what batch 3 wrote no longer counts.
    sink(scratch, "older")(matches(spark, [(1, 7, "100")]), 2)
    assert {r[0]: r[3] for r in rows_of(snapshot.read_snapshot(spark, out))} == {1: "102", 10: "5", 11: "5"}
    log = sorted((r[0], r[3], r[5]) for r in rows_of(snapshot.read_update_log(spark, out)))
    assert log == [(1, 1, "1"), (1, 2, "2"), (1, 3, "102"), (10, 1, "5"), (11, 1, "5")]


def test_outputs_and_checkpoints_that_do_not_belong_together_are_refused(spark, scratch):
    rows = matches(spark, [(1, 1, "1")])
    sink(scratch)(rows, 0)
    with pytest.raises(ValueError, match="another run"):
        sink(scratch, checkpoint="new")(rows, 0)
    with pytest.raises(ValueError, match="lacks earlier batches"):
        sink(scratch, output="moved")(rows, 1)
    with pytest.raises(ValueError, match="without its totals"):
        sink(scratch, checkpoint="partly copied")(rows, 1)
    sink(scratch)(rows, 1)


def test_totals_are_exact_beyond_64_bits(spark, scratch):
    big = "9999999999999.99"
    for batch in range(2):
        sink(scratch)(matches(spark, [(1, h, big) for h in range(150)]), batch)
    assert rows_of(snapshot.read_snapshot(spark, os.path.join(scratch, "out")))[0][3] == format((300 * Decimal(big)).normalize(), "f")


def test_ingest_after_a_run_that_died_before_its_log(spark, scratch, monkeypatch):
    lines = spark.read.schema(schemas.FEED_LINES).parquet(os.path.join(data_dir("sf0.01"), "feed_lines.parquet"))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy(F.substring_index("file_name", "-", -1)).limit(3).collect()]
    lines = lines.where(F.col("file_name").isin(names))
    warehouse, write = os.path.join(scratch, "wh"), ingest._write_batch

    def dies_at_the_log(df, path):
        if path.endswith(ingest.LOG):
            raise RuntimeError("died")
        write(df, path)

    monkeypatch.setattr(ingest, "_write_batch", dies_at_the_log)
    with pytest.raises(RuntimeError):
        ingest.ingest(spark, lines, warehouse)  # took all files
    monkeypatch.undo()
    runs = 0
    while ingest.ingest(spark, lines, warehouse, max_files=1) is not None:
        runs += 1
    assert runs == len(names)
    for relation in feed.RELATIONS:
        got = ingest.loaded_table(spark, warehouse, relation).drop("batch_id")
        assert sorted(rows_of(got), key=sort_key) == sorted(rows_of(feed.scan(lines, relation)), key=sort_key)
