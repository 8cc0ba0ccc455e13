"""The one-command form of the query: read tables, write the sorted result, replace old output."""

from __future__ import annotations

import glob
import os

from shiprev import cli, jobs
from shiprev.plans import refresh
from tests.conftest import data_dir, rows_of


def _text_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_command_writes_sorted_text_and_replaces_output(spark, scratch):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch, "result")
    args = [
        "shipping-priority",
        "--customers", os.path.join(folder, "cust_stream.parquet"),
        "--orders", os.path.join(folder, "order_stream.parquet"),
        "--lines", os.path.join(folder, "line_stream.parquet"),
        "--output", out, "--format", "text",
    ]
    assert cli.main(args + ["--segment", "MACHINERY"]) == 0
    assert cli.main(args) == 0
    lines = _text_lines(out)
    want = [
        ",".join("" if v is None else (f"{v:.4f}" if i == 1 else str(v)) for i, v in enumerate(r))
        for r in jobs.shipping_priority(spark, folder).collect()
    ]
    assert lines == want
    # Parsing the lines back gives the result rows exactly.
    back = [tuple(x.split(",")) for x in lines]
    assert [(int(a), b, c, int(d) if d else None) for a, b, c, d in back] == [
        (r[0], f"{r[1]:.4f}", r[2].isoformat(), r[3]) for r in jobs.shipping_priority(spark, folder).collect()
    ]


def test_command_parquet_output_matches_query(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "result")
    cli.main([
        "shipping-priority",
        "--customers", os.path.join(folder, "cust_stream.parquet"),
        "--orders", os.path.join(folder, "order_stream.parquet"),
        "--lines", os.path.join(folder, "line_stream.parquet"),
        "--output", out, "--ordered-before", "1998-03-15", "--shipped-after", "1998-03-15",
    ])
    got = sorted(rows_of(spark.read.parquet(out)), key=str)
    want = sorted(rows_of(jobs.shipping_priority(spark, folder, ordered_before="1998-03-15", shipped_after="1998-03-15")), key=str)
    assert got == want and len(got) > 0


def test_refresh_command_takes_only_rows_since_the_last_one(spark, scratch):
    early, folder = os.path.join(scratch, "early"), data_dir("sf0.001")
    names = {"customers": "cust_stream", "orders": "order_stream", "lines": "line_stream"}
    for name in names.values():
        rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        rows.where("arrived_at < '2026-01-10'").write.parquet(os.path.join(early, f"{name}.parquet"))
    store = os.path.join(scratch, "store")
    for i, source in enumerate((early, folder, folder)):
        tables = [x for k, n in names.items() for x in (f"--{k}", os.path.join(source, f"{n}.parquet"))]
        out = os.path.join(scratch, f"changed-{i}")
        cli.main(["refresh", *tables, "--store", store, "--output", out])
        want = sorted((r[0], r[2], r[3], r[1]) for r in rows_of(jobs.shipping_priority(spark, source)))
        assert sorted(rows_of(refresh.read_result(spark, store))) == want
        assert (spark.read.parquet(out).count() > 0) == (i < 2)


def test_stream_command_catches_up_and_resumes(spark, scratch):
    from shiprev.streaming import snapshot
    from tests import fixtures as fx
    from tests.test_streaming import Arrivals

    arrivals = Arrivals(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    args = [
        "stream",
        "--arrivals", os.path.join(scratch, "inbox"),
        "--output", out, "--checkpoint", ckpt,
    ]
    arrivals.deliver("o", fx.orders_df(spark))
    arrivals.deliver("l", fx.lines_df(spark))
    assert cli.main(args) == 0  # catches up and stops: nothing matches without customers
    arrivals.deliver("c", fx.customers_df(spark))
    assert cli.main(args) == 0  # resumes from the checkpoint with the late customers
    got = sorted(rows_of(snapshot.read_snapshot(spark, out).select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")))
    assert got == sorted(fx.EXPECTED)


def test_single_file_text_keeps_the_sort_order(spark, scratch):
    from shiprev.sources import sinks

    folder = data_dir("sf0.01")
    result = jobs.shipping_priority(spark, folder)
    out = os.path.join(scratch, "one")
    sinks.write_text(sinks.result_lines(result), out, single_file=True)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    assert _text_lines(out) == [r["line"] for r in sinks.result_lines(result).collect()]
