"""Feed parsing against a plain-Python parser, on the data sets and on hand-made lines."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprev.functions import parsing
from shiprev import jobs, schemas
from shiprev.plans import ingest
from shiprev.sources import feed
from tests.conftest import data_dir, rows_of, sort_key

INT_RE = re.compile(r"-?[0-9]+", re.ASCII)
DEC_RE = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?", re.ASCII)
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", re.ASCII)
BLANK_RE = re.compile(r"\s*", re.ASCII)


def py_fields(line: str, tbl: bool):
    if tbl:
        return line.split("|")[:-1] if line.endswith("|") else None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = j + 1 == n or line[j + 1] == ","
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                i = j
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1


def py_value(tok: str, dtype):
    """(value, failure) for one token."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        bits = 63 if isinstance(dtype, T.LongType) else 31
        if INT_RE.fullmatch(tok) and -(2**bits) <= int(tok) < 2**bits:
            return int(tok), None
        return None, "bad_number"
    if isinstance(dtype, T.DecimalType):
        if DEC_RE.fullmatch(tok):
            v = decimal.Decimal(tok)
            if abs(v) < 10 ** (dtype.precision - dtype.scale):
                return v, None
        return None, "bad_number"
    if isinstance(dtype, T.DateType):
        if DATE_RE.fullmatch(tok):
            try:
                return dt.date(int(tok[:4]), int(tok[5:7]), int(tok[8:])), None
            except ValueError:
                pass
        return None, "bad_date"
    return tok, None


def py_classify(rows, relation):
    """Brute-force classification: yields (file_name, line_no, line, status, reason, field, values)."""
    layout = schemas.LAYOUTS[relation]
    header = ",".join(n for n, _ in layout)
    for file_name, line_no, line in rows:
        if not file_name.startswith(relation + "/"):
            continue
        if BLANK_RE.fullmatch(line) or line == header:
            yield file_name, line_no, line, "skipped", None, None, None
            continue
        fields = py_fields(line, file_name.endswith(".tbl"))
        if fields is None or len(fields) != len(layout):
            yield file_name, line_no, line, "rejected", "field_count", None, None
            continue
        values, bad = [], None
        for tok, (name, dtype) in zip(fields, layout):
            v, fail = py_value(tok, dtype)
            values.append(v)
            if fail and bad is None:
                bad = (fail, name)
        if bad:
            yield file_name, line_no, line, "rejected", bad[0], bad[1], None
        else:
            yield file_name, line_no, line, "loaded", None, None, values


def feed_rows(folder):
    df = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    return list(zip(df.file_name, df.line_no, df.line))


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.mark.parametrize("sf", ["odd", "sf0.01", "sf0.1"])
def test_scans_match_plain_parser(spark, sf):
    folder = data_dir(sf)
    rows = feed_rows(folder)
    lines = spark.read.schema(schemas.FEED_LINES).parquet(os.path.join(folder, "feed_lines.parquet"))
    for relation in feed.RELATIONS:
        want = [
            (f, n, *[norm(v) for v in vals])
            for f, n, _, status, _, _, vals in py_classify(rows, relation)
            if status == "loaded"
        ]
        got = rows_of(feed.scan(lines, relation))
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
    want_rejects = [
        (f, n, r, reason, field, line)
        for r in feed.RELATIONS
        for f, n, line, status, reason, field, _ in py_classify(rows, r)
        if status == "rejected"
    ]
    got_rejects = rows_of(feed.rejects(lines))
    assert sorted(got_rejects, key=sort_key) == sorted(want_rejects, key=sort_key)
    assert len(want_rejects) > 0


# Made-up feed lines for the test, one odd case each.
HAND_LINES = [
    ("customer/a.csv", 1, "c_custkey,c_name,c_address,c_nationkey,c_phone,c_acctbal,c_mktsegment,c_comment"),
    ("customer/a.csv", 2, '1,Name,"12 Road, Unit 4",3,11-111,10.50,BUILDING,"say ""hi"""'),
    ("customer/a.csv", 3, "2,Name,12 Road, Unit 4,3,11-111,10.50,BUILDING,comment"),
    ("customer/a.csv", 4, ""),
    ("customer/a.csv", 5, "3,Na\"me,Road,3,11-111,-0.5,BUILDING ,x"),
    ("customer/a.csv", 6, " 4,Name,Road,3,11-111,1.00,BUILDING,x"),
    ("customer/a.csv", 7, "5,Name,Road,3,11-111,1.005,BUILDING,x"),
    ("customer/a.csv", 8, "6,Name,Road,99999999999,11-111,1.00,BUILDING,x"),
    ("customer/a.csv", 9, "7,Name,Road,3,11-111,1.00,BUILDING,"),
    ("customer/a.csv", 10, "2,Name,12 Road, Unit 4,3,11-111,10.50,BUILDING,comment"),
    ("orders/b.tbl", 1, "10|1|O|100.00|1995-02-28|1-URGENT|Clerk#1|0|fine|"),
    ("orders/b.tbl", 2, "11|1|O|100.00|1995-02-30|1-URGENT|Clerk#1|0|no such day|"),
    ("orders/b.tbl", 3, "12|1|O|100.00|1995-02-28|1-URGENT|Clerk#1|0|no final pipe"),
    ("orders/b.tbl", 4, "13|x1|O|100.00|1995-2-28|1-URGENT|Clerk#1|0|two faults|"),
    ("lineitem/c.csv", 1, "10,1,1,1,1.00,100.00,0.10,0.00,N,O,1995-04-01,1995-04-01,1995-04-01,NONE,AIR,ok"),
    ("lineitem/c.csv", 2, "10,1,1,2,1.00,100.00,123.10,0.00,N,O,1995-04-01,1995-04-01,1995-04-01,NONE,AIR,big discount"),
    ("lineitem/c.csv", 3, "10,1,1,3,1.00,100.00,0.10,0.00,N,O,1995-04-01,1995-04-01"),
]


def test_hand_made_lines(spark):
    lines = spark.createDataFrame(
        [(i, f, n, line, dt.datetime(2026, 1, 5)) for i, (f, n, line) in enumerate(HAND_LINES)],
        schemas.FEED_LINES,
    )
    rows = [(f, n, line) for f, n, line in HAND_LINES]
    cust = rows_of(feed.scan(lines, "customer"))
    assert [(r[1], r[4], r[7], r[8], r[9]) for r in sorted(cust, key=sort_key)] == [
        (2, "12 Road, Unit 4", "10.5", "BUILDING", 'say "hi"'),
        (5, "Road", "-0.5", "BUILDING ", "x"),
        (9, "Road", "1", "BUILDING", ""),
    ]
    rej = {(r[0], r[1]): (r[3], r[4]) for r in rows_of(feed.rejects(lines))}
    assert rej == {
        ("customer/a.csv", 3): ("field_count", None),
        ("customer/a.csv", 6): ("bad_number", "c_custkey"),
        ("customer/a.csv", 7): ("bad_number", "c_acctbal"),
        ("customer/a.csv", 8): ("bad_number", "c_nationkey"),
        ("customer/a.csv", 10): ("field_count", None),
        ("orders/b.tbl", 2): ("bad_date", "o_orderdate"),
        ("orders/b.tbl", 3): ("field_count", None),
        ("orders/b.tbl", 4): ("bad_number", "o_custkey"),
        ("lineitem/c.csv", 2): ("bad_number", "l_discount"),
        ("lineitem/c.csv", 3): ("field_count", None),
    }
    want = {(f, n) for r in feed.RELATIONS for f, n, _, s, _, _, _ in py_classify(rows, r) if s == "rejected"}
    assert set(rej) == want


def test_shipping_priority_from_feed_matches_sql_on_parsed_rows(spark, scratch):
    folder = data_dir("sf0.1")
    rows = feed_rows(folder)
    con = duckdb.connect()
    for rel, view in [("customer", "cust_stream"), ("orders", "order_stream"), ("lineitem", "line_stream")]:
        names = [n for n, _ in schemas.LAYOUTS[rel]]
        loaded = [vals for *_, s, _, _, vals in py_classify(rows, rel) if s == "loaded"]
        frame = pd.DataFrame(loaded, columns=names)
        con.register(view + "_raw", frame)
        casts = ", ".join(
            f"CAST({n} AS {'DATE' if isinstance(t, T.DateType) else 'DECIMAL(15,2)' if n != 'l_discount' else 'DECIMAL(4,2)'}) AS {n}"
            if isinstance(t, (T.DateType, T.DecimalType)) else n
            for n, t in schemas.LAYOUTS[rel]
        )
        con.execute(f"CREATE VIEW {view} AS SELECT {casts} FROM {view}_raw")
    res = con.execute(jobs.SHIPPING_PRIORITY_SQL)
    want = [tuple(norm(x) for x in r) for r in res.fetchall()]
    out = os.path.join(scratch, "result")
    got = rows_of(jobs.shipping_priority_from_feed(spark, folder, output=out))
    assert got == want
    assert len(want) > 0
    # A second run replaces the first.
    again = rows_of(jobs.shipping_priority_from_feed(spark, folder, output=out))
    assert again == want


def test_ingest_feed_loads_each_file_once(spark, scratch):
    folder = data_dir("sf0.1")
    lines = spark.read.schema(schemas.FEED_LINES).parquet(os.path.join(folder, "feed_lines.parquet"))
    warehouse = os.path.join(scratch, "wh")
    first = ingest.ingest(spark, lines, warehouse, max_files=2)
    second = ingest.ingest(spark, lines, warehouse)
    third = ingest.ingest(spark, lines, warehouse)
    assert first < second and third is None
    summary = ingest.file_summary(spark, warehouse).toPandas()
    assert summary.file_name.is_unique
    assert (summary.loaded == summary.lines - summary.skipped - summary.rejected).all()
    # The first batch took the earliest files.
    log = ingest.load_log(spark, warehouse).toPandas()
    assert log[log.batch_id == first].received_at.max() <= log[log.batch_id == second].received_at.min()
    for relation in feed.RELATIONS:
        table = ingest.loaded_table(spark, warehouse, relation).drop("batch_id")
        assert sorted(rows_of(table), key=sort_key) == sorted(rows_of(feed.scan(lines, relation)), key=sort_key)
    rejected = ingest.loaded_table(spark, warehouse, "rejects").count()
    assert rejected == feed.rejects(lines).count() == int(summary.rejected.sum())


def test_files_in_folders_read_like_the_line_table(spark, scratch):
    """Feed lines written out as files per relation folder parse to the same rows."""
    folder = data_dir("sf0.01")
    frame = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    root = os.path.join(scratch, "feed")
    for name, group in frame.groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group.sort_values("line_no").line) + "\n")
    from_files = feed.read_files(spark, root)
    table = spark.read.schema(schemas.FEED_LINES).parquet(os.path.join(folder, "feed_lines.parquet"))
    for relation in feed.RELATIONS:
        assert sorted(rows_of(feed.scan(from_files, relation)), key=sort_key) == sorted(
            rows_of(feed.scan(table, relation)), key=sort_key
        )
    assert sorted(rows_of(feed.rejects(from_files)), key=sort_key) == sorted(rows_of(feed.rejects(table)), key=sort_key)


def test_pipe_and_comma_forms_give_the_same_rows(spark):
    # Made-up records, each written once comma-separated and once pipe-separated.
    records = [
        ["10", "1", "7", "1", "17.00", "24710.35", "0.04", "0.02", "N", "O", "1996-03-13", "1996-02-12", "1996-03-22",
         "DELIVER IN PERSON", "TRUCK", "egular courts above the"],
        ["10", "2", "8", "2", "36.00", "56688.12", "0.09", "0.06", "N", "O", "1996-04-12", "1996-02-28", "1996-04-20",
         "TAKE BACK RETURN", "MAIL", "ly final dependencies: slyly bold"],
    ]
    rows = []
    for i, rec in enumerate(records):
        quoted = [f'"{x}"' if "," in x else x for x in rec]
        rows.append((2 * i, "lineitem/a.csv", i + 1, ",".join(quoted), dt.datetime(2026, 1, 5)))
        rows.append((2 * i + 1, "lineitem/b.tbl", i + 1, "|".join(rec) + "|", dt.datetime(2026, 1, 5)))
    lines = spark.createDataFrame(rows, schemas.FEED_LINES)
    got = rows_of(feed.scan(lines, "lineitem"))
    csv = sorted(r[1:] for r in got if r[0].endswith(".csv"))
    tbl = sorted(r[1:] for r in got if r[0].endswith(".tbl"))
    assert csv == tbl and len(csv) == 2
    assert rows_of(feed.rejects(lines)) == []


def test_one_large_file_is_read_in_pieces_with_exact_line_numbers(spark, scratch):
    path = os.path.join(scratch, "customer.tbl")
    with open(path, "w", encoding="utf-8") as f:
        for i in range(1, 5001):  # every 500th line is malformed on purpose
            f.write(f"{i}|Name é {i}|Street|{'x' if i % 500 == 0 else 3}|1-2|10.00|BUILDING|text|\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        lines = feed.read_large_files(spark, "customer", path)
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        good, bad = feed.scan(lines, "customer"), feed.rejects(lines)
        assert all(r.line_no == r.c_custkey for r in good.collect()) and good.count() == 4990
        assert sorted((r.file_name, r.line_no, r.field) for r in bad.collect()) == [
            ("customer/customer.tbl", n, "c_nationkey") for n in range(500, 5001, 500)
        ]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_field_that_looks_plain_always_fits_its_type(spark):
    tokens = ["7", "-7", "+7", " 7", "", "1.5", "1.555", "9" * 9, "9" * 10, "9" * 18, "9" * 19, "99.99", "100.00",
              "1995-02-28", "1995-02-29", "1995-02-30", "1995-04-30", "1995-04-31", "1995-12-31", "1995-13-01", "0000-01-01"]
    rows = spark.createDataFrame([(t,) for t in tokens], "token string")
    for dtype in (T.IntegerType(), T.LongType(), T.DecimalType(4, 2), T.DecimalType(15, 2), T.DateType()):
        plain = rows.where(F.col("token").rlike(f"^{parsing.plain_field(dtype, '|')}$"))
        assert plain.count() > 0
        assert plain.where(parsing.typed(F.col("token"), dtype)[1].isNotNull()).count() == 0


def test_of_parsed_files_only_what_the_query_needs_is_stored(spark, scratch, monkeypatch):
    # Made-up files: of each relation a row that qualifies, one that does not, and a malformed one.
    line = lambda order, shipped: f"{order}|1|1|1|1.00|10.00|0.10|0.00|N|O|{shipped}|1995-01-01|1995-01-01|a|b|c|"
    texts = {
        "customer": ["1|n|a|1|p|1.00|BUILDING|c|", "2|n|a|1|p|1.00|building|c|", "3|n|a||p|1.00|BUILDING|c|"],
        "orders": ["1|1|O|1.00|1995-01-01|p|c|0|t|", "2|1|O|1.00|1995-03-15|p|c|0|t|", "3|1|O|1.00||p|c|0|t|"],
        "lineitem": [line(1, "1995-01-01"), line(1, "1993-03-15"), line("x", "1995-01-01")],
    }
    for relation, rows in texts.items():
        with open(os.path.join(scratch, f"{relation}.tbl"), "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    stored, keep = {}, jobs.storage.stored

    def noted(df, name):
        stored[name] = ({r.status for r in df.collect()}, df.count(), len(df.columns))
        return keep(df, name)

    monkeypatch.setattr(jobs.storage, "stored", noted)
    out = os.path.join(scratch, "out")
    result = jobs.shipping_priority_from_files(spark, *[os.path.join(scratch, f"{r}.tbl") for r in texts], out)
    assert [(r.l_orderkey, str(r.revenue)) for r in result.collect()] == [(1, "9.0000")]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert sorted((r.file_name, r.line_no, r.field, r.line) for r in rejects) == [
        ("customer/customer.tbl", 3, "c_nationkey", texts["customer"][2]),
        ("lineitem/lineitem.tbl", 3, "l_orderkey", texts["lineitem"][2]),
        ("orders/orders.tbl", 3, "o_orderdate", texts["orders"][2]),
    ]
    both = {feed.LOADED, feed.REJECTED}
    assert stored == {"parsed-customer": (both, 2, 9), "parsed-orders": (both, 2, 11), "parsed-lineitem": (both, 2, 12)}
