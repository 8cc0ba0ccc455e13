"""Distributed positions and running totals against a plain pandas computation."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiprev.operators.ordering import running_totals


def brute(rows, with_groups):
    frame = pd.DataFrame(rows, columns=["g", "x", "v"])
    frame["g_key"] = frame["g"].fillna(-(10**9)) if with_groups else 0
    frame = frame.sort_values(["g_key", "x"], kind="stable")
    out = {}
    for _, part in frame.groupby("g_key", sort=False):
        total, seen = Decimal(0), False
        for i, (_, r) in enumerate(part.iterrows(), start=1):
            if r.v is not None and not pd.isna(r.v):
                total += r.v
                seen = True
            key = (None if pd.isna(r.g) else int(r.g)) if with_groups else None
            out.setdefault((key, r.x), []).append((i, total if seen else None))
    return out


@pytest.mark.parametrize("chunks", [5, None])
@pytest.mark.parametrize("with_groups", [True, False])
def test_running_totals_match_brute_force(spark, with_groups, chunks):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        g = rnd.choices([None, 1, 2, 3], weights=[1, 30, 2, 1])[0]  # group 1 holds most rows
        x = rnd.randint(0, 400)
        # Tied rows (same group and x) carry the same value, so every running sum is fixed.
        v = None if x % 17 == 0 else Decimal(((x * 7919) % 1000) - 300).scaleb(-2)
        rows.append((g, x, v))
    df = spark.createDataFrame(rows, "g int, x int, v decimal(10,2)")
    got = running_totals(
        df,
        [F.col("x").asc()],
        groups=["g"] if with_groups else [],
        value=F.col("v"),
        count_name="n",
        sum_name="s",
        chunks=chunks,
    ).collect()
    want = brute(rows, with_groups)
    seen = {}
    for r in got:
        key = (r["g"] if with_groups else None, r["x"])
        seen.setdefault(key, []).append((r["n"], r["s"]))
    assert len(got) == len(rows)
    for key, expected in want.items():
        assert sorted(seen[key]) == sorted(expected), key
