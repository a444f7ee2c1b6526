"""The distributed numbering and the top-and-bottom cut against brute force on random inputs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valuepanel.operators.ranking import number_rows, top_bottom

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=0, max_size=40)


def _frame(spark, vals):
    return spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(vals)], "key string, v double")


def _brute_top_bottom(vals, nco):
    k = nco // 2
    rows = [(f"k{i:03d}", v) for i, v in enumerate(vals)]
    if len(rows) <= nco:
        return {key: None for key, _ in rows}
    present = [v for _, v in rows if v is not None]
    out = {}
    for key, v in rows:
        if v is None:
            continue
        rank_desc = 1 + sum(1 for w in present if w > v)
        rank_asc = 1 + sum(1 for w in present if w < v)
        if rank_desc <= k:
            out[key] = "Top"
        elif rank_asc <= k:
            out[key] = "Bottom"
    return out


@settings(max_examples=25, deadline=None)
@given(vals=values, nco=st.integers(0, 12))
def test_top_bottom_matches_brute_force(spark, vals, nco):
    got = {r.key: r.tb for r in top_bottom(_frame(spark, vals), nco, value="v").collect()}
    assert got == _brute_top_bottom(vals, nco)


@settings(max_examples=15, deadline=None)
@given(vals=st.lists(st.integers(-3, 3).map(float), min_size=0, max_size=60), parts=st.integers(1, 7))
def test_number_rows_matches_sorted_order(spark, vals, parts):
    df = _frame(spark, vals)
    out = number_rows(df, [F.col("v").desc(), F.col("key").asc()], running="v", partitions=parts).collect()
    expected = sorted(((f"k{i:03d}", v) for i, v in enumerate(vals)), key=lambda r: (-r[1], r[0]))
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(vals) + 1))
    assert [r.key for r in got] == [k for k, _ in expected]
    running = 0.0
    for r, (_, v) in zip(got, expected):
        running += v
        assert r.running == pytest.approx(running)


def test_number_rows_on_many_rows(spark):
    rng = random.Random(7)
    vals = [float(rng.randint(-1000, 1000)) for _ in range(5000)]
    df = _frame(spark, vals).repartition(9)
    out = number_rows(df, [F.col("v").asc(), F.col("key").asc()], partitions=11).toPandas()
    out = out.sort_values("position")
    assert list(out["position"]) == list(range(1, 5001))
    assert list(out["v"]) == sorted(vals)


def test_checkpoint_keeps_a_callers_cache(spark):
    from valuepanel.session import checkpointed

    df = _frame(spark, [1.0, 2.0]).persist()
    df.count()
    out = checkpointed(df)
    assert out.count() == 2
    assert df.storageLevel.useMemory or df.storageLevel.useDisk
    df.unpersist()
