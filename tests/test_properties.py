"""Property tests against pandas, on small generated inputs with many ties."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions import elapsed_days
from marketlens.operators import stats

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.integers(min_value=-50, max_value=50), min_size=2, max_size=60)


@SETTINGS
@given(values)
def test_quantiles_match_pandas(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x bigint")
    _, got = stats.exact_quantiles(df, "x", [0.2, 0.25, 0.5, 0.75, 0.8])
    want = pd.Series(xs, dtype="float64").quantile([0.2, 0.25, 0.5, 0.75, 0.8]).tolist()
    assert [float(g) for g in got] == pytest.approx(want, abs=1e-9)


@SETTINGS
@given(values)
def test_iqr_filter_matches_pandas(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x bigint")
    s = pd.Series(xs, dtype="float64")
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    want = sorted(s[(s >= q1 - 1.5 * (q3 - q1)) & (s <= q3 + 1.5 * (q3 - q1))].astype(int).tolist())
    assert sorted(r.x for r in stats.iqr_filter(df, "x").collect()) == want


@SETTINGS
@given(values)
def test_buckets_match_qcut(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x bigint")
    try:
        want = (pd.qcut(pd.Series(xs), 5, labels=False) + 1).tolist()
    except ValueError:
        with pytest.raises(ValueError):
            stats.quantile_edges(df, "x")
        return
    edges = stats.quantile_edges(df, "x")
    got = [r.b for r in df.select("i", stats.bucket_by_edges("x", edges).alias("b")).orderBy("i").collect()]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=4), min_size=2, max_size=60))
def test_rank_score_matches_qcut_of_first_rank(spark, fs):
    rows = [(f, f"p{i:03d}") for i, f in enumerate(fs)]
    df = spark.createDataFrame(rows, "f bigint, k string")
    frame = pd.DataFrame(rows, columns=["f", "k"]).sort_values("k").reset_index(drop=True)
    frame["s"] = pd.qcut(frame["f"].rank(method="first"), 5, labels=False) + 1
    got = {r.k: r.s for r in df.select("k", stats.rank_quantile_score(df, ["f", "k"]).alias("s")).collect()}
    assert got == dict(zip(frame["k"], frame["s"]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(-10**6, 10**6)), min_size=1, max_size=20))
def test_elapsed_days_matches_pandas(spark, pairs):
    base = dt.datetime(2018, 1, 1)
    rows = [(base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=a + d)) for a, d in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()]
    frame = pd.DataFrame(rows, columns=["a", "b"])
    assert got == (frame["b"] - frame["a"]).dt.days.tolist()
