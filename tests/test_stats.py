"""Exact statistics: quantiles, selection, buckets, ranks, scaling, histogram, correlation."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from marketlens.operators import stats


def frame(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_fill_median_interpolates_between_middle_values(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0, None])
    out = sorted(r.x for r in stats.fill_median(df, ["x"]).collect())
    assert out == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_iqr_fences_and_filter_on_money(spark):
    df = frame(spark, [Decimal(v) if v is not None else None for v in ("1", "2", "3", "10", None)], "decimal(12,2)")
    lo, hi = stats.iqr_fences(df, "x")
    assert (lo, hi) == (Decimal("-2.75"), Decimal("9.25"))
    assert sorted(r.x for r in stats.iqr_filter(df, "x").collect()) == [Decimal("1.00"), Decimal("2.00"), Decimal("3.00")]


def test_iqr_upper_fence_is_kept(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert stats.iqr_fences(df, "x")[1] == 7.0
    assert stats.iqr_filter(df, "x").count() == 5


def test_repeated_edges_fail(spark):
    with pytest.raises(ValueError):
        stats.quantile_edges(frame(spark, [1, 1, 1, 1, 2], "bigint"), "x")


def test_bucket_is_right_closed(spark):
    df = frame(spark, list(range(1, 11)), "bigint")
    edges = stats.quantile_edges(df, "x")
    got = [r.b for r in df.select(stats.bucket_by_edges("x", edges).alias("b")).orderBy("x").collect()]
    # pandas.qcut(range(1, 11), 5, labels=False) + 1
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_rank_score_of_seven_equal_customers(spark):
    df = spark.createDataFrame([(3, f"c{i}") for i in range(7)], "f bigint, k string")
    got = [r.s for r in df.select("k", stats.rank_quantile_score(df, ["f", "k"]).alias("s")).orderBy("k").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_rank_score_matches_formula(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), f"{rng.getrandbits(40):010x}") for _ in range(503)]
    df = spark.createDataFrame(rows, "f bigint, k string")
    got = {r.k: r.s for r in df.select("k", stats.rank_quantile_score(df, ["f", "k"]).alias("s")).collect()}
    n = len(rows)
    for rank, (f, k) in enumerate(sorted(rows), start=1):
        assert got[k] == max(1, -(-5 * (rank - 1) // (n - 1)))


def test_selection_bracket_path_matches_sorting(spark):
    rng = random.Random(11)
    # a hot value holding a third of the rows, many ties, and spread values
    values = [7] * 1200 + [rng.randint(0, 50) for _ in range(1200)] + [rng.randint(-10**6, 10**6) for _ in range(1200)]
    df = frame(spark, values, "bigint").repartition(5)
    ranks = [1, 2, 600, 1800, 1801, 2999, 3600]
    n, got = stats.values_at_ranks(df, ["x"], ranks, collect_limit=40, sample_rows=200)
    ordered = sorted(values)
    assert n == len(values)
    assert {r: got[r][0] for r in ranks} == {r: ordered[r - 1] for r in ranks}


def test_selection_on_composite_keys(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), f"k{rng.getrandbits(30)}") for _ in range(900)]
    df = spark.createDataFrame(rows, "a bigint, b string")
    ranks = [1, 300, 450, 899, 900]
    _, got = stats.values_at_ranks(df, ["a", "b"], ranks, collect_limit=30, sample_rows=100)
    ordered = sorted(rows)
    assert {r: got[r] for r in ranks} == {r: ordered[r - 1] for r in ranks}


@pytest.mark.parametrize("parts", [1, 7])
def test_quantiles_match_numpy_linear(spark, parts):
    rng = np.random.default_rng(2)
    values = list(rng.normal(size=301).round(3)) + [None]
    df = frame(spark, [None if v is None else float(v) for v in values]).repartition(parts)
    probs = [Fraction(1, 5), Fraction(1, 4), Fraction(1, 2), Fraction(4, 5)]
    _, got = stats.exact_quantiles(df, "x", probs)
    want = np.quantile(np.array([v for v in values if v is not None]), [float(p) for p in probs])
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_min_max_scale_constant_is_null(spark):
    df = frame(spark, [4.0, 4.0])
    assert [r.s for r in df.select(stats.min_max_scale(df, "x").alias("s")).collect()] == [None, None]


def test_histogram_of_constant_uses_unit_range(spark):
    df = frame(spark, [1.0, 1.0, 1.0])
    rows = stats.histogram(df, "x", 10).orderBy("bin").collect()
    assert rows[0].bin_start == 0.5 and rows[-1].bin_end == 1.5
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_histogram_last_bin_holds_maximum(spark):
    df = frame(spark, [0.0, 5.0, 10.0])
    counts = [r["count"] for r in stats.histogram(df, "x", 10).orderBy("bin").collect()]
    assert counts == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]


def test_correlation_constant_and_diagonal(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]


def test_rank_first_numbers_rows_in_order(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 5), f"id{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "f bigint, k string")
    ranked = stats.rank_first(df, ["f", "k"], partitions=6).collect()
    got = {r.k: r["rank"] for r in ranked}
    want = {k: i + 1 for i, (_, k) in enumerate(sorted(rows))}
    assert got == want
