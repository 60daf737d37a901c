"""Hard negatives against plain loops over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.common import prepare_workers

SCHEMA = "vec_id long, embedding array<float>, label int, block string, is_anchor string"


def plain_negatives(rows):
    """All pairs, one by one."""
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in sorted(rows, key=lambda r: (r[2] is None, str(r)), reverse=True)
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label = usable[anchor][0]
        ranked = sorted((-score(anchor, i), i) for i in usable if i != anchor)
        for positive, near in [pair for pair in ranked if usable[pair[1]][0] == label][:5]:
            fitting = [(negative, i) for negative, i in ranked if usable[i][0] != label and 30 * -positive <= 100 * -negative <= 90 * -positive]
            found |= {(anchor, near, rank, i, -positive, -negative) for rank, (negative, i) in enumerate(fitting[:10], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_negatives_equal_plain_loops(spark, monkeypatch, scale):
    """Also with large numbers, which take wide integers, ties, copies and odd rows."""
    prepare_workers(spark)
    draw = np.random.default_rng(5)
    rows = [(i, (np.round(draw.normal(size=6), 1) * scale).astype(np.float32).tolist(), int(draw.integers(3))) for i in range(300)]
    rows += [(i, rows[20][1], 1) for i in range(300, 340)] + [rows[7]]
    rows += [(1000, None, 1), (1010, [1.0] * 6, None), (1020, [1.0, None], 1), (1030, [float("nan")] * 6, 1), (1040, [1.0, 2.0], 2), (1050, [], 0), (None, [1.0] * 6, 1)]
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    vectors = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(row) for row in got} == plain_negatives(rows) and len(got) == len({tuple(row) for row in got})


@pytest.mark.parametrize("high", [3, 300, 1 << 20, 1 << 30, 1 << 70])
def test_packed_scores_are_exact(high):
    draw = np.random.default_rng(1)
    whole = lambda rows: np.array([[int(draw.integers(-1000, 1000)) * high // 1000 for _ in range(7)] for _ in range(rows)], object)
    anchors, candidates = whole(5), whole(11)
    expected = anchors @ candidates.T
    kind = np.int64 if high < 1 << 53 else object
    assert (hard_negatives.packed_scores(anchors.astype(kind), candidates.astype(kind)) == expected).all()


def test_scores_beyond_64_bits_count_as_the_nearest_number(spark):
    prepare_workers(spark)
    rows = [(0, [1e30], 1), (1, [1e30], 1), (2, [8e29], 2), (3, [0.0], 2)]
    vectors = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") == 0, highest_share=100).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
