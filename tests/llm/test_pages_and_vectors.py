"""Web archives and vector search on small made-up tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import nearest_vectors, warc


def test_archived_pages_read_back(spark, tmp_path):
    long = "<p>made-up page é</p>" * 60
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", "short"), (3, None, long), (4, "u", None), (5, "u", "short"), (6, "u", long + "x"), (7, "u", "")]
    spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {row.page_id: row for row in warc.archive_pages(spark, str(tmp_path)).collect()}
    assert rows.keys() == {p[0] for p in pages}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 3) if page == 1 else ("response", None))


def test_an_empty_archive_has_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


def vectors(spark, rows, path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_nearest_vectors_recall_and_ties(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=16).astype(np.float32).tolist(), "x") for i in range(3000)]
    rows += [(i, [1.0] * 16, "x") for i in range(3000, 3100)]  # copies
    rows += [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (5060, [None] * 16, "x"), (5080, [1.0], "x")]
    found = {}
    for row in nearest_vectors.search_embeddings(spark, vectors(spark, rows, tmp_path)).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    ids, matrix = np.arange(3100), np.array([row[1] for row in rows[:3100]])
    assert found.keys() == set(range(0, 3100, 20))
    hits = 0
    for query, near in found.items():
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = np.lexsort((ids, -np.round(scores, 9)))[:20]
        hits += len({n[0] for n in near} & set(best.tolist()))
        assert np.allclose([n[1] for n in near], scores[[n[0] for n in near]]) and len(near) == 20
        if query == 3000:
            assert set(range(3001, 3021)) >= {n[0] for n in near if np.isclose(n[1], 16)}
    assert hits / (20 * len(found)) >= 0.9


def test_recall_with_a_thousand_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "VECTORS_PER_LIST", 20)
    matrix = np.random.default_rng(5).normal(size=(20_000, 64))
    matrix = (matrix / np.linalg.norm(matrix, axis=1)[:, None]).astype(np.float32)
    found = {}
    for row in nearest_vectors.search_embeddings(spark, vectors(spark, [(i, v, "x") for i, v in enumerate(matrix.tolist())], tmp_path)).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    scores = matrix[::20] @ matrix.T
    scores[np.arange(1000), np.arange(0, 20_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[20 * i] & set(own)) / 20 for i, own in enumerate(best.tolist())]) >= 0.98


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 0.0], "x")], [(20, [1.0, 0.0], "x"), (21, [0.5, 0.5], "x")]])
def test_few_vectors(spark, tmp_path, rows):
    found = nearest_vectors.search_embeddings(spark, vectors(spark, rows, tmp_path)).select(F.col("vec_id")).collect()
    assert [row.vec_id for row in found] == [21] * (len(rows) == 2)
