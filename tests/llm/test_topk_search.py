"""Exact top-k search against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstats.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def full_comparison(queries, candidates, top):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in candidates.items()}
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:top], 1)]
    return sorted(out)


def answers(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


@pytest.mark.parametrize("rows_at_once", [64, 8192])
def test_matches_full_comparison(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(topk_search, "CANDIDATE_ROWS", rows_at_once)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 16)
    draw = np.random.default_rng(5)
    vectors = {int(i): v for i, v in zip(draw.permutation(5000)[:300], draw.normal(size=(300, 40)).round(1).tolist())}
    for twin in list(vectors)[:20]:  # ties
        vectors[twin + 10_000] = vectors[twin]
    df = spark.createDataFrame([(i, v, "clash") for i, v in vectors.items()], SCHEMA)
    asked = [i for i in vectors if i % 5 == 0]
    assert answers(topk_search.top_k(df.where("vec_id % 5 = 0"), df, 7)) == full_comparison(asked, vectors, 7)


def test_candidates_are_dropped_only_if_proven():
    draw = np.random.default_rng(6)
    vectors = draw.integers(-500, 500, size=(400, 64))
    vectors[:, 32:] //= 50  # most of the mass comes early, so that candidates go early
    ids = np.arange(400)
    query, found, score = topk_search.best_matches(ids[:30], vectors[:30], ids, vectors, 5)
    exact = vectors[:30] @ vectors.T
    for q in range(30):
        order = [i for i in np.lexsort((ids, -exact[q])) if i != q][:5]
        assert found[query == q].tolist() == order
        assert score[query == q].tolist() == exact[q, order].tolist()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], None), (1, [1.0, 1.0], "a"), (1, [1.0, 1.0], "a"), (2, None, "a"), (3, [1.0, None], "a"), (4, [nan, 1.0], "a"),
            (5, [inf, 1.0], "a"), (6, [], "a"), (7, [-1.0, 0.5], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert answers(topk_search.top_k(df, df)) == [
        (0, 1, 1, 65536), (0, 2, 7, -65536), (1, 1, 0, 65536), (1, 2, 7, -32768), (7, 1, 1, -32768), (7, 2, 0, -65536)]
    assert topk_search.top_k(df.limit(0), df).count() == 0
    assert topk_search.top_k(df, df.limit(0)).count() == 0
