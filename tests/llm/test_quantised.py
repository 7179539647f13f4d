"""Near-duplicate embeddings against a full comparison, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from reelstats.llm import quantised

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def clusters(seed, groups, size, spread):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, 48))
    return np.concatenate([c + spread * draw.normal(size=(size, 48)) for c in centres]).astype(np.float32)


def full_comparison(ids, vectors, labels):
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= quantised.MIN_COSINE) & (labels[:, None] == labels) & (ids[:, None] != ids)
    return linked, {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, linked.sum(axis=1), quantised._components(linked))}


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_finds_nearly_all_links_and_no_others(spark, monkeypatch, block_rows):
    monkeypatch.setattr(quantised, "BLOCK_ROWS", block_rows)
    vectors = clusters(41, 120, 8, 0.08)
    vectors[5::50] = vectors[4::50]  # exact copies
    ids = np.arange(len(vectors)) * 3
    labels = np.arange(len(vectors)) % 8 // 7
    rows = [(int(i), v.tolist(), int(k), "clash") for i, v, k in zip(ids, vectors, labels)]
    found = {r["vec_id"]: r for r in quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked, expected = full_comparison(ids, vectors, labels)
    assert linked.sum() > 500 and len(found) == len(ids)
    assert all(found[i]["n_links"] <= n for i, (n, _) in expected.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * linked.sum()
    assert sum(found[i]["component_id"] == c for i, (_, c) in expected.items()) >= 0.97 * len(ids)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_many_copies_of_one_vector(spark):
    vectors = clusters(42, 30, 1, 0)
    rows = [(i, vectors[0].tolist(), 1, None) for i in range(2000)] + [(5000 + i, v.tolist(), 1, None) for i, v in enumerate(vectors[1:])]
    found = quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("vec_id < 2000").collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(1999, 0)}


def test_odd_vectors_link_with_nothing(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1, None), (2, [2.0, 0.0], 1, None), (2, [2.0, 0.0], 1, None), (3, [1.0, 0.0], None, None), (4, None, 1, None),
            (5, [0.0, 0.0], 1, None), (6, [1.0, None], 1, None), (7, [nan, 1.0], 1, None), (8, [], 1, None), (9, [1.0, 0.0], 2, None)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (1, 1), 2: (1, 1), **{i: (0, i) for i in range(3, 10)}}
    assert quantised.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_are_balanced():
    sample = quantised.unit_rows(clusters(43, 400, 3, 0.5).astype(float))
    mean, projection = quantised.learn_rotation(sample)
    ones = ((sample - mean) @ projection >= 0).mean(axis=0)
    assert ones.min() > 0.3 and ones.max() < 0.7


def test_share_of_compared_pairs_falls_as_the_table_grows():
    vectors = quantised.unit_rows(clusters(44, 3000, 1, 0).astype(float))
    mean, projection = quantised.learn_rotation(vectors)
    near = quantised.unit_rows(vectors + 0.19 / 48 ** 0.5 * np.random.default_rng(45).normal(size=vectors.shape))
    assert 0.98 <= (vectors * near).sum(axis=1).mean() < 0.985
    shares = []
    for size in (10_000, 1_000_000, 100_000_000):
        tables = quantised.choose_tables(vectors, mean, projection, size)
        codes, others = (quantised.code_parts(v, mean, projection, tables) for v in (vectors, near))
        assert (codes == others).any(axis=1).mean() >= 0.97
        shares.append(sum((np.unique(column, return_counts=True)[1].astype(float) ** 2).sum() - len(column) for column in codes.T))
    assert shares[0] > 10 * shares[1] > 100 * shares[2]
