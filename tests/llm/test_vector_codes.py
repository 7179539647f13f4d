"""Vector codes against plain nested loops, and the search tree against trying every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import vector_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(256 * x) for x in e], label) for i, e, label in rows if e and all(x is not None and math.isfinite(x) for x in e)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    if not kept:
        return []
    vectors = np.array([r[1] for r in kept]).reshape(len(kept), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squared = ((vectors[:, :, None, :] - books[None]) ** 2).sum(-1)
        codes, errors = squared.argmin(2), squared.min(2).sum(1)
        for part in range(parts if turn < rounds else 0):
            for entry in range(books.shape[1]):
                mine = codes[:, part] == entry
                if mine.any():
                    books[part, entry] = vectors[mine, part].sum(0) // mine.sum()
    per_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        per_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], bytes(c.astype(np.uint8)).hex(), int(e), per_label[r[2]], digest) for r, c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("count", [0, 5, 400])
def test_codes_match_plain_loops(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    rows = [(i * 3, rng.normal(0, 0.2, 32).tolist(), [None, 1, 2][i % 3]) for i in range(count)]
    if count > 5:
        rows += [(9001, None, 1), (9002, [], 1), (9003, [None] * 32, 1), (9004, [math.nan] * 32, 2), (9005, [math.inf] * 32, 2)]
        rows += [(3, [0.5] * 32, 1), (None, [-0.5] * 32, None), (9006, [0.0] * 32, 2), (9007, [0.0] * 32, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in vector_codes.compressed_vectors(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(plain_codes(rows), key=str)


@pytest.mark.parametrize("spread", [2, 40, 1 << 26])
def test_tree_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, points = rng.integers(-spread, spread, (200, 3)), rng.integers(-spread, spread, (3000, 3))
    squared = ((points[:, None] - entries[None]) ** 2).sum(-1)
    number, best = vector_codes.nearest_entries(vector_codes.build_tree(entries), entries, points)
    assert (number == squared.argmin(1)).all() and (best == squared.min(1)).all()


def test_tree_leaves_subtrees_out(monkeypatch):
    rng = np.random.default_rng(0)
    entries = np.concatenate([rng.integers(0, 50, (50, 4)) + 1000 * i for i in range(8)])
    seen = []
    measure = vector_codes.squared_distances
    tree = vector_codes.build_tree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda points, to: seen.append(len(points)) or measure(points, to))
    vector_codes.nearest_entries(tree, entries, entries)
    assert sum(seen) < 0.3 * len(entries) ** 2
