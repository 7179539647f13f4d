"""SimHash fingerprints and groups against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from reelstats.llm import simhash
from reelstats.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"
WORDS = [f"word{i}" for i in range(200)]


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    """Component labels of ``ids`` by repeated search; ``linked(a, b)`` compares positions."""
    label = {}
    for start in sorted(range(len(ids)), key=lambda i: ids[i]):
        if start in label:
            continue
        queue = [start]
        while queue:
            at = queue.pop()
            if at not in label:
                label[at] = ids[start]
                queue += [i for i in range(len(ids)) if i not in label and linked(at, i)]
    return {ids[i]: found for i, found in label.items()}


def test_fingerprint_follows_its_definition():
    draw = random.Random(1)
    texts = [None, "", " \t\n", "One", "ÀÉ One two  three\x0bfour", "a b c " * 40,
             *(" ".join(draw.choices(WORDS, k=draw.randrange(1, 300))) for _ in range(40))]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(random.Random(2).choices(WORDS, k=5000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = draw.choices(WORDS, k=draw.randrange(30, 400))
        for _ in range(draw.randrange(1, 6)):
            edited = list(words)
            for _ in range(draw.randrange(0, 3)):
                edited[draw.randrange(len(edited))] = draw.choice(WORDS)
            texts.append(" ".join(edited))
    texts += ["", None, "  "]
    ids = draw.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = smallest_reachable(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == dict(zip(ids, prints))


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)  # so that buckets are cut into blocks
    draw = random.Random(max_bits)
    prints = set()
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            for _ in range(draw.randrange(1, max_bits + 2)):
                value ^= 1 << draw.randrange(64)
    signed = sorted(int(v) for v in np.array(sorted(prints), np.uint64).view(np.int64))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    parts = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    expected = smallest_reachable(signed, lambda a, b: ((signed[a] ^ signed[b]) % 2**64).bit_count() <= max_bits)
    assert {v: parts.get(v, v) for v in signed} == expected


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, "same text here", "x"), (1, "same text here", "x"), (None, "same text here", None), (2, None, None), (3, "", "y")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 2), (3, 2)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 1, 2]
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each_group(empty).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (None, 3), (7, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {
        **{i: 1 for i in range(1, 61)}, **{i: 1000 for i in range(1000, 1400)}}
    assert len(found) == 460
