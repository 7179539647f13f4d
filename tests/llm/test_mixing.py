"""Mixing to target weights against a recursive calculation, on documents made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelstats.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, mix_epoch string"
WEIGHTS = {"domain": {"note": 2.0, "article": 1.0}, "lang": {"en": 3.0, "de": 1.0, "xx": 0.0}}


def shares(budget, capacities, weights):
    """Each sibling's part of ``budget``: shortages go to the others by weight until all are full."""
    got, open_ = dict.fromkeys(capacities, 0.0), {k for k in capacities if weights[k] > 0}
    while open_:
        left = budget - sum(got[k] for k in capacities if k not in open_)
        rate = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if capacities[k] <= rate * weights[k] * (1 + 1e-12)}
        for k in full or open_:
            got[k] = capacities[k] if k in full else rate * weights[k]
        if not full:
            break
        open_ -= full
    return got


def handed_down(leaves, budget, levels=("domain", "lang", "source"), path=()):
    depth = len(path)
    if depth == len(levels):
        return {path: budget}
    capacities = defaultdict(int)
    for leaf, capacity in leaves.items():
        if leaf[:depth] == path:
            capacities[leaf[depth]] += capacity
    given = WEIGHTS.get(levels[depth], {})
    parts = shares(budget, capacities, {k: given.get(k, 1.0) for k in capacities})
    out = {}
    for value, part in parts.items():
        out |= handed_down(leaves, part, levels, (*path, value))
    return out


@pytest.mark.parametrize("budget", [0.0, 900.0, 20_000.0, 60_000.0])
def test_budgets_follow_the_tree(spark, budget):
    draw = random.Random(11)
    leaves = {(d, l, f"s{i}"): draw.choice([0, 10, 500, 5000]) for d in ("note", "article") for l in ("en", "de", "fr", "xx")
              for i in range(draw.randrange(1, 5))}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, capacity long")
    rows = mixing.allocate(df, WEIGHTS, F.lit(budget)).collect()
    expected = handed_down(leaves, min(budget, sum(leaves.values())))
    assert {(r["domain"], r["lang"], r["source"]): r["granted"] for r in rows} == pytest.approx(expected, abs=1e-6)


def documents(spark):
    draw = random.Random(12)
    rows = [(i, " ".join(["word"] * draw.choice([3, 20, 200, 1500])), draw.choice(["en", "en", "en", "de", "fr", None]),
             draw.choice(["a", "a", "a", "b", None]), "clash") for i in range(600)]
    return spark.createDataFrame(rows + [(9000, None, "en", "a", None), (9001, "", "en", "a", None), (None, "one two", "en", "a", None)], SCHEMA)


def test_each_leaf_gets_its_budget_from_epochs(spark):
    docs = documents(spark)
    chosen = mixing.mix(docs, WEIGHTS, max_epochs=3).collect()
    sizes, leaf_of = {}, {}
    for r in docs.collect():
        text = r["text"] or ""
        domain = "note" if len(text) < 500 else "article" if len(text) < 5000 else "long_form"
        sizes[r["doc_id"]], leaf_of[r["doc_id"]] = len(text.split()), (domain, r["lang"] or "(none)", r["source"] or "(none)")
    totals, largest, got, seen = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(list)
    for doc, leaf in leaf_of.items():
        totals[leaf] += sizes[doc]
        largest[leaf] = max(largest[leaf], sizes[doc])
    for r in chosen:
        assert r["mix_tokens"] == sizes[r["doc_id"]]
        got[leaf_of[r["doc_id"]]] += r["mix_tokens"]
        seen[r["doc_id"]].append(r["mix_epoch"])
    budgets = handed_down({leaf: 3 * n for leaf, n in totals.items()}, sum(totals.values()))
    for leaf, budget in budgets.items():
        assert budget - 1 <= got[leaf] < budget + largest[leaf] + 1, leaf
    for doc, epochs in seen.items():  # whole passes before a partial one
        assert sorted(epochs) == list(range(1, len(epochs) + 1)) and len(epochs) <= 3
    copies = defaultdict(set)
    for doc, leaf in leaf_of.items():
        copies[leaf].add(len(seen[doc]))
    assert all(max(n) - min(n) <= 1 for n in copies.values())


def test_the_seed_decides(spark):
    docs = documents(spark)
    draw = lambda seed: sorted((r["doc_id"] or 0, r["mix_epoch"]) for r in mixing.mix(docs.repartition(5), budget_share=0.4, seed=seed).collect())
    assert draw(1) == draw(1) != draw(2)


def test_columns_and_empty_tables(spark):
    docs = documents(spark)
    assert mixing.mix(docs).columns == ["doc_id", "text", "lang", "source", "mix_domain", "mix_tokens", "mix_epoch"]
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.where("text is null")).count() == 0
