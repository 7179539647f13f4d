"""Repeated passages planted in texts made up for the tests, and the chaining of matches."""

from __future__ import annotations

import itertools
import random

import numpy as np

from reelstats.llm import passages

SCHEMA = "doc_id long, text string, lead_doc_id string"


def words(draw, count):
    return ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(count)]


def found(df):
    return {(r["doc_id"], r["lead_doc_id"]): r for r in df.collect()}


def test_planted_passages_are_found_and_nothing_else(spark):
    draw = random.Random(31)
    texts = {i: words(draw, draw.randrange(5, 400)) for i in range(100, 180)}
    exact, edited = words(draw, 55), words(draw, 120)
    places = {}
    for doc in (103, 120, 150):
        at = draw.randrange(len(texts[doc]) + 1)
        texts[doc][at:at] = exact
        places[doc] = at
    changed = list(edited)
    for at in range(15, 120, 25):  # replaced, inserted and deleted words
        changed[at] = "other"
    changed[60:60] = ["two", "more"]
    del changed[90]
    texts[110] += edited
    texts[160] += changed
    rows = [(i, "  ".join(t).upper() if i == 150 else " ".join(t), "clash") for i, t in texts.items()]
    result = found(passages.repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7)))
    assert set(result) == {(120, 103), (150, 103), (160, 110)}
    for doc in (120, 150):
        r = result[doc, 103]
        assert (r["start_word"], r["end_word"]) == (places[doc], places[doc] + 55)
        assert (r["lead_start_word"], r["identity"]) == (places[103], 1.0)
    near = result[160, 110]
    assert near["n_words"] >= 110 and 0.9 <= near["identity"] < 1


def test_one_passage_in_very_many_documents(spark):
    draw = random.Random(32)
    common = " ".join(words(draw, 60))
    rows = [(i, f"{' '.join(words(draw, 8))} {common}", None) for i in range(1500)]
    result = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sorted(r["doc_id"] for r in result) == list(range(1, 1500))
    assert all(r["lead_doc_id"] < r["doc_id"] and r["identity"] == 1 for r in result)


def test_parts_that_stand_in_other_documents_too(spark):
    draw = random.Random(35)
    shared = words(draw, 60)
    parts = {1: shared[:30], 2: shared[30:], 5: shared, 9: shared}
    rows = [(i, " ".join(words(draw, 40) + part + words(draw, 40)), None) for i, part in parts.items()]
    for pieces in (1, 4):  # all in one batch, and one document in each
        result = found(passages.repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(pieces, "doc_id")))
        assert set(result) == {(9, 5)}
        assert (result[9, 5]["start_word"], result[9, 5]["end_word"]) == (40, 100)


def test_partitioning_does_not_change_the_result(spark):
    draw = random.Random(36)
    stock = [words(draw, 25) for _ in range(12)]
    rows = [(i, " ".join(itertools.chain(*draw.choices(stock, k=6))), None) for i in range(60)]
    results = [sorted(map(tuple, passages.repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(n)).collect()))
               for n in (1, 7)]
    assert results[0] and results[0] == results[1]


def test_passages_with_a_changed_word_every_few_words(spark):
    draw = random.Random(37)
    steps, rows = (6, 8, 10, 12, 15), []
    for i in range(100 * len(steps)):
        passage = words(draw, 100)
        changed = list(passage)
        for at in range(steps[i // 100] - 1, 100, steps[i // 100]):
            changed[at] = "changed"
        rows += [(2 * i, " ".join(words(draw, 30) + passage), None), (2 * i + 1, " ".join(changed + words(draw, 30)), None)]
    result = found(passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)))
    assert all(lead == doc - 1 for doc, lead in result)
    for k, step in enumerate(steps):
        assert sum((2 * i + 1, 2 * i) in result for i in range(100 * k, 100 * k + 100)) >= 90, step


def test_a_stray_phrase_beside_a_passage_does_not_hide_it():
    shared, phrase = [f"s{i}" for i in range(52)], [f"p{i}" for i in range(5)]
    own, lead = shared + [f"a{i}" for i in range(18)] + phrase, shared + [f"b{i}" for i in range(18)] + phrase
    assert passages.align(own, lead, np.array([(0, 0, 70)])) == (0, 52, 0, 52, 1.0)


def best_chain(runs):
    """The highest score over all ordered subsets of anchors."""
    best = 0.0
    for size in range(1, len(runs) + 1):
        for chosen in itertools.combinations(runs.tolist(), size):
            score = 0.0
            for i, (x, y, last) in enumerate(chosen):
                if i:
                    px, py, plast = chosen[i - 1]
                    ends = py + plast - px
                    if plast >= x or ends >= y:
                        break
                    score -= passages.GAP_COST * (x - plast + y - ends)
                score += last - x + passages.SEED_WORDS
            else:
                best = max(best, score)
    return best


def test_chains_score_as_the_best_subset():
    draw = random.Random(33)
    for _ in range(60):
        starts = sorted(draw.sample(range(0, 200, 4), 7))
        runs = np.array([(x, draw.randrange(150), x + draw.randrange(3)) for x in starts])
        top = passages.chains(runs)[0]
        score = sum(last - x + passages.SEED_WORDS for x, _, last in top.tolist())
        for (px, py, plast), (x, y, _) in itertools.pairwise(top.tolist()):
            assert plast < x and py + plast - px < y
            score -= passages.GAP_COST * (x - plast + y - (py + plast - px))
        assert abs(score - best_chain(runs)) < 1e-9


def test_odd_rows_and_empty_tables(spark):
    text = " ".join(words(random.Random(34), 70))
    rows = [(1, text, None), (1, text, None), (2, None, "x"), (3, "", "x"), (None, text, "x"), (4, "few words", None), (5, text, None)]
    result = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["lead_doc_id"]) for r in result} == {(5, 1)}
    assert passages.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
