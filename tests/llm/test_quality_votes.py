"""Quality by voting rules: measures against plain Python, and the verdict on texts of known quality."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelstats.llm import quality_votes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def sentences(rng, n):
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(400)]
    return " ".join(rng.choice(vocabulary) + ("." if i % 12 == 11 else "") for i in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: 120 good ones, and three kinds of bad ones of 10 each."""
    rng = random.Random(5)
    good = [sentences(rng, rng.randint(80, 400)) for _ in range(120)]
    marked = [" ".join(w + "%%%" for w in sentences(rng, 150).split()) for _ in range(10)]
    shouted = [" ".join(w.upper() + "!!" for w in sentences(rng, 150).split()) for _ in range(10)]
    repeated = ["click here now " * 60 + sentences(rng, 30) for _ in range(10)]
    return good, marked + shouted + repeated


@pytest.fixture()
def folder(spark, texts, tmp_path):
    odd = [None, "", " \n\t\n ", "one", "a b a b a b a", "same line\nsame line\n\nsame line", "x " * 30000, "\U0001f600 é|<b> #",
           "tab\tfeed\x0bform\x0creturn\rend"]
    rows = [(i, text, "clash") for i, text in enumerate(texts[0] + texts[1] + odd)] + [(None, "no id", "clash"), (3, texts[0][3], "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, votes string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), rows


def test_measures_and_verdict(spark, texts, folder):
    path, rows = folder
    found = quality_votes.document_quality(spark, path).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in found)
    assert got == sorted((str(i), *plain_measures(text)) for i, text, _ in rows)
    kept = {r["doc_id"] for r in found if r["kept"]}
    good, bad = len(texts[0]), len(texts[1])
    assert not kept & set(range(good, good + bad))
    assert len(kept & set(range(good))) >= 0.98 * good


def test_empty_table(spark):
    assert quality_votes.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trust_finds_the_reliable_rule():
    """Two rules agree with the hidden quality, one votes at random."""
    rng = random.Random(1)
    patterns = Counter()
    for _ in range(20000):
        good = rng.random() < 0.7
        right = [1 if good == (rng.random() < accuracy) else -1 for accuracy in (0.95, 0.9, 0.85)]
        patterns[(*right, rng.choice((-1, 0, 1)))] += 1
    trust = quality_votes.learn_trust(list(patterns.items()))
    assert trust.good_vote[0] > trust.good_vote[2] > 0.5 > abs(trust.good_vote[3])
    assert trust.bad_vote[0] < trust.bad_vote[2] < -0.5 < -abs(trust.bad_vote[3])
