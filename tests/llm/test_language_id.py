"""Language identification: held-out accuracy, exact code lengths, and odd rows. Texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "er", "ung", "ei", "ä"], "cc": ["lo", "eau", "mi", "é", "que"]}


def made_up(lang, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 5))) for _ in range(draw.randrange(4, 60)))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(21)
    rows = [(i, made_up(lang, draw), lang if draw.random() < 0.9 else None, lang) for i in range(900) for lang in [draw.choice(list(SYLLABLES))]]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_held_out_texts_are_recognised(docs):
    found = language_id.predict_languages(docs.withColumnRenamed("score", "truth")).where(language_id.held_out())
    right, total = found.select(F.sum((F.col("lang_pred") == F.col("truth")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.97 * total


def test_labels_of_held_out_documents_change_nothing(docs):
    wrong = docs.withColumn("lang", F.when(language_id.held_out(), F.lit("zz")).otherwise(F.col("lang")))
    read = lambda df: sorted((r["doc_id"], r["lang_pred"], round(r["score"], 6)) for r in language_id.predict_languages(df).collect())
    assert read(docs) == read(wrong)


def plain_code_length(counts, text):
    """Bits of ``text`` by escaping from three bytes of context down to none; counts[context][byte]."""
    data, bits = language_id.BEFORE_TEXT + text, 0.0
    for at in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = counts.get(data[at - order:at], {})
            total, kinds = sum(seen.values()), len(seen)
            if data[at] in seen:
                bits -= np.log2(seen[data[at]] / (total + kinds))
                break
            if total:
                bits -= np.log2(kinds / (total + kinds))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    draw = random.Random(22)
    texts = {lang: [made_up(lang, draw).encode() for _ in range(20)] for lang in SYLLABLES}
    grams, plain = [], {lang: {} for lang in texts}
    for place, (lang, samples) in enumerate(texts.items()):
        for text in samples:
            data = language_id.BEFORE_TEXT + text
            for at in range(3, len(data)):
                grams.append((place, int.from_bytes(data[at - 3:at + 1], "big")))
                for order in range(4):
                    seen = plain[lang].setdefault(data[at - order:at], {})
                    seen[data[at]] = seen.get(data[at], 0) + 1
    pairs, n = np.unique(np.array(grams), axis=0, return_counts=True)
    model = language_id.build_model(list(texts), pairs[:, 0], pairs[:, 1], n)
    asked = [made_up(lang, draw).encode() for lang in SYLLABLES for _ in range(5)] + [b"", b"zz 99 unseen \xff"]
    expected = [[plain_code_length(plain[lang], text) for lang in texts] for text in asked]
    assert model.code_lengths(asked) == pytest.approx(np.array(expected), rel=1e-4, abs=1e-3)


def test_odd_rows_and_empty_tables(spark, docs):
    rows = [(1, None, "aa", "x"), (2, "", None, "x"), (3, "123 ...", "aa", None), (None, "kalomi tune kalo", None, None),
            (4, "kalomi tune " * 50_000, None, None)]
    model = language_id.learn(docs.select("doc_id", "lang", "text"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == found[4][0] == "aa" and found[4][1] == 1.0
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.predict_languages(empty).count() == 0
    unlabelled = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.predict_languages(unlabelled).collect()} == {"und"}


def test_a_language_with_few_texts_keeps_its_contexts():
    draw = random.Random(51)
    texts = {"large": "".join(draw.choices("abcdefgh", k=60_000)).encode(), "small": b"xyz" * 20}
    runs = Counter((i, int.from_bytes(text[at:at + 4], "big")) for i, text in enumerate(texts.values()) for at in range(len(text) - 3))
    lang, gram = np.array(list(runs)).T
    model = language_id.build_model(list(texts), lang, gram, np.array(list(runs.values())), max_contexts=100)
    width = model.width

    def node(context):
        a, b, c = model.symbols[np.frombuffer(context, np.uint8)].tolist()
        return model.nodes[(a * width + b) * width + c]

    assert node(b"xyz") != node(b"ayz") and node(b"yzx") != node(b"azx")
