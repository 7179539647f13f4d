"""The stages from documents to token ids, over texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string"
LETTERS = {"aa": "abcdefgh", "bb": "mnopqrst"}


def sentence(draw, lang, count):
    return " ".join("".join(draw.choices(LETTERS[lang], k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(41)
    rows = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        text = "\n".join(sentence(draw, lang, 12) for _ in range(4))
        rows.append((i, text, lang if i % 10 else None, f"s{i % 3}", len(text), f"own-{i}", "mine"))
    rows += [(200, None, "aa", "s0", None, "own-200", None), (201, "123 456", "aa", "s0", 7, "own-201", None),
             (202, "", None, None, 0, "own-202", None)]
    # A copy with one line more, and a text that only repeats a line.
    rows += [(203, rows[3][1] + "\n" + sentence(draw, "bb", 12), "bb", "s1", None, "own-203", None),
             (204, rows[5][1].split("\n")[0], "bb", "s1", None, "own-204", None)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_language_stage_drops_texts_without_letters_and_keeps_clashing_columns(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    rows, before = by_id(kept), by_id(docs)
    assert set(before) - set(rows) == {200, 201, 202}
    assert all(r["score"] == f"own-{i}" and r["lang_pred"] == before[i]["lang_pred"] for i, r in rows.items())
    assert all(rows[i]["lang"] == ("aa", "bb")[i % 2] for i in range(120))


def test_line_stage_keeps_each_line_once(spark, docs):
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    rows, before = by_id(kept), by_id(docs)
    lines = [line for r in rows.values() for line in (r["text"] or "").split("\n") if line]
    assert len(lines) == len(set(lines)) == 120 * 4 + 2
    assert 204 not in rows and rows[203]["text"].strip() == before[203]["text"].split("\n")[-1]


def test_near_copy_stage_keeps_one_of_each_group(spark, docs):
    copies = docs.where("doc_id < 20").selectExpr("doc_id + 1000 as doc_id", *docs.columns[1:])
    kept = corpus_pipeline.drop_near_copies(spark, docs.where("doc_id < 120").union(copies), "")
    assert kept.columns == docs.columns and set(by_id(kept)) == set(range(120))


def test_mixing_stage_returns_given_documents(spark, docs):
    given = by_id(docs)
    mixed = corpus_pipeline.mix_to_weights(spark, docs.where("doc_id < 120"), "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and rows
    assert all(r["source"] == given[r["doc_id"]]["source"] and r["score"] == given[r["doc_id"]]["score"] for r in rows)


def test_token_stage_codes_every_document(spark, docs):
    some = docs.where("doc_id < 120")
    rows = by_id(corpus_pipeline.to_token_ids(spark, some, ""))
    assert set(rows) == set(range(120))
    assert all(r["n_tokens"] * 4 == len(r["ids"]) > 0 for r in rows.values())


def test_all_stages_over_a_table_and_an_empty_one(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/pipeline/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/pipeline-empty/documents.parquet")
    result = corpus_pipeline.run(spark, f"{scratch}/pipeline")
    assert {r["doc_id"] for r in result.collect()} <= set(range(120)) | {203}
    assert result.count() > 0
    empty = corpus_pipeline.run(spark, f"{scratch}/pipeline-empty")
    assert empty.columns == result.columns and empty.count() == 0
