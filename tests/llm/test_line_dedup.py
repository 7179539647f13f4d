"""Removal of repeated lines against a comparison of all lines, on texts made up for the tests."""

from __future__ import annotations

import random

from reelstats.llm import line_dedup

SCHEMA = "doc_id long, text string, n_chars int, line_no string"


def corpus():
    draw = random.Random(13)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    lines = [" ".join(draw.choices(words, k=draw.randrange(8, 30))) for _ in range(80)]
    near = []
    for line in lines[:40]:  # one word in many changed
        parts = line.split()
        parts[draw.randrange(len(parts))] = draw.choice(words)
        near.append(" ".join(parts))
    pool = lines + near + ["", "", "ok", "short"]
    return [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 7)))) for i in range(120)]


def all_pairs(rows):
    """Places of repeated lines, by comparing each line with each other."""
    lines = sorted({line for _, text in rows for line in text.split("\n") if line})
    parent = {line: line for line in lines}

    def root(line):
        while parent[line] != line:
            line = parent[line]
        return line

    for i, a in enumerate(lines):
        for b in lines[i + 1:]:
            if line_dedup.similarity(a, b) >= line_dedup.MIN_SIMILARITY:
                parent[root(a)] = root(b)
    seen, repeated = set(), set()
    for doc, text in sorted(rows):
        for at, line in enumerate(text.split("\n")):
            if line and root(line) in seen:
                repeated.add((doc, at))
            elif line:
                seen.add(root(line))
    return repeated


def test_matches_comparison_of_all_lines(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, len(t), "clash") for i, t in rows], SCHEMA).repartition(6)
    found = {(r["doc_id"], r["line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    expected = all_pairs(rows)
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)  # the bands meet 99 % of the pairs at the limit

    kept = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    for doc, text in rows:
        left = [line for at, line in enumerate(text.split("\n")) if (doc, at) not in found]
        changed = len(left) < len(text.split("\n"))
        if changed and not "".join(left).strip():
            assert doc not in kept
        else:
            assert (kept[doc]["text"], kept[doc]["n_chars"], kept[doc]["line_no"]) == ("\n".join(left), len("\n".join(left)), "clash")


def test_variants_of_one_template(spark):
    draw = random.Random(14)
    letters = lambda count: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=count))
    common, rows = letters(180), []
    for _ in range(150):  # own endings make the lines differ too much, except for one close partner each
        line = common + letters(30)
        rows += [(len(rows), line), (len(rows) + 1, line[:-6] + letters(6))]
    docs = spark.createDataFrame([(i, t, len(t), None) for i, t in rows], SCHEMA).repartition(5)
    found = {(r["doc_id"], r["line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    expected = all_pairs(rows)
    assert len(expected) == 150
    assert found <= expected and len(found) >= 0.97 * len(expected)


def test_one_line_in_most_documents(spark):
    docs = spark.createDataFrame([(i, f"the very same closing line\nown {i * 7919 % 100_003} {i}", 0, None) for i in range(2000)], SCHEMA)
    found = line_dedup.repeated_lines(docs.repartition(8)).where("line_no = 0")
    assert found.count() == 1999 and found.where("doc_id = 0").count() == 0


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, "a line that repeats", 19, None), (1, "a line that repeats", 19, None), (2, None, None, "x"), (3, "", 0, "x"),
            (None, "a line that repeats\nown line of a row without id", 9, "x"), (4, "\n\n", 2, "x"), (5, "퟿\U0001f642 é" * 4, 9, None)]
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, "own line of a row without id"), (1, "a line that repeats"), (1, "a line that repeats"), (2, ""), (3, ""), (4, "\n\n"), (5, rows[-1][1])]
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.without_repeated_lines(empty).count() == 0
