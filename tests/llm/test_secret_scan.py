"""Secret spans against Python's own regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from reelstats.llm import secret_scan

SCHEMA = "doc_id long, text string, base string"
PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def made_up_texts():
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    pieces = [
        lambda: draw.choice(["password", "PassWd", "SECRET", "token", "api_key", "ApiKey"]) + draw.choice(["=", ": ", "' : '", '":"', " "])
        + "".join(draw.choices(letters, k=draw.randrange(1, 12))),
        lambda: "AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOP0123456789", k=draw.randrange(10, 22))),
        lambda: "".join(draw.choices("0123456789abcdef", k=draw.randrange(15, 45))),
        lambda: " ".join(draw.choices(["plain", "words", "été", "🙂", "\n", "AKIA", "token"], k=9)),
    ]
    return ["".join(draw.choice(pieces)() + draw.choice([" ", "", "\n", "é"]) for _ in range(draw.randrange(1, 12))) for _ in range(250)]


def listed(spans):
    return [(secret_scan.PATTERNS[s["kind"]][0], s["start"], s["end"]) for s in spans]


def test_base_spans_match_plain_expressions(spark):
    texts = [*made_up_texts(), "", None, "password=token=secret=abcdefg", "x" * 200_000 + " token=abcdef"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = secret_scan.find_secrets(docs).collect()
    assert {r["doc_id"]: listed(r["base"]) for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_models_add_random_strings_and_leave_words(spark):
    draw = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    make = lambda: "".join(draw.choices(letters, k=32))
    names = ["configuration", "transformation", "connection", "repository", "application", "identifier", "request", "HttpServer",
             "JsonParser", "Keyword", "MAX_VALUE", "BUFFER_SIZE", "valid", "Example", "quick", "world", "Zone", "Group"]
    texts = [f"token = {make()} and {'_'.join(draw.choices(names, k=4))}" for _ in range(400)]
    hidden = [make() for _ in range(40)]
    texts += [f"see {h} here" for h in hidden]
    rows = secret_scan.find_secrets(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    added = {r["doc_id"]: [s["value"] for s in r["added"]] for r in rows}
    assert sum(added[400 + i] == [h] for i, h in enumerate(hidden)) >= 36
    assert sum(bool(added[i]) for i in range(400)) == 0


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_and_digest_of_the_whole_table(spark, tmp_path):
    texts = [*made_up_texts(), "", None, "token=abcdefgh secret: 12345678 AKIA" + "X" * 20]
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_scan.scan_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        plain = plain_spans(texts[row["doc_id"]])
        text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(p[0] == kind for p in plain) for kind in PLAIN]
        assert row["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(row["spans"].split(","))


def test_added_spans_stay_outside_base_spans(spark):
    """Offsets drawn at random, compared with a test of every pair."""
    draw = random.Random(4)
    cases = []
    for i in range(200):
        base = sorted((start, draw.randrange(3), start + draw.randrange(1, 30), "b") for start in draw.sample(range(300), draw.randrange(6)))
        edges = sorted(draw.sample(range(300), 2 * draw.randrange(6)))
        cases.append((i, base, [(a, 3, b, "w") for a, b in zip(edges[::2], edges[1::2])]))
    kind = "array<struct<start:int,kind:int,end:int,value:string>>"
    rows = spark.createDataFrame(cases, f"i int, base {kind}, words {kind}").select("i", secret_scan.outside("base", F.col("words")).alias("left")).collect()
    want = {i: [w for w in words if not any(b[0] < w[2] and w[0] < b[2] for b in base)] for i, base, words in cases}
    assert {r["i"]: [tuple(w) for w in r["left"]] for r in rows} == want


def test_a_text_full_of_secrets_takes_seconds(spark):
    draw = random.Random(2)
    text = " ".join(f"token = {draw.getrandbits(96):x} {draw.getrandbits(80):X}Zq" for _ in range(10_000))
    docs = spark.createDataFrame([(1, "a plain text", None), (2, text, None)], SCHEMA)
    secret_scan.find_secrets(docs.limit(1)).collect()
    began = time.perf_counter()
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    assert len([s for s in found[2]["base"] if s["kind"] == 0]) == 10_000
    assert time.perf_counter() - began < 30
