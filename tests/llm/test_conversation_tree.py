"""The prefix tree against one built from nested Python tuples; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from reelstats.llm.conversation_tree import conversation_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plain_tree(rows, silent=()):
    grouped = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            grouped[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in grouped.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(set), Counter(), Counter()
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    for node, convs_here in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children.get(node)
            saved[node[:depth]] += (len(convs_here) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, ())), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_random_conversations(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        turns = rng.choice((0, 1, 3, 8, 9, 16, 17, 30))
        rows += [(conv, t, "user" if t % 2 else "assistant", rng.choice(("yes", "no way")) if t % 7 == 2 else f"fixed turn {t}", "clash") for t in range(turns)]
    rows += [(200, None, None, None, "x"), (200, None, "user", "late id", "x"), (200, 5, None, "words " * 5000, "x"), (200, 5, None, "words " * 5000, "x"),
             (None, 1, "user", "of no conversation", "x"), (-4, 0, "assistant", "fixed turn 0", "x")]
    silent = [(i,) for i in range(150)] + [(-9,), (None,), (-9,)]
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(silent, "conv_id long"))
    assert found(got) == plain_tree(rows, [i for i, in silent if i is not None])


def test_many_copies_and_one_long_conversation(spark):
    rows = [(conv, turn, "user", f"copied {turn}", "") for conv in range(700) for turn in range(3)]
    rows += [(1000, turn, "user", f"copied {turn}", "") for turn in range(900)]
    assert found(conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(6))) == plain_tree(rows)


def test_empty_table(spark):
    assert found(conversation_tree(spark.createDataFrame([], SCHEMA))) == []
