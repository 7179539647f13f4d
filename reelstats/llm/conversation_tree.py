"""The prefix tree of a set of conversations: which openings they share, and what sharing saves.

Two conversations that begin with the same turns (role and text) share the nodes of
those turns. Training or serving each node once instead of once per conversation
saves the tokens that this module counts.

1. Every turn gets a 128-bit id from its content and position. The ids of a prefix
   combine to the id of its node.
2. Each conversation becomes rows of ``TURNS_PER_BLOCK`` turn-id columns, each row keyed
   by the node that its block continues. One ``ROLLUP`` over these columns aggregates
   all prefixes of all blocks together; ``grouping_id`` tells how long each one is.
3. A second rollup adds up values over subtrees. Every node belongs to its smallest
   member, so a subtree holds what its members own, less what the smallest of them
   owns further up.

No step needs all turns of a conversation, or all conversations of a node, in one
task: rows are sorted into slices, and running totals are carried between slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, prepare_workers

TURNS_PER_BLOCK = 8
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('a', 0L, 'b', 0L)"


def in_slices(rows: DataFrame, by: list[str], order: list[str], keep: list[str], name: str) -> DataFrame:
    """The columns ``keep`` of ``rows``, written sorted by ``order``, with ``place`` and ``slice``.

    ``place`` rises along the order. A slice is what one task sorted: a range of
    ``by``, the first columns of ``order``.
    """
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return materialize(placed.select(*keep, "place", F.shiftright("place", 33).alias("slice")), name)


def running(rows: DataFrame, key: str, columns: dict[str, str], total: Callable, add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` of :func:`in_slices` with running totals per ``key``: ``columns`` maps new names to summed columns.

    ``key`` must lead the order of the slices. Then a slice takes over the totals of
    at most one key, and the table of these is no longer than the number of slices.
    """
    here = Window.partitionBy("slice", key).orderBy("place")
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "slice").agg(*(total(c).alias(f"{new}_before") for new, c in columns.items()), F.lit(True).alias("more"))
    carried = sums.select(key, "slice", F.lag("more").over(Window.partitionBy(key).orderBy("slice")).alias("more"),
                          *(total(f"{new}_before").over(before).alias(f"{new}_before") for new in columns)).where("more")
    joined = rows.join(F.broadcast(carried.drop("more")), [key, "slice"], "left")
    for new, c in columns.items():
        joined = joined.withColumn(new, add(total(c).over(here), F.coalesce(f"{new}_before", F.lit(0))))
    return joined.drop(*(f"{new}_before" for new in columns))


def turn_rows(turns: DataFrame) -> DataFrame:
    """(conv_id, position, a, b, words, node): turns numbered from 1, with the id of each turn and of its node."""
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = filled.select("*", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
                           F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("one"))
    rows = in_slices(hashed, ["conv_id", "turn"], ["conv_id", "turn", "role", "text"], ["conv_id", "a", "b", "words", "one"], "turns")
    numbered = running(rows, "conv_id", {"position": "one"}, F.sum, lambda x, y: x + y)
    numbered = numbered.withColumns({"a": F.xxhash64("position", "a", "b"), "b": F.xxhash64("position", "b", "a")})
    numbered = materialize(numbered.drop("one"), "turns")
    paths = running(numbered, "conv_id", {"path_a": "a", "path_b": "b"}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return paths.select("conv_id", "position", "a", "b", "words", F.struct(F.col("path_a").alias("a"), F.col("path_b").alias("b")).alias("node"))


def _moved(node: Column, *turns: Column) -> Column:
    """The node that ``turns`` lead to from ``node``, or back from it; a NULL turn leads nowhere."""
    return F.struct(*(reduce(Column.bitwiseXOR, (F.coalesce(t[x], F.lit(0)) for t in turns), node[x]).alias(x) for x in "ab"))


def turn_blocks(rows: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """One row per conversation and block: the node before it and its turns ``t1``, ``t2``, … (NULL past the end)."""
    slot = F.pmod(F.col("position") - 1, F.lit(TURNS_PER_BLOCK)) + 1
    turn = F.struct("a", "b", "words")
    blocks = rows.groupBy("conv_id", F.floor((F.col("position") - 1) / TURNS_PER_BLOCK).alias("block")).agg(
        F.max(F.when(slot == 1, _moved(F.col("node"), turn))).alias("before"),
        *(F.max(F.when(slot == i, turn)).alias(f"t{i}") for i in range(1, TURNS_PER_BLOCK + 1)))
    if conv_ids is not None:
        silent = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(
            rows.select("conv_id").distinct(), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.withColumns({"block": F.lit(0).cast("long"), "before": F.expr(ROOT)}), allowMissingColumns=True)
    return blocks


def by_prefix(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` (SQL) over the members of every node, with node, parent, depth and the node's last turn."""
    names = [f"t{i}" for i in range(1, TURNS_PER_BLOCK + 1)]
    rolled = blocks.sparkSession.sql(
        f"SELECT block, before, {', '.join(names)}, {len(names)} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP ({', '.join(names)})", blocks=blocks)
    # A conversation that ends within the block also gave groups of more turns than it has;
    # and the start of a later block is the end of the block before.
    given = sum((F.col(t).isNotNull().cast("int") for t in names), F.lit(0))
    real = rolled.where((given == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    node = _moved(F.col("before"), *map(F.col, names))
    last = F.coalesce(*(F.col(t) for t in reversed(names)))
    return real.select(node.alias("node"), last.alias("last"), (F.col("block") * TURNS_PER_BLOCK + F.col("level")).cast("long").alias("depth"),
                       *rolled.columns[len(names) + 3:]).withColumn("parent", F.when(F.col("depth") > 0, _moved(F.col("node"), F.col("last"))))


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the conv_ids of each node in ``ends``, ascending and joined by commas.

    The ids of a node are joined slice by slice; one task then reads the few long
    strings of a node one after another.
    """
    prepare_workers(ends.sparkSession)
    rows = in_slices(ends, ["node", "conv_id"], ["node", "conv_id"], ["node", "conv_id"], "ends")
    texts = rows.groupBy("node", "slice").agg(F.array_sort(F.collect_list("conv_id")).alias("ids")).select(
        "node.a", "node.b", "slice", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"]):
                if (a, b) == open_node:
                    state.update(b",")
                else:
                    if state:
                        found.append((*open_node, state.hexdigest()))
                    open_node, state = (a, b), hashlib.sha256()
                state.update(ids.as_buffer())
            yield _digest_rows(found)
        if state:
            yield _digest_rows([(*open_node, state.hexdigest())])

    hashed = texts.repartition("a", "b").sortWithinPartitions("a", "b", "slice").mapInArrow(digests, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digest_rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, ties by role and text; repeated rows
    are turns of their own, and a NULL role or text counts as empty. Rows without a
    conv_id belong to no conversation. ``conv_ids`` may name further conversations,
    which have no turns and end at the root. Without any conversation there is no node.

    Columns: ``conv_id`` (the smallest member; with ``depth`` it identifies the node),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (words that the members
    of the subtree's nodes share beyond the first) and ``ends_sha256`` (digest of the
    conv_ids that end at the node).
    """
    rows = materialize(turn_rows(turns), "turn-ids")
    blocks = materialize(turn_blocks(rows, conv_ids), "turn-blocks")
    nodes = materialize(by_prefix(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce((F.col("n_convs") - 1) * F.col("last.words"), F.lit(0)).alias("saved"))
    counted = in_slices(counted, ["conv_id", "depth"], ["conv_id", "depth"], counted.columns, "counted-nodes")
    owned = counted.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    subtrees = by_prefix(blocks.join(owned, "conv_id", "left"), "coalesce(sum(saved), 0) AS below, coalesce(sum(leaves), 0) AS n_leaves")

    ends = rows.groupBy("conv_id").agg(F.struct(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).alias("node"))
    silent = blocks.where("block = 0 and t1 is null").select("conv_id", F.col("before").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        running(counted, "conv_id", {"saved_to_here": "saved"}, F.sum, lambda x, y: x + y)
        .join(subtrees.select("node", "below", "n_leaves"), "node")
        .join(member_digests(ends.unionByName(silent)), "node", "left")
        .join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("below") - F.col("saved_to_here") + F.col("saved")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
