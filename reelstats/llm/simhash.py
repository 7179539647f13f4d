"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has one bit per majority vote of the hashes of a text's word
shingles, so small edits flip few bits. To find all pairs within ``max_bits``
bits without comparing everything with everything, the 64 bits are cut into
``max_bits + 3`` blocks. Two fingerprints within the limit agree on at least three
whole blocks, so joining on every choice of three blocks (about 32 bits) meets
each such pair; the bit distance is then checked exactly.

Equal fingerprints are merged first, and links are only emitted as a spanning
star of each connected part of a bucket, so large groups of copies stay linear in
what they write.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import in_bounded_groups, materialize, prepare_workers, read_table, sorted_groups
from reelstats.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SPARE_BLOCKS = 3
BLOCK_ROWS = 1024
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``, unsigned; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    size = min(shingle_words, len(words))
    starts = [0, *(end + 1 for end in ends[: len(words) - size])]
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, HASHES_AT_ONCE):
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in
             zip(starts[at:at + HASHES_AT_ONCE], ends[at + size - 1:at + size - 1 + HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) per row of ``docs``."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of blocks that two fingerprints within ``max_bits`` can agree on."""
    count = max_bits + SPARE_BLOCKS
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]


def near_stars(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (member, centre) that connect all ``prints`` linked within ``max_bits`` bits."""
    members, centres = [], []
    todo = np.arange(len(prints))
    while len(todo) > 1:
        centre, frontier, todo = todo[0], todo[:1], todo[1:]
        while len(frontier) and len(todo):
            near = np.zeros(len(todo), bool)
            for at in range(0, len(frontier), 256):
                apart = np.bitwise_count(prints[todo][None, :] ^ prints[frontier[at:at + 256]][:, None])
                near |= (apart <= max_bits).any(axis=0)
            frontier, todo = todo[near], todo[~near]
            members.append(frontier)
            centres.append(np.full(len(frontier), centre))
    if not members:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(members), np.concatenate(centres)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct longs in ``fingerprint`` that connect all pairs within ``max_bits`` bits."""
    prepare_workers(prints.sparkSession)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))
                     for i, mask in enumerate(block_masks(max_bits))))
    rows = prints.select("fingerprint", F.explode(keys).alias("bucket"))

    def link(batches):
        for table, offsets in sorted_groups(batches, "group_key"):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            found = []
            for at in np.flatnonzero(np.diff(offsets) > 1):
                group = np.unique(values[offsets[at]:offsets[at + 1]])
                member, centre = near_stars(group, max_bits)
                if len(member):
                    found.append((group[member], group[centre]))
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    grouped = in_bounded_groups(rows, "bucket", "fingerprint", BLOCK_ROWS).select("group_key", "fingerprint")
    return grouped.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``, which needs doc_id and text.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links reach, the own one included.
    A NULL text counts as empty, and texts without words share the fingerprint
    zero. Repeated rows are kept. A NULL doc_id never becomes a component_id
    unless its component has no other.
    """
    prints = materialize(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-prints")
    parts = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    placed = materialize(
        distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")), "placed-prints")
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = materialize(placed.join(smallest, "component").select("fingerprint", "component_id"), "print-labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints in hex."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group.

    Rows that repeat one doc_id stand or fall together, and rows without a doc_id stay.
    """
    found = near_duplicates(docs)
    copies = materialize(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti")
