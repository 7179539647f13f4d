"""Removing repeated and nearly repeated lines across a corpus, keeping one of each kind.

1. Every line gets a MinHash signature over its character shingles. Seven bands of
   three values make lines with a Jaccard similarity of 0.8 meet in a bucket with a
   probability of 99 %.
2. The lines of a bucket are all compared with each other, large buckets in pairs of
   blocks. Bit sketches of the shingle sets rule out most pairs without error; for
   the others the exact Jaccard similarity is computed from the texts. Lines that
   links join already are not compared again, so many copies give few links.
3. Distributed union-find joins the links to components. Of all occurrences of the
   lines of a component, equal copies included, the first by doc_id and line number
   stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import in_bounded_groups, materialize, prepare_workers, read_table, small_side, sorted_groups
from reelstats.llm.components import connected_components

SHINGLE_CHARS = 7
BANDS = 7
ROWS_PER_BAND = 3
MIN_SIMILARITY = 0.8
CHARS_AT_ONCE = 1 << 17
BLOCK_ROWS = 1024
SKETCH_BITS = 2048
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 32, 2 * BANDS * ROWS_PER_BAND, dtype=np.uint32) | np.uint32(1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all character shingles of ``lines``, and where each line's begin.

    A line shorter than a shingle is one shingle, filled up with zeros.
    """
    padded = [line if len(line) >= SHINGLE_CHARS else line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    hashes = np.zeros(len(chars) - SHINGLE_CHARS + 1, np.uint32)
    for i in range(SHINGLE_CHARS):
        hashes = hashes * np.uint32(0x01000193) + chars[i:i + len(hashes)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    hashes ^= hashes >> np.uint32(12)
    ends = np.cumsum(sizes)
    inside = np.ones(len(hashes), bool)
    for i in range(1, SHINGLE_CHARS):  # shingles that would run into the next line
        inside[ends[:-1] - i] = False
    counts = sizes - SHINGLE_CHARS + 1
    return hashes[inside], np.cumsum(counts) - counts


def _parts(lines: list[str]) -> Iterator[tuple[int, int]]:
    """(start, end) of consecutive parts of ``lines`` with about ``CHARS_AT_ONCE`` characters at most."""
    at = 0
    while at < len(lines):
        end, chars = at, 0
        while end < len(lines) and (end == at or chars + len(lines[end]) <= CHARS_AT_ONCE):
            chars += len(lines[end])
            end += 1
        yield at, end
        at = end


def band_keys(lines: list[str]) -> np.ndarray:
    """One 64-bit bucket key per line and band, equal where the band's MinHash values are equal."""
    keys = np.empty((len(lines), BANDS), np.uint64)
    for at, end in _parts(lines):
        hashes, starts = shingle_hashes(lines[at:end])
        for band in range(BANDS):
            key = np.full(end - at, band + 1, np.uint64)
            for row in range(ROWS_PER_BAND):
                i = 2 * (band * ROWS_PER_BAND + row)
                smallest = np.minimum.reduceat(hashes * _MULTIPLIERS[i] + _MULTIPLIERS[i + 1], starts)
                key = (key ^ smallest) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys[at:end, band] = key
    return keys


def sketches(lines: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per line the bits that its shingles' hashes set, as 64-bit words, and these hashes.

    Each bit in which two lines differ stands for at least one shingle that only one of them has.
    """
    words, shingles = np.empty((len(lines), SKETCH_BITS // 64), np.uint64), []
    for at, end in _parts(lines):
        hashes, starts = shingle_hashes(lines[at:end])
        shingles += np.split(hashes, starts[1:])
        bits = np.zeros((end - at) * SKETCH_BITS, bool)
        bits[np.repeat(np.arange(end - at) * SKETCH_BITS, np.diff(starts, append=len(hashes))) + hashes % np.uint32(SKETCH_BITS)] = True
        words[at:end] = np.packbits(bits.reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)
    return words, shingles


def shared_buckets(docs: DataFrame) -> DataFrame:
    """(bucket, line): the hashes of the lines in every bucket that holds different lines.

    Very similar lines meet in most bands. Of buckets that hold the same lines one is
    enough, so the others are left out.
    """
    prepare_workers(docs.sparkSession)

    def hashed(batches):
        for batch in batches:
            lines = {xxhash.xxh64_intdigest(line.encode("utf-8"), 42): line
                     for text in batch.column(0) if text.is_valid for line in text.as_py().split("\n") if line}
            if lines:
                ids = np.repeat(np.fromiter(lines, np.uint64, len(lines)), BANDS)
                columns = {"bucket": band_keys(list(lines.values())).ravel(), "line": ids}
                yield pa.RecordBatch.from_pydict({name: pa.array(values.view(np.int64)) for name, values in columns.items()})

    members = materialize(docs.select("text").mapInArrow(hashed, "bucket long, line long"), "line-buckets")
    shared = materialize(
        members.groupBy("bucket").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("bucket"),
        "shared-buckets")
    members = materialize(members.join(small_side(shared), "bucket", "left_semi").distinct(), "bucket-lines")
    halves = F.sum(F.col("line").bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned("line", 32)).alias("high")
    same = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"), F.max("line").alias("last"), *halves)
    chosen = materialize(same.groupBy("n", "first", "last", "low", "high").agg(F.min("bucket").alias("bucket")).select("bucket"), "chosen-buckets")
    return members.join(small_side(chosen), "bucket", "left_semi")


def similarity(left: str, right: str) -> float:
    """Jaccard similarity of the character shingles of two lines."""
    a, b = ({s[i:i + SHINGLE_CHARS] for i in range(max(1, len(s) - SHINGLE_CHARS + 1))} for s in (left, right))
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)


def _distinct(hashes: np.ndarray) -> int:
    """The number of different hashes."""
    ordered = np.sort(hashes)
    return 1 + np.count_nonzero(ordered[1:] != ordered[:-1])


def surely_similar(left: np.ndarray, right: np.ndarray, least: float) -> bool | None:
    """Whether lines with these shingle hashes have a :func:`similarity` of ``least``, or None where the texts must decide."""
    union = _distinct(np.concatenate([left, right]))
    excess = _distinct(left) + _distinct(right) - union - least * union
    # Two different shingles with one hash change the excess by two at most, and few have one by chance.
    return None if abs(excess) <= 4 + union * union / 2**29 else excess > 0


def links_within(lines: list[str], offsets: np.ndarray, min_similarity: float) -> list[tuple[int, int]]:
    """Positions of similar lines that connect all similar lines of each group; groups begin at ``offsets``."""
    words, shingles = sketches(lines)
    counts = np.fromiter(map(len, shingles), np.int64, len(lines))
    sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], sizes)
    part, links = np.arange(len(lines)), []
    # Of n shingles in two sets, at most this share can stand in one set only.
    apart = (1 - min_similarity) / (1 + min_similarity)
    for step in range(1, int(sizes.max(initial=0))):
        left = np.flatnonzero(np.arange(step, len(lines) + step) < ends)
        left = left[part[left] != part[left + step]]
        differing = np.bitwise_count(words[left] ^ words[left + step]).sum(axis=1, dtype=np.int64)
        for a in left[differing <= apart * (counts[left] + counts[left + step]) + 1e-6].tolist():
            b = a + step
            if part[a] == part[b]:
                continue
            linked = surely_similar(shingles[a], shingles[b], min_similarity)
            if linked or linked is None and similarity(lines[a], lines[b]) >= min_similarity:
                part[part == part[b]] = part[a]
                links.append((a, b))
    return links


def similar_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(a, b): hashes of lines whose exact similarity is at least ``min_similarity``, enough to connect all such lines."""
    members = materialize(shared_buckets(docs), "bucket-lines")
    wanted = materialize(members.select("line").distinct(), "wanted-lines")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("content")).where("content <> ''").select(
        F.xxhash64("content").alias("line"), "content")
    contents = lines.join(small_side(wanted), "line", "left_semi").groupBy("line").agg(F.min("content").alias("content"))

    def link(batches):
        for table, offsets in sorted_groups(batches, "group_key"):
            links = links_within(table.column("content").to_pylist(), offsets, min_similarity)
            if links:
                ids = table.column("line").to_numpy()[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], names=["a", "b"])

    grouped = in_bounded_groups(members, "bucket", "line", BLOCK_ROWS).select("group_key", "line").join(contents, "line")
    return grouped.repartition("group_key").sortWithinPartitions("group_key").mapInArrow(link, "a long, b long").distinct()


def repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, line_no): every line of ``docs`` that repeats an earlier one, exactly or nearly.

    Lines are what stands between line feeds, numbered from 0. Empty lines are
    never reported. A NULL text has no lines. Rows with a NULL doc_id count as one
    document after all others; rows that repeat a doc_id are read as one document.
    """
    parts = materialize(connected_components(materialize(similar_lines(docs, min_similarity), "similar-lines"), "a", "b"), "line-parts")
    places = materialize(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "content")).where("content <> ''")
        .select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "line_no", F.xxhash64("content").alias("node")),
        "line-places")
    placed = places.join(small_side(parts), "node", "left").select(
        "doc_id", "line_no", F.coalesce("component", "node").alias("component"))
    firsts = materialize(
        placed.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line_no")).alias("first"))
        .where("n > 1").select("component", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line")),
        "first-lines")
    later = placed.join(small_side(firsts), "component").where("doc_id <> first_doc or line_no <> first_line")
    return later.select("doc_id", "line_no")


def _without(text: str | None, removed_lines: list[int] | None) -> str | None:
    if text is None:
        return None
    removed = set(removed_lines)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in removed)


def without_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without its repeated lines; n_chars, where present, is the length of what is left.

    A document that loses all of its lines is left out, since every line of it stands
    elsewhere. Documents that never had a line (NULL or empty texts) stay as they are.
    """
    removed = repeated_lines(docs, min_similarity).groupBy("doc_id").agg(F.collect_set("line_no").alias("removed_lines"))
    removed = materialize(removed.withColumnRenamed("doc_id", "removed_from"), "removed-lines")
    rows = docs.select(F.struct("*").alias("row")).join(
        small_side(removed, lists="removed_lines"), F.coalesce("row.doc_id", F.lit(2**63 - 1)) == F.col("removed_from"), "left")

    @F.arrow_udf("string")
    def rest(texts: pa.Array, removed_lines: pa.Array) -> pa.Array:
        return pa.array((_without(text.as_py(), gone.as_py()) for text, gone in zip(texts, removed_lines)), pa.string())

    changed_text = F.when(F.col("removed_lines").isNotNull(), F.col("row.text"))
    # Marked as not deterministic so that the filter below does not compute it once more.
    rows = rows.withColumn("new_text", rest.asNondeterministic()(changed_text, "removed_lines")).where(
        "removed_lines is null or trim(new_text) <> ''")
    changed = {"text": F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(F.col("new_text"))}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("removed_lines").isNull(), F.col("row.n_chars")).otherwise(F.length("new_text").cast(kind))
    return rows.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with one line kept of each kind."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
