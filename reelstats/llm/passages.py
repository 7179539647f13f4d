"""Passages that repeat across documents, exactly or with edits.

1. Seeds: hashes of ``SEED_WORDS`` words in a row. One in ``SAMPLING`` is kept, by its
   own value, so that a run of words is a seed wherever it stands.
2. Seeds join documents: each occurrence is matched with the one in the smallest
   doc_id that has the seed, so a passage in a thousand documents gives a thousand
   matches and not a million. Where a stretch of text is made up of seeds that lead
   to different documents, pairs of seeds join documents in the same way: a passage
   shared by two documents is found though its parts stand in others as well.
3. The matches of two documents are chained: a chain goes forward in both texts,
   its score is the words covered less a cost for gaps, and the best predecessor is
   looked up in a Fenwick tree over the positions in the other text.
4. The words along each chain and beside it are aligned, and the stretch where they
   agree best is kept. Passages with enough words and enough agreement are reported.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, prepare_workers, read_table, small_side, sorted_groups
from reelstats.llm.leaders import leader_rows, link_to_leaders, member_schema

SEED_WORDS = 5
SAMPLING = 3
#: Words between the two seeds of a pair.
REACH = 25
MIN_WORDS = 50
MIN_IDENTITY = 0.8
GAP_COST = 0.25
#: Matches on one diagonal up to this many words apart are one anchor.
MERGE_WORDS = 24
#: Words beside a chain that the alignment may add to it.
FLANK = 50
MIN_CHAIN_WORDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def seeds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) of the seeds of a text; words are cut at ASCII blanks, ASCII letters lower-cased."""
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) < SEED_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    digest = xxhash.xxh64_intdigest
    single = np.array([digest(word) for word in words], np.uint64)
    count = len(words) - SEED_WORDS + 1
    runs = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + single[i:i + count]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    chosen = np.flatnonzero(runs % np.uint64(SAMPLING) == 0)
    return runs[chosen], chosen


def first_occurrences(members: DataFrame, payload: list[str], name: str) -> DataFrame:
    """``payload`` and ``lead_<column>``: each member with the member of the smallest doc that shares its bucket.

    ``members`` holds rows of :func:`leader_rows`. A member linked within its batch takes
    over the link of the member that it was linked to, so batches leave no trace. That
    join goes by place and not by bucket, hence no bucket is gathered. ``doc`` and ``at``
    must tell members apart.
    """
    links = materialize(link_to_leaders(members, payload, F.col("doc")), name)
    leads = [f"lead_{c}" for c in payload]
    onward = links.groupBy(F.col("doc").alias("lead_doc"), F.col("at").alias("lead_at")).agg(F.min(F.struct(*leads)).alias("onward"))
    return links.join(onward, ["lead_doc", "lead_at"], "left").select(
        *payload, *(F.coalesce(F.col(f"onward.{c}"), F.col(c)).alias(c) for c in leads))


def seed_links(docs: DataFrame) -> DataFrame:
    """(doc, at, lead_doc, lead_at): where a seed repeats, and its first place in the smallest doc_id that has it."""
    prepare_workers(docs.sparkSession)

    def found(batches):
        for batch in batches:
            hashes, places, owners = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values, at = seeds(text.as_py())
                hashes.append(values), places.append(at), owners.append(np.full(len(at), doc, np.int64))
            owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
            if len(owner):
                yield leader_rows(np.concatenate(hashes), owner, {"doc": owner, "at": np.concatenate(places)})

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return first_occurrences(rows.mapInArrow(found, member_schema(["doc", "at"])), ["doc", "at"], "seed-links")


def pair_links(links: DataFrame) -> DataFrame:
    """(doc, at, lead_doc, lead_at): matches through pairs of seeds that lead to different documents or places.

    A seed's first place names it, so a pair is named by two places, and whether its
    seeds stand together in one leading document is the same for all who have the pair.
    """

    def paired(batches):
        for table, offsets in sorted_groups(batches, "doc"):
            doc, at, lead_doc, lead_at = (table.column(c).to_numpy() for c in ("doc", "at", "lead_doc", "lead_at"))
            group = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            place = (group << 32) + at
            far = np.searchsorted(place, place + REACH)
            near = np.flatnonzero(far < len(place))
            near = near[group[far[near]] == group[near]]
            far = far[near]
            apart = lead_at[far] - lead_at[near]
            near, far = (x[(lead_doc[near] != lead_doc[far]) | (apart <= 0) | (apart > 4 * REACH)] for x in (near, far))
            if len(near):
                name = np.zeros(len(near), np.uint64)
                for part in (lead_doc[near], lead_at[near], lead_doc[far], lead_at[far]):
                    name = (name ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    name ^= name >> np.uint64(29)
                yield leader_rows(name, doc[near], {"doc": doc[near], "at": at[near], "far": at[far]})

    first_places = links.select(F.col("lead_doc").alias("doc"), F.col("lead_at").alias("at"), "lead_doc", "lead_at").distinct()
    by_doc = links.union(first_places).repartition("doc").sortWithinPartitions("doc", "at")
    payload = ["doc", "at", "far"]
    found = first_occurrences(by_doc.mapInArrow(paired, member_schema(payload)), payload, "pair-links")
    both = F.explode(F.array(F.struct("at", "lead_at"), F.struct(F.col("far").alias("at"), F.col("lead_far").alias("lead_at"))))
    return found.select("doc", "lead_doc", both.alias("match")).select("doc", "match.at", "lead_doc", "match.lead_at")


def seed_matches(docs: DataFrame) -> DataFrame:
    """(doc, at, lead_doc, lead_at): word positions at which a document repeats a seed of a smaller doc_id."""
    links = materialize(seed_links(docs), "seed-places")
    return links.union(pair_links(links)).where("doc <> lead_doc")


class HighestBefore:
    """A Fenwick tree that answers the highest (value, item) among the first positions."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def add(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self.best):
            if entry > self.best[position]:
                self.best[position] = entry
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while position > 0:
            best = max(best, self.best[position])
            position -= position & -position
        return best


def anchors(at: np.ndarray, lead_at: np.ndarray) -> np.ndarray:
    """Matches merged where they continue each other: rows (start, lead_start, last), by start."""
    order = np.lexsort((at, at - lead_at))
    x, y = at[order], lead_at[order]
    diagonal = x - y
    new = np.r_[True, (diagonal[1:] != diagonal[:-1]) | (x[1:] - x[:-1] > MERGE_WORDS)]
    starts = np.flatnonzero(new)
    merged = np.stack([x[starts], y[starts], x[np.r_[starts[1:], len(x)] - 1]], axis=1)
    return merged[np.lexsort((merged[:, 1], merged[:, 0]))]


def chains(runs: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of anchors, best first; each anchor belongs to one chain at most."""
    if len(runs) == 1:
        return [runs]
    lengths = runs[:, 2] - runs[:, 0]
    lead_last = runs[:, 1] + lengths
    ranks = np.unique(lead_last)
    tree, waiting = HighestBefore(len(ranks)), np.argsort(runs[:, 2], kind="stable")
    score, previous, ready = [0.0] * len(runs), [-1] * len(runs), 0
    for i, (start, lead_start, last) in enumerate(runs.tolist()):
        while ready < len(waiting) and runs[waiting[ready], 2] < start:
            j = int(waiting[ready])
            tree.add(int(np.searchsorted(ranks, lead_last[j])),
                     (score[j] + GAP_COST * float(runs[j, 2] + lead_last[j]), j))
            ready += 1
        own = float(last - start + SEED_WORDS)
        value, j = tree.before(int(np.searchsorted(ranks, lead_start)))
        gained = value - GAP_COST * (start + lead_start)
        score[i] = own + max(0.0, gained)
        previous[i] = j if gained > 0 else -1
    used, out = [False] * len(runs), []
    for end in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = previous[end]
        if chain:
            out.append(runs[chain[::-1]])
    return out


def chained_matches(matches: DataFrame) -> DataFrame:
    """One row per chain: doc, lead_doc and its anchors, as three arrays of word positions."""

    def chain(batches):
        for table, offsets in sorted_groups(batches, "pair"):
            doc, at, lead_doc, lead_at = (table.column(c).to_numpy() for c in ("doc", "at", "lead_doc", "lead_at"))
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                for runs in chains(anchors(at[a:b], lead_at[a:b])):
                    if runs[-1, 2] - runs[0, 0] + SEED_WORDS >= MIN_CHAIN_WORDS:
                        rows.append((doc[a], lead_doc[a], *(column.tolist() for column in runs.T)))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("doc", "lead_doc", "start", "lead_start", "last"), map(list, zip(*rows)))))

    paired = matches.withColumn("pair", F.xxhash64("doc", "lead_doc")).repartition("pair").sortWithinPartitions("pair")
    return paired.mapInArrow(
        chain, "doc long, lead_doc long, start array<long>, lead_start array<long>, last array<long>")


def agreeing_words(words: list[str], lead: list[str], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that agree along a chain of anchors and on the diagonals beyond its ends."""
    a, b = np.array(words, object), np.array(lead, object)
    own, other = [], []

    def diagonal(x: int, y: int, count: int) -> None:
        same = np.flatnonzero(a[x:x + count] == b[y:y + count])
        own.append(same + x), other.append(same + y)

    x, y = int(runs[0, 0]), int(runs[0, 1])
    diagonal(x - min(x, y), y - min(x, y), min(x, y))
    for first, lead_first, last in runs.tolist():
        if first > x and lead_first > y:
            gap = SequenceMatcher(None, words[x:first], lead[y:lead_first], autojunk=False)
            for block in gap.get_matching_blocks():
                own.append(np.arange(block.size) + x + block.a), other.append(np.arange(block.size) + y + block.b)
        skip = max(0, x - first, y - lead_first)  # words that the anchor before has covered
        count = last + SEED_WORDS - first - skip
        if count > 0:
            diagonal(first + skip, lead_first + skip, count)
            x, y = first + skip + count, lead_first + skip + count
    diagonal(x, y, min(len(a) - x, len(b) - y))
    return np.concatenate(own), np.concatenate(other)


def align(words: list[str], lead: list[str], runs: np.ndarray, min_words: int = MIN_WORDS,
          min_identity: float = MIN_IDENTITY) -> tuple[int, int, int, int, float]:
    """(start, end, lead_start, lead_end, identity) of the passage around a chain of anchors.

    It is the stretch with the most agreeing words less a cost for each other word. The
    low cost keeps edits near the ends; if too little agrees then, the cost at which
    every stretch reaches ``min_identity`` is taken.
    """
    x, y = agreeing_words(words, lead, runs)
    others = np.r_[0, np.maximum(np.diff(x), np.diff(y)) - 1].cumsum()
    for cost in (2.0, min_identity / max(1 - min_identity, 1e-9)):
        level = np.arange(len(x)) - cost * others
        end = int((level - np.minimum.accumulate(level)).argmax())
        start = int(level[:end + 1].argmin())
        length = max(x[end] - x[start], y[end] - y[start]) + 1
        identity = float((end - start + 1) / length)
        if identity >= min_identity and x[end] - x[start] + 1 >= min_words:
            break
    return int(x[start]), int(x[end]) + 1, int(y[start]), int(y[end]) + 1, identity


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """(doc_id, start_word, end_word, lead_doc_id, lead_start_word, lead_end_word, n_words, identity).

    Each row is a passage of a document that stands in a document with a smaller
    doc_id as well. Positions count words from 0, ends exclusive; identity is the
    share of words that agree. Passages within one document do not count. Rows with
    a NULL doc_id or text take no part; of a repeated doc_id the greatest text is aligned.
    """
    found = materialize(
        chained_matches(seed_matches(docs)).withColumn("chain", F.xxhash64("doc", "lead_doc", "start", "lead_start")), "chains")
    first = F.greatest(F.get("start", F.lit(0)) - FLANK, F.lit(0))
    lead_first = F.greatest(F.get("lead_start", F.lit(0)) - FLANK, F.lit(0))
    last = F.element_at("last", -1) + SEED_WORDS + FLANK
    lead_last = F.element_at("lead_start", -1) + F.element_at("last", -1) - F.element_at("start", -1) + SEED_WORDS + FLANK
    wanted = materialize(
        found.select("chain", F.lit(False).alias("lead"), F.col("doc").alias("wanted_doc"), first.alias("first"), last.alias("last"))
        .union(found.select("chain", F.lit(True), "lead_doc", lead_first, lead_last)), "wanted-passages")
    # Exploding the one list of words has each text split once, before the join, however many passages refer to it.
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.explode(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("words"))
    cut = F.slice("words", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first")).cast("int"))
    pieces = texts.join(small_side(wanted), F.col("doc_id") == F.col("wanted_doc")).select(
        "chain", "lead", "first", F.array_join(cut, " ").alias("piece"))
    sides = pieces.groupBy("chain").agg(
        *(F.max(F.when(F.col("lead") == is_lead, F.struct("first", "piece"))).alias(name)
          for name, is_lead in (("own", False), ("other", True))))
    rows = found.join(sides, "chain")

    @F.pandas_udf("start long, end long, lead_start long, lead_end long, identity double")
    def aligned(start: pd.Series, lead_start: pd.Series, last: pd.Series, own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        out = []
        for x, y, z, a, i, b, j in zip(start, lead_start, last, own["piece"], own["first"], other["piece"], other["first"]):
            runs = np.stack([np.asarray(x) - i, np.asarray(y) - j, np.asarray(z) - i], axis=1)
            s, e, ls, le, identity = align(*(p.encode().lower().decode().split(" ") for p in (a, b)), runs, min_words, min_identity)
            out.append((s + i, e + i, ls + j, le + j, identity))
        return pd.DataFrame(out, columns=["start", "end", "lead_start", "lead_end", "identity"])

    # Marked as not deterministic so that the filter below does not align once more.
    result = rows.withColumn("passage", aligned.asNondeterministic()("start", "lead_start", "last", "own", "other"))
    return (result.select(
        F.col("doc").alias("doc_id"), F.col("passage.start").alias("start_word"), F.col("passage.end").alias("end_word"),
        F.col("lead_doc").alias("lead_doc_id"), F.col("passage.lead_start").alias("lead_start_word"),
        F.col("passage.lead_end").alias("lead_end_word"),
        (F.col("passage.end") - F.col("passage.start")).alias("n_words"), F.col("passage.identity").alias("identity"))
        .where((F.col("n_words") >= min_words) & (F.col("identity") >= min_identity)))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across the whole ``documents`` table."""
    return repeated_passages(read_table(spark, folder, "documents"))
