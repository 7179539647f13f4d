"""Language identification by prediction by partial matching over bytes.

For every language a variable-order context tree is learned: how often each byte
followed the last three, two, one and no bytes. A byte unseen in a context costs an
escape and is predicted by the next shorter context, down to equal chances for all
256 bytes. The statistics are frozen after training, so a text's exact code length
under each language is a sum of table entries, and the language that codes it
shortest wins.

The statistics come from a bounded sample: up to ``SAMPLE_DOCUMENTS`` labelled
documents per language (on average), and of the three-byte contexts the
``MAX_CONTEXTS`` most frequent; others are predicted from two bytes. So the tables
have a fixed size however large the corpus is. Every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import prepare_workers, read_table

ORDER = 3
SAMPLE_DOCUMENTS = 3000
MAX_CONTEXTS = 10_000
BYTES_AT_ONCE = 1 << 18
TEXT_BYTES_AT_ONCE = 1 << 22
UNDETERMINED = "und"
#: What a text is taken to follow.
BEFORE_TEXT = b"\n" * ORDER


@dataclass
class Model:
    """Frozen statistics. ``bits[node * width + symbol]`` holds the code length per language."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol, 0 for bytes that training never saw
    nodes: np.ndarray  # the last three symbols as one number -> node of their longest known context
    bits: np.ndarray

    @property
    def width(self) -> int:
        return int(self.symbols.max()) + 1

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, texts by languages."""
        joined = self.symbols.astype(np.uint16)[np.frombuffer(b"".join(BEFORE_TEXT + text for text in texts), np.uint8)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        firsts = np.cumsum(sizes + ORDER) - sizes
        total, width = np.zeros((len(texts), len(self.languages))), self.width
        for at in range(ORDER, len(joined), BYTES_AT_ONCE):
            s = joined[at - ORDER:at + BYTES_AT_ONCE].astype(np.int32)
            context = (s[:-3] * width + s[1:-2]) * width + s[2:-1]
            bits = self.bits[self.nodes[context] * width + s[3:]]
            end = at + len(bits)
            inside = np.flatnonzero((sizes > 0) & (firsts < end) & (firsts + sizes > at))
            if not len(inside):
                continue
            # Texts alternate with what stands between them; only the former count.
            edges = np.stack([np.maximum(firsts[inside], at), np.minimum(firsts + sizes, end)[inside]], axis=1).ravel() - at
            if edges[-1] == len(bits):
                edges = edges[:-1]
            total[inside] += np.add.reduceat(bits, edges, axis=0, dtype=np.float64)[::2]
        return total


def _gram_counts(batches):
    """Counts of each four-byte run per language, the first runs of a text included."""
    for batch in batches:
        by_language: dict[int, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            b = np.frombuffer(BEFORE_TEXT + text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
            by_language.setdefault(lang, []).append((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:])
        for lang, grams in by_language.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"place": np.full(len(gram), lang, np.int32), "gram": gram.astype(np.int64), "n": n.astype(np.int64)})


def build_model(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
                max_contexts: int = MAX_CONTEXTS) -> Model:
    """The model of counted four-byte runs; ``lang`` indexes ``languages``."""
    if not languages:
        return Model([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    followers = np.stack([gram >> shift & 255 for shift in (24, 16, 8, 0)], axis=1).astype(np.uint8)
    seen = np.union1d(np.unique(followers), np.frombuffer(BEFORE_TEXT, np.uint8))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    s = symbols[followers].astype(np.int32)
    # Chances of the empty context's parent: every byte alike. Symbol 0 stands for any one unseen byte.
    chances = np.full((1, len(languages), width), 1 / 256, np.float32)
    nodes = np.zeros(width ** ORDER, np.int64)
    tables, made = [], 0
    parent = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        context = np.zeros(len(s), np.int64)
        for position in range(ORDER - order, ORDER):
            context = context * width + s[:, position]
        known, at = np.unique(context, return_inverse=True)
        if order == ORDER and len(known) > max_contexts:
            # By the largest share that a context has in any language, so that those with few texts keep theirs.
            share = np.zeros(len(known))
            for one in range(len(languages)):
                own = lang == one
                np.maximum(share, np.bincount(at[own], n[own], len(known)) / max(n[own].sum(), 1), out=share)
            frequent = np.argsort(-share, kind="stable")[:max_contexts]
            known = np.sort(known[frequent])
        at = np.searchsorted(known, context).clip(max=len(known) - 1)
        used = known[at] == context
        counts = np.zeros((len(known), len(languages), width), np.float32)
        np.add.at(counts, (at[used], lang[used], s[used, ORDER]), n[used])
        shorter = known % width ** max(order - 1, 0)
        longer = chances[np.searchsorted(parent, shorter)] if order else chances
        seen, total, kinds = counts > 0, counts.sum(axis=2, keepdims=True), (counts > 0).sum(axis=2, keepdims=True)
        # A context that a language never had predicts like the shorter one, at no cost.
        longer *= np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        np.copyto(longer, counts / np.maximum(total + kinds, 1), where=seen)
        chances = longer
        tables.append(-np.log2(chances).transpose(0, 2, 1).reshape(-1, len(languages)))
        suffix = nodes.reshape(-1, width ** order)
        suffix[:, known] = made + np.arange(len(known))
        made, parent = made + len(known), known
    return Model(languages, symbols, nodes.astype(np.int32), np.concatenate(tables))


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from ``labelled`` (doc_id, lang, text), taking about ``sample_documents`` per language at most."""
    prepare_workers(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy("lang").collect()  # a row per language
    if not sizes:
        return build_model([], *(np.empty(0, np.int64),) * 3)
    shares = labelled.sparkSession.createDataFrame(
        [(row["lang"], place, sample_documents / row["n"]) for place, row in enumerate(sizes)], "lang string, place int, share double")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn < F.col("share")).select("place", "text")
    counts = (sample.mapInArrow(_gram_counts, "place int, gram long, n long")
              .groupBy("place", "gram").agg(F.sum("n").alias("n")).toArrow())
    return build_model([row["lang"] for row in sizes], *(counts.column(c).to_numpy() for c in ("place", "gram", "n")))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score: the language with the shortest code, and its share of the odds.

    Only the column ``text`` is looked at. A text that is NULL or has no letter gives
    ``und`` with score 0, as does a model that has learned no language. Ties go
    to the language that sorts first. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        model = shared.value
        fit = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False)) if model.languages else np.empty(0, np.int64)
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if len(fit):
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)[fit]
            parts = np.split(fit, np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES_AT_ONCE)) + 1)
            bits = np.concatenate([model.code_lengths(texts.take(pa.array(part)).cast(pa.binary()).to_pylist()) for part in parts])
            lang[fit] = np.array(model.languages, object)[bits.argmin(axis=1)]
            score[fit] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    others = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    # Marked as not deterministic so that a later filter on the prediction does not compute it once more.
    prediction = predict.asNondeterministic()("text", has_letter).alias("prediction")
    return docs.select(*others, prediction).select(*others, "prediction.*")


def held_out() -> F.Column:
    """Whether a document is kept from training, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) with lang_pred and score, learned from the documents that are not held out."""
    return identify(docs, learn(docs.where(~held_out()).select("doc_id", "lang", "text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text of ``documents``."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out()).select("doc_id", "lang", "text"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
