"""From raw documents to token ids: language, repeated lines, near copies, mixing, tokens.

Each stage takes (spark, docs, folder) and returns the documents it keeps, in the
columns of ``documents``; the last one returns token ids. Every stage is written to
the shared checkpoint folder and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import language_id, line_dedup, mixing, simhash, tokenizer
from reelstats.llm.common import materialize, read_table

#: Below this share of the odds no language stands out and a text is rejected.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a clear language; fill in missing language labels."""
    # Other columns travel under names of their own, since the predictions add columns.
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang")}
    found = language_id.predict_languages(docs.withColumnsRenamed(others)).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    found = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.select(*(F.col(others.get(c, c)).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all equal or nearly equal lines; documents left without a line go."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents to the target weights; a document stands once per epoch it is chosen in."""
    return mixing.mix(docs).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source, n_tokens and the token ids of each chosen document."""
    coded = tokenizer.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer.ranks_file()).drop("text")
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("tokens", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
