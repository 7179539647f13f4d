"""Mixing a corpus to target weights along a tree of domain, language and source.

Every node of the tree has a weight among its siblings. The token budget is handed
down from the root: a node gets its share, but never more than its documents can
give in ``max_epochs`` passes. What a node cannot use goes to its siblings in
proportion to their weights, and only what all siblings together cannot use is left
to the level above.

A leaf that gets ``b`` of its ``t`` tokens is read in epochs: whole passes while they
fit, and of the next epoch the prefix that fills the budget, in an order drawn from
the seed and the epoch. The document that crosses the budget is taken whole.

The cut of a leaf is found without sorting it: token sums of 4096 slices of the
random order show which slice holds the cut, and only that slice is looked at in
order. Texts are never shuffled; the last step is a filter over the documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, read_table, small_side

LEVELS = ("domain", "lang", "source")
#: Target weights among siblings; values that are not listed weigh 1.
WEIGHTS = {
    "domain": {"note": 1.0, "article": 3.0, "long_form": 2.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
MAX_EPOCHS = 4
SEED = 20
SLICE_BITS = 12
NONE = "(none)"


def text_form(text: str = "text") -> F.Column:
    """The domain of a document by its length: note, article or long_form."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 500, "note").when(length < 5000, "article").otherwise("long_form")


def word_count(text: str = "text") -> F.Column:
    """Words between blanks, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def allocate(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: F.Column,
             levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Add ``granted`` tokens to each leaf (``levels`` columns and ``capacity``), handing ``budget`` down the tree."""
    granted = leaves.agg(F.sum("capacity").alias("all")).select(F.least(budget, F.col("all")).alias("parent_budget"))
    for depth, level in enumerate(levels, 1):
        given = weights.get(level, {})
        weight = F.lit(1.0)
        for value, number in given.items():
            weight = F.when(F.col(level) == value, F.lit(float(number))).otherwise(weight)
        nodes = leaves.groupBy(*levels[:depth]).agg(F.sum("capacity").cast("double").alias("capacity"))
        parents = levels[:depth - 1]
        nodes = nodes.join(granted, list(parents)) if parents else nodes.crossJoin(F.broadcast(granted))
        order = Window.partitionBy(*parents, "parent_budget").orderBy("fills_at", level)
        siblings = Window.partitionBy(*parents, "parent_budget")
        # Siblings fill up in the order of capacity per weight; the rest share what is left by weight.
        nodes = (
            nodes.withColumn("weight", weight)
            .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
            .withColumn("used", F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("rate", F.when(F.col("open_weight") > 0, (F.col("parent_budget") - F.col("used")) / F.col("open_weight")).otherwise(0.0))
            .withColumn("full", F.col("fills_at") <= F.col("rate") * (1 + 1e-12))
            .withColumn("shared_rate", F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings))
            .withColumn("granted", F.when(F.col("full"), F.col("capacity")).otherwise(
                F.greatest(F.lit(0.0), F.col("weight") * F.col("shared_rate"))))
        )
        granted = nodes.select(*levels[:depth], F.col("granted").alias("parent_budget"))
    return leaves.join(granted.withColumnRenamed("parent_budget", "granted"), list(levels))


def mix(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per chosen document and epoch: all columns of ``docs``, then mix_domain, mix_tokens and mix_epoch.

    ``docs`` has doc_id, text, lang and source. The budget is ``budget_share`` of
    all tokens (words between blanks). A NULL lang or source is a value of its
    own. Rows that repeat a doc_id within a leaf are taken or left together; NULL
    texts have no tokens and come along with the prefix they stand in. Columns of
    ``docs`` named like the three added ones are replaced.
    """
    keys = {"mix_domain": text_form(), "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit(NONE)),
            "mix_source": F.coalesce(F.col("source").cast("string"), F.lit(NONE))}
    names = list(keys)
    by_level = dict(zip(LEVELS, names))
    weights = {by_level[level]: values for level, values in weights.items()}
    sizes = materialize(docs.select("doc_id", *(c.alias(n) for n, c in keys.items()), word_count().alias("tokens")), "sizes")
    leaves = materialize(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = allocate(leaves.withColumn("capacity", F.col("tokens") * max_epochs), weights,
                    F.lit(float(total) * budget_share), tuple(names))
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("granted") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = materialize(
        plan.withColumn("passes", passes.cast("int")).withColumn("rest", F.col("granted") - F.col("passes") * F.col("tokens"))
        .select(*names, "passes", F.when(F.col("rest") >= 1, F.col("rest")).otherwise(0.0).alias("rest")), "mixing-plan")

    def place(df: DataFrame) -> DataFrame:
        drawn = F.xxhash64(F.lit(seed), F.col("passes"), F.col("doc_id"))
        return df.withColumn("place", F.shiftrightunsigned(drawn, 1))

    slices = F.shiftright("place", 63 - SLICE_BITS)
    drawn = place(sizes.join(small_side(plan), names)).where("rest > 0").withColumn("slice", slices)
    leaf = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    last = sums.withColumn("before", F.coalesce(F.sum("tokens").over(leaf), F.lit(0))).where("before < rest")
    last = materialize(
        last.groupBy(*names).agg(F.max(F.struct("slice", "before")).alias("cut")).select(*names, "cut.*"), "cut-slices")
    inside = drawn.join(small_side(last), [*names, "slice"]).groupBy(*names, "rest", "before", "place").agg(
        F.sum("tokens").alias("tokens"))
    in_order = Window.partitionBy(*names).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (inside.withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(in_order), F.lit(0)))
            .where("start < rest").groupBy(*names).agg(F.max("place").alias("cut")))
    plan = materialize(plan.join(cuts, names, "left"), "mixing-cuts")

    rows = docs.select(F.struct("*").alias("row"), "doc_id", *(c.alias(n) for n, c in keys.items()),
                       word_count().alias("mix_tokens"))
    rows = place(rows.join(small_side(plan), names))
    copies = F.col("passes") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    rows = rows.withColumn("copies", copies).where("copies > 0").withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    added = ("mix_domain", "mix_tokens", "mix_epoch")
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table mixed to the target weights."""
    return mix(read_table(spark, folder, "documents"))
