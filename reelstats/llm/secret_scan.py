"""Secrets in texts: fixed patterns, and random-looking strings found by two Markov models.

Three patterns find keyword assignments, access keys and long hex strings. They
also label training samples: what they match is written like a random string, and
the other long words of the corpus are ordinary identifiers, unless a letter follows
a digit in them, as in almost every random string that no pattern covers. From both
samples a first-order Markov model over characters is counted. A word that no pattern covers
is reported as ``random`` when the random-string model explains it better than the
identifier model by a margin per character.

Everything runs as built-in DataFrame expressions. Positions come from matching
"gap, then pattern" repeatedly from the end of the last match, so the lengths of the
pieces add up to offsets in code points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table

#: Kinds in report order, with their patterns; group 1 must have the given length.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM_KIND = "random"
WORD = r"([A-Za-z0-9+/_=-]{16,})"
TRAINING_WORD = r"([A-Za-z0-9+/_=-]{10,})"
MIXED = "[0-9][A-Za-z]"
#: Natural logarithm of the likelihood ratio that a random string needs per character.
MARGIN = 0.5
CODES = 128
SMOOTHING = 0.5
#: Matches of a text that are put in place together.
PORTION = 100


def _let(value: F.Column, use) -> F.Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: F.Column, kind: int, pattern: str, least: int) -> F.Column:
    """Array of (start, kind, end, value) of the matches whose group 1 has ``least`` characters or more."""
    step = rf"\G(?s:.*?){pattern}"
    pieces = F.regexp_extract_all(text, F.lit(step), F.lit(0))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def measured(piece: F.Column) -> F.Column:
        # Within its piece the match is the first one and ends the piece.
        return F.struct(F.length(piece).alias("size"), F.regexp_substr(piece, F.lit(pattern)).alias("match"),
                        F.regexp_extract(piece, pattern, 1).alias("value"))

    def add(state: F.Column, piece: F.Column) -> F.Column:
        end = state["at"] + piece["size"]
        span = F.struct((end - F.length(piece["match"])).alias("start"), F.lit(kind).alias("kind"),
                        end.alias("end"), piece["value"].alias("value"))
        keep = F.length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def within(portion: F.Column, at: F.Column) -> F.Column:
        return F.aggregate(portion, F.struct(at.alias("at"), empty.alias("found")), add, lambda state: state["found"])

    # Appending copies the list, so long lists are built from portions, each with its own starting offset.
    def in_portions(measures: F.Column) -> F.Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(measures), F.lit(1)), F.lit(PORTION))
        return F.transform(firsts, lambda first: F.slice(measures, first, F.lit(PORTION)))

    def joined(portions: F.Column) -> F.Column:
        sizes = F.transform(portions, lambda portion: F.aggregate(portion, F.lit(0), lambda total, piece: total + piece["size"]))
        offsets = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, size: F.concat(ends, F.array(F.element_at(ends, -1) + size)))
        return F.flatten(F.zip_with(portions, F.slice(offsets, F.lit(1), F.size(portions)), within))

    return _let(_let(F.transform(pieces, measured), in_portions), joined)


def with_base_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, base): the pattern matches of each row, in order; a NULL text counts as empty."""
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    arrays = [spans(F.col("text"), i, pattern, least) for i, (_, pattern, least) in enumerate(PATTERNS)]
    return found.withColumn("base", F.array_sort(F.concat(*arrays)))


def transitions(word: F.Column) -> F.Column:
    """Each pair of neighbouring characters of an ASCII word as one number."""
    chars = F.transform(F.split(word, ""), lambda c: F.ascii(c))
    chars = F.filter(chars, lambda c: c > 0)
    size = F.size(chars)
    return F.zip_with(F.slice(chars, 1, F.greatest(size - 1, F.lit(0))), F.slice(chars, 2, size), lambda a, b: a * CODES + b)


def learn_ratios(found: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random strings against ordinary identifiers.

    ``found`` comes from :func:`with_base_spans`. All of its words of ten
    characters or more are counted; the result has a fixed size.
    """
    secrets = found.select(F.explode("base.value").alias("word"), F.lit(True).alias("random"))
    values = F.array_distinct(F.flatten(F.transform("base.value", lambda v: F.regexp_extract_all(v, F.lit(TRAINING_WORD)))))
    words = F.filter(F.array_except(F.regexp_extract_all("text", F.lit(TRAINING_WORD)), values), lambda w: ~w.rlike(MIXED))
    plain = found.select(F.explode(words).alias("word"), F.lit(False).alias("random"))
    pairs = secrets.union(plain).select("random", F.explode(transitions(F.col("word"))).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for row in pairs.groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect():  # at most 2 * CODES ** 2 rows
        counts[row["random"]][row["pair"]] = row["n"]
    alphabet = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    ratios = [0.0] * (CODES * CODES)
    for a in alphabet:
        totals = {k: sum(counts[k].get(a * CODES + b, 0) for b in alphabet) + SMOOTHING * len(alphabet) for k in counts}
        for b in alphabet:
            odds = {k: (counts[k].get(a * CODES + b, 0) + SMOOTHING) / totals[k] for k in counts}
            ratios[a * CODES + b] = math.log(odds[True] / odds[False])
    return ratios


def outside(base: str, words: F.Column) -> F.Column:
    """Those of ``words``, spans that do not overlap each other, that overlap no span of the column ``base``.

    All spans are gone through once in order of their start. A word waits in ``held``
    until the next word comes, since a base span may still begin inside it.
    """
    span = "struct<start:int,kind:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("covered"), F.lit(None).cast(span).alias("held"), F.array().cast(f"array<{span}>").alias("found"))

    def with_held(state: F.Column) -> F.Column:
        return F.when(state["held"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(state["held"])))

    def add(state: F.Column, x: F.Column) -> F.Column:
        is_word = x["kind"] == len(PATTERNS)
        return F.struct(
            F.when(is_word, state["covered"]).otherwise(F.greatest(state["covered"], x["end"])).alias("covered"),
            F.when(is_word, F.when(x["start"] >= state["covered"], x)).otherwise(F.when(state["held"]["end"] <= x["start"], state["held"])).alias("held"),
            F.when(is_word, with_held(state)).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.array_sort(F.concat(base, words)), start, add, with_held)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) per row of ``docs``: arrays of spans (start, kind, end, value), in order.

    Offsets count code points, the end is exclusive, ``kind`` is the position in
    PATTERNS, and ``added`` holds what the models find outside the base spans.
    A NULL text counts as empty and gives empty arrays.
    """
    found = with_base_spans(docs)
    # One constant string keeps the table of ratios out of the plan's expression tree.
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in learn_ratios(found))), ",").cast("array<double>")

    def looks_random(span: F.Column) -> F.Column:
        score = F.aggregate(transitions(span["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return score > MARGIN * (F.length(span["value"]) - 1)

    random_words = F.filter(spans(F.col("text"), len(PATTERNS), WORD, 16), looks_random)
    return found.select("doc_id", "base", outside("base", random_words).alias("added"))


def listed(spans_: F.Column) -> F.Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*(F.lit(name) for name, _, _ in PATTERNS), F.lit(RANDOM_KIND))
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts per kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{name}") for i, (name, _, _) in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
