"""Which documents are good enough to train on, decided by rules that vote.

Each rule looks at one measure of a text and votes for it, votes against it, or
abstains where the measure says little. No rule decides alone. How far each one can
be trusted is learnt without labels: expectation-maximisation over the votes of all
documents estimates how often a rule is right about good and about bad texts, and
gives every document the probability that it is good.

Only built-in DataFrame expressions touch the documents. The estimation needs the
number of documents per combination of votes, at most 3 ** len(RULES) rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, read_table

BLANK = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: A word of letters, apostrophes and hyphens with one punctuation mark at most.
PLAIN_WORD = rf"""(?<![^{BLANK}])["'(«¿¡]?\p{{L}}[\p{{L}}\p{{M}}'’-]*+[.,;:!?)"'»…]?(?![^{BLANK}])"""
#: Least probability of being good for a document to stay.
MIN_PROBABILITY = 0.5
#: Fixed floor below any vote: too short, or more than half of it repeated passages.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Expected right and wrong votes of a rule before any document is seen.
PRIOR_RIGHT, PRIOR_WRONG = 9.0, 1.0
SETTLED = 1e-4


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: what blanks and control characters between tab and carriage return leave."""
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words inside windows of ``window`` words that the text holds at least twice."""

    def covered(ordered: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return (x["hash"] == F.get(ordered, i + 1)["hash"]) | (x["hash"] == F.get(ordered, i - 1)["hash"])

        places = F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(again(x, i), F.lit(False))), lambda x: x["at"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, at: F.struct(
            (s["n"] + at + window - F.greatest(at, s["end"])).alias("n"), (at + window).alias("end")), lambda s: s["n"])

    def counted(hashes: Column) -> Column:
        # Most texts repeat no window, and only the others are worth sorting.
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, covered)).otherwise(0)

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))

    return _let(words, lambda w: F.when(F.size(w) >= window, _let(hashes(w), counted)).otherwise(0))


def measures(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs`` (doc_id, text); a NULL text counts as empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = _let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct_words")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    matches = {"n_blanks": f"[{BLANK}]", "n_symbols": SYMBOLS, "n_capitals": r"\p{Lu}", "n_plain_words": PLAIN_WORD}
    counted = docs.select(
        "doc_id", counts.alias("counts"), F.length("text").alias("n_chars"), _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        *(F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in matches.items()))
    return counted.select("doc_id", "counts.*", (F.col("n_chars") - F.col("n_blanks")).alias("word_chars"),
                          "n_symbols", "n_dup_lines", "n_capitals", "n_plain_words")


#: Per rule the condition for a vote for a text, and the condition for a vote against it. Else it abstains,
#: also where a measure does not exist: dividing by zero gives NULL. Most rules know one kind of bad text
#: and have nothing to say about the others.
RULES = {
    "plain_words": ("try_divide(n_plain_words, n_words) > 0.9", "try_divide(n_plain_words, n_words) < 0.6"),
    "vocabulary": ("try_divide(n_distinct_words, sqrt(n_words)) > 5", "try_divide(n_distinct_words, sqrt(n_words)) < 3"),
    "word_length": ("false", "try_divide(word_chars, n_words) NOT BETWEEN 2.5 AND 12"),
    "symbols": ("false", "try_divide(n_symbols, n_words) > 0.1"),
    "repeated_lines": ("false", "try_divide(n_dup_lines, n_words) > 0.01"),
    "repeated_passages": ("false", "try_divide(n_repeat_words, n_words) > 0.3"),
    "capitals": ("false", "try_divide(n_capitals, word_chars) > 0.4"),
}


def with_votes(measured: DataFrame) -> DataFrame:
    """``measured`` with ``votes``, an array with 1, -1 or 0 of each rule."""
    cases = (f"CASE WHEN {good} THEN 1 WHEN {bad} THEN -1 ELSE 0 END" for good, bad in RULES.values())
    return measured.withColumn("votes", F.expr(f"array({', '.join(cases)})"))


@dataclass
class Trust:
    """How far votes can be trusted: log-odds of being good, before any vote and added by each vote."""

    prior: float
    good_vote: list[float]
    bad_vote: list[float]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        """Log-odds that a text with these votes is good."""
        return self.prior + sum((0.0, g, b)[v] for v, g, b in zip(votes, self.good_vote, self.bad_vote))


def learn_trust(patterns: list[tuple[tuple[int, ...], int]]) -> Trust:
    """Estimate the accuracy of every rule from (votes, number of documents) by expectation-maximisation.

    What counts is how often a rule votes each way on good and on bad texts; where it
    abstains, it says nothing. At the start every vote is right nine times in ten.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    trust = Trust(0.0, [math.log(PRIOR_RIGHT / PRIOR_WRONG) for _ in rules], [math.log(PRIOR_WRONG / PRIOR_RIGHT) for _ in rules])
    settled = False
    while not settled:
        good = [(votes, n, n / (1 + math.exp(-trust.log_odds(votes)))) for votes, n in patterns]
        n_good, n_bad = 1 + sum(g for _, _, g in good), 1 + sum(n - g for _, n, g in good)

        def weight(rule: int, vote: int) -> float:
            on_good = sum(g for votes, _, g in good if votes[rule] == vote) + (PRIOR_RIGHT if vote > 0 else PRIOR_WRONG)
            on_bad = sum(n - g for votes, n, g in good if votes[rule] == vote) + (PRIOR_RIGHT if vote < 0 else PRIOR_WRONG)
            return math.log(on_good / (n_good + PRIOR_RIGHT + PRIOR_WRONG)) - math.log(on_bad / (n_bad + PRIOR_RIGHT + PRIOR_WRONG))

        before, trust = trust, Trust(math.log(n_good / n_bad), [weight(i, 1) for i in rules], [weight(i, -1) for i in rules])
        settled = all(abs(trust.log_odds(votes) - before.log_odds(votes)) < SETTLED for votes, _ in patterns)
    return trust


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, votes, probability) per row of ``docs``: how likely each document is good.

    Texts may be NULL or empty; rules then abstain, and the probability is that of
    any document. Repeated rows are judged one by one, and count as often.
    """
    measured = materialize(with_votes(measures(docs)), "votes")
    counts = measured.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3 ** len(RULES) rows
    trust = learn_trust([(tuple(row["votes"]), row["n"]) for row in counts])
    added = (F.when(F.get("votes", F.lit(i)) == 1, good).when(F.get("votes", F.lit(i)) == -1, bad).otherwise(0.0)
             for i, (good, bad) in enumerate(zip(trust.good_vote, trust.bad_vote)))
    return measured.withColumn("probability", 1 / (1 + F.exp(-sum(added, F.lit(trust.prior)))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of the ``documents`` table.

    A document fails beforehand if it has fewer than ``MIN_WORDS`` words, or if more
    than half of them stand in repeated passages. Of the others, those stay that are
    more likely good than not.
    """
    found = judged(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed"),
                        (~failed & (F.col("probability") >= MIN_PROBABILITY)).alias("kept"), "probability")
