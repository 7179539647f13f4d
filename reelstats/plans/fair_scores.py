"""Film scores with the strictness or generosity of the viewers taken out.

Every film and every viewer has an offset from the overall mean, and the offsets are
those with the smallest squared error plus a penalty on their size. The viewers'
offsets follow from the films', which leaves one linear system over the films:

    S b = g,  S = diag(n_f + penalty) - N' diag(1 / (n_u + penalty)) N

with N the number of ratings per viewer and film. It is solved by conjugate
gradients. A step multiplies S with a vector, which takes two joins and two grouped sums over
the pairs; vectors stay DataFrames, and only a few sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import is_valid_rating
from reelstats.operators.relations import BROADCAST_MAX_ROWS, known_films
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

MAX_ERROR = 1e-4  # stars; scores are near 1 or above, so this is about 0.01 %
MAX_STEPS = 500


class _Pairs:
    """Ratings per (user_id, movie_id), and sums over them along one side weighted by a value of the other."""

    def __init__(self, pairs: DataFrame, penalty: float):
        self.pairs = pairs.checkpoint()
        self.viewers, self.films = (
            self.pairs.groupBy(key).agg(F.sum("n").alias("ratings"), F.sum("total").alias("total")).withColumn(
                "weight", F.col("ratings") + F.lit(float(penalty))).checkpoint()
            for key in ("user_id", "movie_id"))
        self.small = {key: side.count() <= BROADCAST_MAX_ROWS for key, side in (("user_id", self.viewers), ("movie_id", self.films))}

    def _sums(self, values: DataFrame, key: str, other: str) -> DataFrame:
        """Per ``other``: the sum over its ratings of the ``value`` that ``values`` gives for their ``key``."""
        side = F.broadcast(values) if self.small[key] else values
        return self.pairs.join(side, key).groupBy(other).agg(F.sum(F.col("n") * F.col("value")).alias("value"))

    def through_viewers(self, by_viewer: DataFrame) -> DataFrame:
        """(movie_id, value): sums over each film's ratings of (user_id, value) divided by the viewer's weight."""
        shared = by_viewer.join(self.viewers.select("user_id", "weight"), "user_id").select(
            "user_id", (F.col("value") / F.col("weight")).alias("value"))
        return self._sums(shared, "user_id", "movie_id")

    def from_films(self, by_film: DataFrame) -> DataFrame:
        return self.through_viewers(self._sums(by_film, "movie_id", "user_id"))


def film_offsets(ratings: DataFrame, overall: float, penalty: float) -> DataFrame:
    """(movie_id, ratings, total, offset): every film's offset from ``overall``, at most ``MAX_ERROR`` off the exact solution.

    S has no positive entry off its diagonal, so a residual of at most e times S's row sums
    in every row means an error of at most e in every offset. That ends the search.
    """
    by_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(overall)).alias("total"))
    pairs = _Pairs(by_pair, penalty)
    through = pairs.through_viewers(pairs.viewers.select("user_id", F.col("total").alias("value")))
    ones = pairs.from_films(pairs.films.select("movie_id", F.lit(1.0).alias("value")))
    state = pairs.films.join(through.withColumnRenamed("value", "through"), "movie_id").join(
        ones.withColumnRenamed("value", "ones"), "movie_id").select(
            "movie_id", "ratings", F.col("total"), "weight", (F.col("weight") - F.col("ones")).alias("row_sum"),
            F.lit(0.0).alias("offset"), (F.col("total") - F.col("through")).alias("residual"),
            ((F.col("total") - F.col("through")) / F.col("weight")).alias("step")).checkpoint()
    scaled = F.col("residual") / F.col("weight")
    size, error = state.agg(F.sum(F.col("residual") * scaled), F.max(F.abs("residual") / F.col("row_sum"))).first()
    for _ in range(MAX_STEPS):
        if not error or error <= MAX_ERROR:
            return state.select("movie_id", "ratings", "total", "offset")
        product = pairs.from_films(state.select("movie_id", F.col("step").alias("value"))).withColumnRenamed("value", "through")
        moved = state.join(product, "movie_id").withColumn(
            "image", F.col("weight") * F.col("step") - F.col("through")).drop("through").checkpoint()
        length = size / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = moved.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn(
            "residual", F.col("residual") - length * F.col("image")).drop("image")
        before = size
        size, error = moved.agg(F.sum(F.col("residual") * scaled), F.max(F.abs("residual") / F.col("row_sum"))).first()
        state = moved.withColumn("step", scaled + (size / before) * F.col("step"))
    raise RuntimeError(f"film offsets are still up to {error} off after {MAX_STEPS} steps")


def fair_film_scores(spark: SparkSession, source: "str | Tables", penalty: float = 10.0) -> DataFrame:
    """Per catalogue film with valid ratings: their number and mean, and a score that is fair to strict audiences.

    A larger ``penalty`` (above 0) draws films and viewers with few ratings closer to the overall mean.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    t = tables(spark, source)
    storage.checkpoint_root(spark)
    used = known_films(t.ratings.where(is_valid_rating()), t.films).select("user_id", "movie_id", "rating")
    overall = used.agg(F.avg("rating")).first()[0]
    if overall is None:
        return spark.createDataFrame([], "movie_id bigint, rating_count bigint, avg_rating double, fair_score double")
    return film_offsets(used, overall, penalty).select(
        "movie_id", F.col("ratings").alias("rating_count"), (F.lit(overall) + F.col("total") / F.col("ratings")).alias("avg_rating"),
        (F.lit(overall) + F.col("offset")).alias("fair_score"))
