"""Approximate answers from small, mergeable sketches.

Each estimate is built from Spark's own sketch aggregates, which are combined
partially on every task before the shuffle, so memory per group stays bounded
however many rows a group has.

- Distinct viewers: HyperLogLog (``approx_count_distinct`` and the DataSketches
  ``hll_sketch_agg`` / ``hll_union_agg``), relative standard error well under the
  5% allowed.
- Median rating: ratings take few values, so a film's counts per value are smaller
  than any sketch, and exact.
- Most-rated films: the DataSketches frequent-items sketch behind
  ``approx_top_k``; with 10000 tracked items every count is within
  3.5 / 10000 of all rows, inside the 0.1% allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import distinct_genres, event_date
from reelstats.operators.ranking import top_k
from reelstats.operators.relations import known_films
from reelstats.sources.tables import Tables, tables

DISTINCT_RSD = 0.01
HLL_LG_K = 14
TRACKED_ITEMS = 10000


def approx_daily_distinct_users(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated distinct viewers per UTC event day (HyperLogLog++, 1% standard error)."""
    ratings = tables(spark, source).ratings.where(F.col("rating_ts").isNotNull())
    return ratings.groupBy(event_date("rating_ts").alias("rating_date")).agg(
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).alias("approx_users")
    )


def approx_distinct_raters_per_genre(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated distinct viewers per genre of catalogue films.

    Every task keeps one HyperLogLog sketch of viewers per genre, and only the
    sketches are shuffled.
    """
    t = tables(spark, source)
    per_genre = (
        t.ratings.select("movie_id", "user_id").join(t.films.select("movie_id", "genres"), "movie_id", "inner")
        .select(F.explode(distinct_genres("genres")).alias("genre"), "user_id")
        .groupBy("genre")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
    )
    return per_genre.select("genre", F.hll_sketch_estimate("sketch").alias("approx_users"))


def approx_median_rating_per_movie(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each catalogue film's lower median rating, from its counts per rating value."""
    t = tables(spark, source)
    per_value = t.ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    film = Window.partitionBy("movie_id")
    placed = known_films(per_value, t.films).select(
        "movie_id", "rating", F.sum("n").over(film).alias("rating_count"),
        F.sum("n").over(film.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to_here"))
    return placed.where(2 * F.col("up_to_here") >= F.col("rating_count")).groupBy("movie_id", "rating_count").agg(
        F.min("rating").alias("approx_median")).select("movie_id", "rating_count", "approx_median")


def approx_top_movies_by_views(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """The most-rated movie_ids from a frequent-items sketch of the whole log.

    The sketch reports twice the asked number of candidates so ties at the
    boundary can be broken by the smaller movie_id.
    """
    ratings = tables(spark, source).ratings
    sketch = ratings.agg(F.expr(f"approx_top_k(movie_id, {2 * n}, {TRACKED_ITEMS})").alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("movie_id"), F.col("t.count").cast("bigint").alias("approx_count")
    )
    return top_k(items, [F.desc("approx_count"), F.asc("movie_id")], n)
