"""Ratings over time: which rating held when, and how a viewer's scale shifts.

Both analyses need rows in order of time within one key, and a single viewer can
hold a large share of the log. Rows are therefore reduced before any window sees
them, to one row per second of a pair or per day of a viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.sources.tables import Tables, tables

DAY_SECONDS = 86400


def rating_versions(ratings: DataFrame) -> DataFrame:
    """One row per (viewer, film) and stretch of time in which the rating stayed the same."""
    # Of rows with the same time the last to arrive holds; the aggregate leaves one row per second at most.
    holding = ratings.where("rating_ts is not null").groupBy("user_id", "movie_id", "rating_ts").agg(
        F.max(F.struct("received_at", "rating")).alias("last"))
    in_time = Window.partitionBy("user_id", "movie_id").orderBy("rating_ts")
    compared = holding.select(
        "user_id", "movie_id", "rating_ts", F.col("last.rating").alias("rating"),
        F.row_number().over(in_time).alias("n"), F.lag("last.rating").over(in_time).alias("before"))
    starts = compared.where((F.col("n") == 1) | ~F.col("rating").eqNullSafe(F.col("before")))
    return starts.select(
        "user_id", "movie_id", F.row_number().over(in_time).cast("bigint").alias("version_no"), "rating",
        F.col("rating_ts").alias("valid_from"), F.lead("rating_ts").over(in_time).alias("valid_to"))


def rating_validity_history(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every rating a viewer gave a film, with the time from which and until which it held.

    ``valid_to`` is exclusive and NULL for the rating that still holds, so a pair has
    exactly one rating at any time from its first on; see :func:`ratings_as_of`.
    """
    return rating_versions(tables(spark, source).ratings)


def ratings_as_of(versions: DataFrame, seconds: int) -> DataFrame:
    """The rating of every pair that held at a time, in seconds since 1970-01-01 UTC."""
    held = (F.col("valid_from") <= seconds) & (F.col("valid_to").isNull() | (F.col("valid_to") > seconds))
    return versions.where(held).select("user_id", "movie_id", "rating")


RATING_VALIDITY_HISTORY_SQL = """
WITH holding AS (
  SELECT user_id, movie_id, rating_ts, rating FROM rating_log WHERE rating_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY received_at DESC, rating DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM holding
  WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rating_ts)
  QUALIFY row_number() OVER w = 1 OR rating IS DISTINCT FROM lag(rating) OVER w
)
SELECT user_id, movie_id, row_number() OVER w AS version_no, rating, rating_ts AS valid_from, lead(rating_ts) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rating_ts)
"""


def drift_between_thirds(ratings: DataFrame) -> DataFrame:
    """Mean rating in the first and the last third of each viewer's ratings, by time.

    Counts and totals per day give, added up along the days, each day's positions
    among the viewer's ratings. Days inside a third count whole. Only the days in which a
    third ends have their rows put in order, and these are two per viewer at most.
    """
    rows = ratings.where("rating is not null and rating_ts is not null").withColumn("day", F.floor(F.col("rating_ts") / DAY_SECONDS))
    viewer = Window.partitionBy("user_id")
    so_far = viewer.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).select(
        "*", (F.sum("n").over(so_far) - F.col("n")).alias("before"), F.sum("n").over(viewer).alias("rating_count"))
    # Positions up to first_end are the first third, those beyond last_start the last one.
    days = days.withColumn("first_end", F.floor(F.col("rating_count") / 3)).withColumn("last_start", F.col("rating_count") - F.col("first_end"))
    end = F.col("before") + F.col("n")

    def cut(position: str) -> F.Column:
        return (F.col("before") < F.col(position)) & (F.col(position) < end)

    whole = days.groupBy("user_id").agg(
        F.max("rating_count").alias("rating_count"),
        F.sum(F.when(end <= F.col("first_end"), F.col("total"))).alias("first_total"),
        F.sum(F.when(F.col("before") >= F.col("last_start"), F.col("total"))).alias("last_total"))
    edges = days.where(cut("first_end") | cut("last_start")).select("user_id", "day", "before", "first_end", "last_start")
    in_day = Window.partitionBy("user_id", "day").orderBy("rating_ts", "received_at", "movie_id", "rating")
    ordered = rows.join(edges, ["user_id", "day"]).withColumn("position", F.col("before") + F.row_number().over(in_day))
    parts = ordered.groupBy("user_id").agg(
        F.sum(F.when(F.col("position") <= F.col("first_end"), F.col("rating"))).alias("first_part"),
        F.sum(F.when(F.col("position") > F.col("last_start"), F.col("rating"))).alias("last_part"))
    third = F.floor(F.col("rating_count") / 3)

    def average(total: str, part: str) -> F.Column:
        return F.when(third > 0, (F.coalesce(total, F.lit(0.0)) + F.coalesce(part, F.lit(0.0))) / third)

    return whole.join(parts, "user_id", "left").select(
        "user_id", "rating_count", average("first_total", "first_part").alias("first_avg"), average("last_total", "last_part").alias("last_avg")
    ).withColumn("drift", F.col("last_avg") - F.col("first_avg"))


def rating_drift_per_viewer(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """How much more generous each viewer became: mean of the last third of their ratings less that of the first.

    Rows without a rating or a time do not count; viewers with fewer than three
    others have NULL means.
    """
    return drift_between_thirds(tables(spark, source).ratings)


RATING_DRIFT_PER_VIEWER_SQL = """
WITH placed AS (
  SELECT user_id, rating, COUNT(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY rating_ts, received_at, movie_id, rating) AS position
  FROM rating_log WHERE rating IS NOT NULL AND rating_ts IS NOT NULL
), thirds AS (
  SELECT user_id, MAX(n) AS rating_count, AVG(rating) FILTER (position <= n // 3) AS first_avg,
         AVG(rating) FILTER (position > n - n // 3) AS last_avg
  FROM placed GROUP BY user_id
)
SELECT *, last_avg - first_avg AS drift FROM thirds
"""
