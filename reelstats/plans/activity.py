"""Activity over time: per day, per month, per session and per arrival day.

Event time is ``rating_ts`` (seconds since 1970-01-01 UTC); arrival time is
``received_at``. Days and months are UTC calendar units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import arrival_date, epoch_seconds, event_date, month_start
from reelstats.operators.relations import known_films, mean
from reelstats.sources.tables import Tables, tables

SESSION_GAP_SECONDS = 1800
LATE_AFTER_SECONDS = 3600

DAY_SQL = "(DATE '1970-01-01' + CAST(floor(rating_ts / 86400) AS INTEGER))"
MONTH_SQL = f"CAST(date_trunc('month', {DAY_SQL}) AS DATE)"


def timed(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating_ts").isNotNull())


def daily_rating_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per UTC event day: rows, distinct viewers, distinct films and mean rating.

    The log is reduced to one row per day and viewer, and to one per day and film,
    before the shuffles; only the days themselves are joined.
    """
    ratings = timed(tables(spark, source).ratings).withColumn("rating_date", event_date("rating_ts"))
    viewers = ratings.groupBy("rating_date", "user_id").agg(
        F.count(F.lit(1)).alias("view_count"), F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum"))
    days = viewers.groupBy("rating_date").agg(
        F.sum("view_count").alias("view_count"), F.count("user_id").alias("user_count"),
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))
    films = ratings.select("rating_date", "movie_id").distinct().groupBy("rating_date").agg(
        F.count("movie_id").alias("movie_count"))
    return days.join(films, "rating_date").select(
        "rating_date", "view_count", "user_count", "movie_count", mean().alias("avg_rating"))


DAILY_RATING_COUNTS_SQL = f"""
SELECT {DAY_SQL} AS rating_date, COUNT(*) AS view_count, COUNT(DISTINCT user_id) AS user_count,
       COUNT(DISTINCT movie_id) AS movie_count, AVG(rating) AS avg_rating
FROM rating_log WHERE rating_ts IS NOT NULL GROUP BY 1
"""


def monthly_active_users(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct viewers with a rating row per UTC calendar month."""
    ratings = timed(tables(spark, source).ratings)
    return ratings.groupBy(month_start("rating_ts").alias("month_start")).agg(
        F.countDistinct("user_id").alias("active_users")
    )


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT {MONTH_SQL} AS month_start, COUNT(DISTINCT user_id) AS active_users
FROM rating_log WHERE rating_ts IS NOT NULL GROUP BY 1
"""


SESSION_BUCKET_SECONDS = 3600


def user_sessions(spark: SparkSession, source: "str | Tables", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per viewer: a new one starts after more than ``gap_seconds`` without a row."""
    ratings = timed(tables(spark, source).ratings).select("user_id", "movie_id", "rating_ts")
    return bucketed_sessions(ratings, gap_seconds)


def bucketed_sessions(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions built so that no step holds one viewer's rows in one place.

    1. Inside each (viewer, hour) bucket a window splits the rows at gaps above the
       limit into pieces, named by their first second.
    2. A window over each viewer's pieces (a few per active hour) finds those that
       continue the piece before. Only these few learn from a join where their
       session started; every other piece starts one.
    3. Ordinary aggregation per session and film, then per session.
    """
    bucket = F.floor(F.col("rating_ts") / SESSION_BUCKET_SECONDS).alias("bucket")
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("rating_ts")
    opens = F.coalesce(F.col("rating_ts") - F.lag("rating_ts").over(in_bucket) > gap_seconds, F.lit(True))
    placed = ratings.select("*", bucket).withColumn("opens", opens).withColumn("piece", F.max(F.when(F.col("opens"), F.col("rating_ts"))).over(in_bucket))

    by_user = Window.partitionBy("user_id").orderBy("piece")
    pieces = placed.groupBy("user_id", "piece").agg(F.max("rating_ts").alias("end"))
    starts = F.coalesce(F.col("piece") - F.lag("end").over(by_user) > gap_seconds, F.lit(True))
    chained = pieces.withColumn("starts", starts).withColumn("session", F.max(F.when(F.col("starts"), F.col("piece"))).over(by_user))
    continued = chained.where(~F.col("starts")).select("user_id", "piece", "session")

    per_film = (
        placed.join(continued, ["user_id", "piece"], "left")
        .groupBy("user_id", F.coalesce("session", "piece").alias("session_start"), "movie_id")
        .agg(F.max("rating_ts").alias("end"), F.count(F.lit(1)).alias("rows"))
    )
    return per_film.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("rows").alias("view_count"), F.count("movie_id").alias("movie_count"))


USER_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, movie_id, rating_ts,
         CASE WHEN rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) <= 1800 THEN 0 ELSE 1 END AS new
  FROM rating_log WHERE rating_ts IS NOT NULL
), s AS (
  SELECT *, SUM(new) OVER (PARTITION BY user_id ORDER BY rating_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o
)
SELECT user_id, MIN(rating_ts) AS session_start, MAX(rating_ts) AS session_end, COUNT(*) AS view_count,
       COUNT(DISTINCT movie_id) AS movie_count
FROM s GROUP BY user_id, sid
"""


def rater_monthly_cohorts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers grouped by the month of their first rating, counted per later active month.

    The log is reduced to distinct (viewer, month) pairs, at most one per viewer
    and month, before anything else.
    """
    ratings = timed(tables(spark, source).ratings)
    active = ratings.select("user_id", month_start("rating_ts").alias("active_month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "user_id", "inner")
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_month", "inner")
        .select("cohort_month", "active_month", "active_users", "cohort_size")
    )


RATER_MONTHLY_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {MONTH_SQL} AS active_month FROM rating_log WHERE rating_ts IS NOT NULL),
c AS (SELECT user_id, MIN(active_month) AS cohort_month FROM a GROUP BY user_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, a.active_month, COUNT(*) AS active_users, MAX(z.cohort_size) AS cohort_size
FROM a JOIN c ON a.user_id = c.user_id JOIN z ON c.cohort_month = z.cohort_month
GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per UTC arrival day: rows, rows more than an hour after their event, largest delay."""
    ratings = tables(spark, source).ratings
    delay = epoch_seconds("received_at") - F.col("rating_ts")
    return (
        ratings.select(arrival_date("received_at").alias("arrival_date"), delay.alias("delay_seconds"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("delay_seconds") > LATE_AFTER_SECONDS).alias("late_count"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE epoch_us(received_at) / 1000000.0 - rating_ts > 3600) AS late_count,
       MAX(epoch_us(received_at) / 1000000.0 - rating_ts) AS max_delay_seconds
FROM rating_log GROUP BY 1
"""


def movie_monthly_trend(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per catalogue film and UTC month: rows, ratings and mean rating."""
    t = tables(spark, source)
    per_month = timed(t.ratings).groupBy("movie_id", month_start("rating_ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("view_count"), F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum"))
    return known_films(per_month, t.films).select(
        "movie_id", "month_start", "view_count", "rating_count", mean().alias("avg_rating"))


MOVIE_MONTHLY_TREND_SQL = f"""
SELECT movie_id, {MONTH_SQL} AS month_start, COUNT(*) AS view_count, COUNT(rating) AS rating_count,
       AVG(rating) AS avg_rating
FROM rating_log WHERE rating_ts IS NOT NULL AND movie_id IN (SELECT movie_id FROM films) GROUP BY 1, 2
"""


def viewer_retention(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per user_id in the log: first and last UTC day with a rating, days between them,
    number of active calendar months and rating rows, for churn analysis.

    Rows are first reduced to (viewer, month) counts with first and last day, so
    the per-viewer aggregate sees at most one row per active month.
    """
    ratings = timed(tables(spark, source).ratings)
    per_month = ratings.groupBy("user_id", month_start("rating_ts").alias("month")).agg(
        F.min(event_date("rating_ts")).alias("first_day"),
        F.max(event_date("rating_ts")).alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_month.groupBy("user_id").agg(
        F.min("first_day").alias("first_date"),
        F.max("last_day").alias("last_date"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("rows").alias("view_count"),
    ).select(
        "user_id", "first_date", "last_date", F.datediff("last_date", "first_date").alias("span_days"),
        "active_months", "view_count",
    )


VIEWER_RETENTION_SQL = f"""
SELECT user_id, MIN({DAY_SQL}) AS first_date, MAX({DAY_SQL}) AS last_date,
       CAST(MAX({DAY_SQL}) - MIN({DAY_SQL}) AS INTEGER) AS span_days,
       COUNT(DISTINCT {MONTH_SQL}) AS active_months, COUNT(*) AS view_count
FROM rating_log WHERE rating_ts IS NOT NULL GROUP BY user_id
"""
