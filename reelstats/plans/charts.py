"""Films that stand out in time: weekly charts, and days with far more ratings than usual.

Both reduce the log to one row per film and day or week before any window sees it,
so a film holding a large share of the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import event_date
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.relations import known_films, mean, per_movie_counts
from reelstats.plans.activity import DAY_SQL, timed
from reelstats.plans.quality import distinct_rating_rows
from reelstats.sources.tables import Tables, tables

USUAL_DAYS = 28


def weekly_film_charts(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """The ``n`` most-watched catalogue films of every week, Monday to Sunday in UTC.

    Each place comes with the film's rank in the chart of the week before (NULL if it
    had none), its best rank so far and the number of charts it has been in.
    """
    t = tables(spark, source)
    weeks = timed(t.ratings).groupBy(F.trunc(event_date(), "week").alias("week_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("view_count"))
    places = top_k_per_group(known_films(weeks, t.films), ["week_start"], [F.desc("view_count"), F.asc("movie_id")], n)
    charts = Window.partitionBy("movie_id").orderBy("week_start")
    week_before = F.lag("week_start").over(charts) == F.date_sub("week_start", 7)
    return places.select(
        "*", F.when(week_before, F.lag("rank").over(charts)).alias("previous_rank"), F.min("rank").over(charts).alias("best_rank"),
        F.row_number().over(charts).cast("bigint").alias("chart_weeks"),
    ).join(t.films.select("movie_id", "title"), "movie_id").select(
        "week_start", "rank", "movie_id", "title", "view_count", "previous_rank", "best_rank", "chart_weeks")


WEEKLY_FILM_CHARTS_SQL = f"""
WITH weeks AS (
  SELECT CAST(date_trunc('week', {DAY_SQL}) AS DATE) AS week_start, movie_id, COUNT(*) AS view_count
  FROM rating_log WHERE rating_ts IS NOT NULL AND movie_id IN (SELECT movie_id FROM films) GROUP BY 1, 2
), places AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY view_count DESC, movie_id) AS rank
  FROM weeks QUALIFY rank <= 10
)
SELECT p.week_start, p.rank, p.movie_id, f.title, p.view_count,
       (SELECT b.rank FROM places b WHERE b.movie_id = p.movie_id AND b.week_start = p.week_start - 7) AS previous_rank,
       (SELECT MIN(b.rank) FROM places b WHERE b.movie_id = p.movie_id AND b.week_start <= p.week_start) AS best_rank,
       (SELECT COUNT(*) FROM places b WHERE b.movie_id = p.movie_id AND b.week_start <= p.week_start) AS chart_weeks
FROM places p JOIN films f ON f.movie_id = p.movie_id
"""


def rating_burst_alerts(spark: SparkSession, source: "str | Tables", min_rows: int = 5, factor: float = 5) -> DataFrame:
    """Days on which a catalogue film got at least ``factor`` times its usual number of ratings.

    Usual is the daily mean over the 28 days before, days without ratings included.
    Exact repeats count once. A film raises no alert in the 28 days after its first rating,
    nor on days with fewer than ``min_rows`` ratings.
    """
    t = tables(spark, source)
    rows = distinct_rating_rows(timed(t.ratings)).withColumn("rating_date", event_date())
    days = known_films(per_movie_counts(rows, ("rating_date",)), t.films).withColumn("day", F.unix_date("rating_date"))
    by_day = Window.partitionBy("movie_id").orderBy("day")
    before = by_day.rangeBetween(-USUAL_DAYS, -1)
    usual = days.select(
        "*", F.coalesce(F.sum("view_count").over(before), F.lit(0)).alias("usual_rows"),
        F.sum("rating_count").over(before).alias("usual_ratings"), F.sum("rating_sum").over(before).alias("usual_sum"),
        F.min("day").over(by_day).alias("first_day"))
    burst = (F.col("view_count") >= min_rows) & (F.col("view_count") * USUAL_DAYS >= F.col("usual_rows") * factor)
    return usual.where(burst & (F.col("day") - F.col("first_day") >= USUAL_DAYS)).select(
        "movie_id", "rating_date", "view_count", (F.col("usual_rows") / USUAL_DAYS).alias("usual_count"),
        mean().alias("avg_rating"), mean("usual_sum", "usual_ratings").alias("usual_avg"))


RATING_BURST_ALERTS_SQL = f"""
WITH used AS (
  SELECT DISTINCT *, {DAY_SQL} AS day FROM rating_log
  WHERE rating_ts IS NOT NULL AND movie_id IN (SELECT movie_id FROM films)
), days AS (
  SELECT movie_id, day, COUNT(*) AS view_count, AVG(rating) AS avg_rating FROM used GROUP BY movie_id, day HAVING COUNT(*) >= 5
), compared AS (
  SELECT d.movie_id, d.day AS rating_date, d.view_count, COUNT(u.movie_id) / 28.0::DOUBLE AS usual_count, d.avg_rating,
         AVG(u.rating) AS usual_avg
  FROM days d LEFT JOIN used u ON u.movie_id = d.movie_id AND u.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY d.movie_id, d.day, d.view_count, d.avg_rating
)
SELECT * FROM compared c
WHERE view_count >= 5 * usual_count AND EXISTS (SELECT 1 FROM used u WHERE u.movie_id = c.movie_id AND u.day <= c.rating_date - 28)
"""
