"""One summary of the rating log per film and audience group, and the rankings drawn from it.

Counts and totals add up, so what is known per film, gender and age band also
answers questions per film, per gender or per age band. The log is read and joined
with the viewers once; every ranking then works on the far smaller summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k
from reelstats.operators.relations import mean, per_movie_counts, viewer_attributes
from reelstats.plans import rankings
from reelstats.plans.audience import AGE_BAND_SQL
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables


def audience_totals(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rows, ratings and rating total per (movie_id, known_viewer, gender, age_band).

    Viewers that are not in ``viewers`` have no gender and no age band; known
    viewers may lack them too.
    """
    attrs = viewer_attributes(viewers).select("user_id", "gender", "age_band", F.lit(True).alias("known"))
    placed = ratings.select("user_id", "movie_id", "rating").join(attrs, "user_id", "left")
    return per_movie_counts(placed.withColumn("known_viewer", F.coalesce("known", F.lit(False))), ("known_viewer", "gender", "age_band"))


def shared_summary(t: Tables) -> DataFrame:
    """The summary of a table bundle, computed once for all analyses that use the same bundle."""
    return t.derived("film_audience", lambda: audience_totals(t.ratings, t.viewers))


def _added_up(summary: DataFrame, *by: str) -> DataFrame:
    return summary.groupBy(*by).agg(*(F.sum(c).alias(c) for c in ("view_count", "rating_count", "rating_sum")))


def film_totals(summary: DataFrame) -> DataFrame:
    """(movie_id, view_count, rating_count, rating_sum) over all viewers."""
    return _added_up(summary, "movie_id")


def film_means(totals: DataFrame) -> DataFrame:
    """``totals`` with avg_rating, of films that have a rating."""
    return totals.where(F.col("rating_count") > 0).withColumn("avg_rating", mean())


def segment_totals(summary: DataFrame, segment: str) -> DataFrame:
    """Totals per (``segment`` value, movie_id) over the known viewers' ratings."""
    return _added_up(summary.where(F.col("known_viewer") & (F.col("rating_count") > 0)), segment, "movie_id")


def favourites(summary: DataFrame, films: DataFrame | None, column: str, value, n: int = 10) -> DataFrame:
    """The films with the largest rating total among viewers whose ``column`` equals ``value``.

    With ``films`` only catalogue films count, and their title is added.
    """
    totals = segment_totals(summary.where(F.col(column) == value), column).withColumn("avg_rating", mean())
    if films is not None:
        totals = totals.join(films.select("movie_id", "title"), "movie_id", "inner")
    return top_k(totals, [F.desc("rating_sum"), F.asc("movie_id")], n)


def film_audience_summary(spark: SparkSession, source: "str | Tables", n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write the summary and four rankings drawn from it; returns the summary.

    Outputs below ``out_dir``: ``summary``, ``top_by_avg``, ``top_by_views``,
    ``top_movies_per_gender`` and ``top_movies_per_age_band``. A rerun replaces what
    readers of each of them see.
    """
    t = tables(spark, source)
    root = (out_dir or storage.shared_path(spark, "film_audience_summary")).rstrip("/")
    summary = storage.publish_and_read(audience_totals(t.ratings, t.viewers), f"{root}/summary")
    totals = film_totals(summary)
    outputs = {
        "top_by_avg": rankings.top_by_avg(film_means(totals), n),
        "top_by_views": rankings.top_by_views(totals, n),
        "top_movies_per_gender": rankings.ranked_segment(segment_totals(summary, "gender"), t.films, "gender", n),
        "top_movies_per_age_band": rankings.ranked_segment(segment_totals(summary, "age_band"), t.films, "age_band", n),
    }
    for name, ranking in outputs.items():
        storage.publish(ranking, f"{root}/{name}")
    return summary


FILM_AUDIENCE_SUMMARY_SQL = f"""
SELECT r.movie_id, v.user_id IS NOT NULL AS known_viewer, v.gender,
       CAST({AGE_BAND_SQL.replace('age', 'v.age')} AS INTEGER) AS age_band,
       COUNT(*) AS view_count, COUNT(r.rating) AS rating_count, SUM(r.rating) AS rating_sum
FROM rating_log r LEFT JOIN viewers v ON r.user_id = v.user_id GROUP BY ALL
"""
