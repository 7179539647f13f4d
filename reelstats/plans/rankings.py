"""Film rankings: best rated, most watched and favourites per audience segment.

"Favourite" means the largest rating total, not the largest mean. Ties are broken
by the smaller movie_id so every ranking is deterministic. All of them aggregate
the rating log down to one row per film (or per segment and film) before any
join with the catalogue, so the joins see aggregated rows, never the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import distinct_genres, release_year
from reelstats.operators.ranking import top_k, top_k_per_group
from reelstats.operators.relations import known_viewers, mean, per_movie_counts, viewer_attributes
from reelstats.plans.audience import AGE_BAND_SQL
from reelstats.sources.tables import Tables, tables


def rated(ratings: DataFrame) -> DataFrame:
    """Rows that carry a rating value."""
    return ratings.where(F.col("rating").isNotNull())


def movie_means(ratings: DataFrame) -> DataFrame:
    """(movie_id, rating_sum, rating_count, avg_rating) over non-NULL ratings."""
    return (
        rated(ratings)
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count"))
    )


def top_by_avg(means: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` of per-film means (movie_id, avg_rating)."""
    return top_k(means, [F.desc("avg_rating"), F.asc("movie_id")], n).select("avg_rating", "movie_id")


def top_movies_by_avg(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """Highest mean rating per movie_id, no minimum count, unknown films included."""
    return top_by_avg(movie_means(tables(spark, source).ratings), n)


TOP_MOVIES_BY_AVG_SQL = """
SELECT AVG(rating) AS avg_rating, movie_id FROM rating_log WHERE rating IS NOT NULL
GROUP BY movie_id ORDER BY avg_rating DESC, movie_id LIMIT 10
"""


def top_by_views(views: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` of per-film row counts (movie_id, view_count), which the result calls rating_count."""
    counts = views.select(F.col("view_count").alias("rating_count"), "movie_id")
    return top_k(counts, [F.desc("rating_count"), F.asc("movie_id")], n)


def top_movies_by_views(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """Most rating rows per movie_id, whatever the rating, unknown films included."""
    return top_by_views(tables(spark, source).ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("view_count")), n)


TOP_MOVIES_BY_VIEWS_SQL = """
SELECT COUNT(*) AS rating_count, movie_id FROM rating_log
GROUP BY movie_id ORDER BY rating_count DESC, movie_id LIMIT 10
"""


def top_for_gender(ratings: DataFrame, viewers: DataFrame, gender: str = "M", n: int = 10) -> DataFrame:
    segment = known_viewers(rated(ratings), viewers.where(F.col("gender") == gender))
    totals = segment.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"))
    return top_k(totals, [F.desc("rating_sum"), F.asc("movie_id")], n).select("rating_sum", "movie_id")


def top_movies_for_gender(spark: SparkSession, source: "str | Tables", gender: str = "M", n: int = 10) -> DataFrame:
    """Largest rating totals among viewers of one exact gender value, unknown films included."""
    t = tables(spark, source)
    return top_for_gender(t.ratings, t.viewers, gender, n)


TOP_MOVIES_FOR_GENDER_SQL = """
SELECT SUM(r.rating) AS rating_sum, r.movie_id FROM rating_log r
WHERE r.rating IS NOT NULL AND r.user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
GROUP BY r.movie_id ORDER BY rating_sum DESC, r.movie_id LIMIT 10
"""


def top_movies_by_avg_min_count(
    spark: SparkSession, source: "str | Tables", min_count: int = 100, n: int = 10
) -> DataFrame:
    """Highest mean rating among catalogue films with at least ``min_count`` ratings."""
    t = tables(spark, source)
    qualified = movie_means(t.ratings).where(F.col("rating_count") >= min_count)
    rows = qualified.join(t.films.select("movie_id", "title"), "movie_id", "inner")
    return top_k(rows, [F.desc("avg_rating"), F.asc("movie_id")], n).select(
        "movie_id", "title", "avg_rating", "rating_count"
    )


TOP_MOVIES_BY_AVG_MIN_COUNT_SQL = """
SELECT f.movie_id, f.title, s.avg_rating, s.rating_count
FROM (SELECT movie_id, AVG(rating) AS avg_rating, COUNT(*) AS rating_count
      FROM rating_log WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN films f ON f.movie_id = s.movie_id
WHERE s.rating_count >= 100
ORDER BY s.avg_rating DESC, f.movie_id LIMIT 10
"""


def segment_film_totals(ratings: DataFrame, viewers: DataFrame, segment: str) -> DataFrame:
    """Per (segment value, movie_id): rating_sum and rating_count of known viewers.

    The log joins the viewer attributes row by row (the only row-level join),
    and is then reduced per (segment, movie_id).
    """
    attrs = viewer_attributes(viewers).select("user_id", segment)
    return (
        rated(ratings)
        .select("user_id", "movie_id", "rating")
        .join(attrs, "user_id", "inner")
        .groupBy(segment, "movie_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
    )


def ranked_segment(totals: DataFrame, films: DataFrame, segment: str, n: int) -> DataFrame:
    """Per segment value the ``n`` catalogue films with the largest totals (segment, movie_id, rating_sum, rating_count)."""
    named = totals.join(films.select("movie_id", "title"), "movie_id", "inner").withColumn("avg_rating", mean())
    ranked = top_k_per_group(named, [segment], [F.desc("rating_sum"), F.asc("movie_id")], n)
    return ranked.select(segment, "movie_id", "title", "rating_sum", "rating_count", "avg_rating", "rank")


def top_movies_per_gender(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """For every stored gender value, the catalogue films with the largest rating total."""
    t = tables(spark, source)
    return ranked_segment(segment_film_totals(t.ratings, t.viewers, "gender"), t.films, "gender", n)


def _ranked_segment_sql(segment_expr: str, segment: str) -> str:
    return f"""
WITH s AS (
  SELECT {segment_expr} AS {segment}, r.movie_id, f.title, SUM(r.rating) AS rating_sum, COUNT(*) AS rating_count
  FROM rating_log r JOIN viewers v ON r.user_id = v.user_id JOIN films f ON r.movie_id = f.movie_id
  WHERE r.rating IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT {segment}, movie_id, title, rating_sum, rating_count, rating_sum / rating_count AS avg_rating,
         CAST(row_number() OVER (PARTITION BY {segment} ORDER BY rating_sum DESC, movie_id) AS BIGINT) AS rank
  FROM s
) WHERE rank <= 10
"""


TOP_MOVIES_PER_GENDER_SQL = _ranked_segment_sql("v.gender", "gender")


def top_movies_per_age_band(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """For every age band (NULL included), the catalogue films with the largest rating total."""
    t = tables(spark, source)
    return ranked_segment(segment_film_totals(t.ratings, t.viewers, "age_band"), t.films, "age_band", n)


TOP_MOVIES_PER_AGE_BAND_SQL = _ranked_segment_sql(f"CAST({AGE_BAND_SQL.replace('age', 'v.age')} AS INTEGER)", "age_band")


def top_movies_per_genre(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """For every genre, the catalogue films with the largest rating total.

    Films are ranked per genre after reducing the log to one row per film, so the
    window sees (genre, film) rows only, and its partial group limit caps what a
    large genre sends to one task.
    """
    t = tables(spark, source)
    per_film = movie_means(t.ratings).join(t.films.select("movie_id", "title", "genres"), "movie_id", "inner")
    rows = per_film.select(
        F.explode(distinct_genres("genres")).alias("genre"), "movie_id", "title", "rating_sum", "rating_count"
    )
    ranked = top_k_per_group(rows, ["genre"], [F.desc("rating_sum"), F.asc("movie_id")], n)
    return ranked.select("genre", "movie_id", "title", "rating_sum", "rating_count", "rank")


TOP_MOVIES_PER_GENRE_SQL = """
WITH s AS (
  SELECT movie_id, SUM(rating) AS rating_sum, COUNT(*) AS rating_count
  FROM rating_log WHERE rating IS NOT NULL GROUP BY movie_id
), g AS (
  SELECT DISTINCT f.movie_id, f.title, unnest(list_filter(string_split(f.genres, '|'), lambda x: x <> '')) AS genre
  FROM films f
)
SELECT * FROM (
  SELECT g.genre, g.movie_id, g.title, s.rating_sum, s.rating_count,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY s.rating_sum DESC, g.movie_id) AS BIGINT) AS rank
  FROM g JOIN s ON g.movie_id = s.movie_id
) WHERE rank <= 10
"""


def top_movies_per_release_year(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """For every release year (NULL included), the catalogue films with the most rating rows."""
    t = tables(spark, source)
    per_film = per_movie_counts(t.ratings.select("movie_id", "rating")).join(
        t.films.select("movie_id", "title"), "movie_id", "inner"
    )
    rows = per_film.select(release_year("title").alias("release_year"), "movie_id", "title", "view_count")
    ranked = top_k_per_group(rows, ["release_year"], [F.desc("view_count"), F.asc("movie_id")], n)
    return ranked.select("release_year", "movie_id", "title", "view_count", "rank")


TOP_MOVIES_PER_RELEASE_YEAR_SQL = r"""
WITH s AS (SELECT movie_id, COUNT(*) AS view_count FROM rating_log GROUP BY movie_id)
SELECT * FROM (
  SELECT CAST(NULLIF(regexp_extract(f.title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
         f.movie_id, f.title, s.view_count,
         CAST(row_number() OVER (PARTITION BY CAST(NULLIF(regexp_extract(f.title, '\(([0-9]{4})\)$', 1), '') AS INTEGER)
                                 ORDER BY s.view_count DESC, f.movie_id) AS BIGINT) AS rank
  FROM films f JOIN s ON f.movie_id = s.movie_id
) WHERE rank <= 10
"""


def detailed_ranking(means: DataFrame, films: DataFrame, n: int = 10) -> DataFrame:
    """Catalogue films by mean rating with title, genres, total and count, from :func:`movie_means`."""
    rows = means.join(films.select("movie_id", "title", "genres"), "movie_id", "inner")
    return top_k(rows, [F.desc("avg_rating"), F.asc("movie_id")], n).select(
        "avg_rating", "movie_id", "title", "genres", "rating_sum", "rating_count"
    )


def segment_favourites(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame, column: str, value, n: int = 10
) -> DataFrame:
    """Catalogue films with the largest rating total among viewers whose ``column`` equals ``value``."""
    attrs = viewer_attributes(viewers)
    segment = known_viewers(rated(ratings), attrs.where(F.col(column) == value))
    totals = segment.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
    rows = totals.join(films.select("movie_id", "title"), "movie_id", "inner").withColumn("avg_rating", mean())
    return top_k(rows, [F.desc("rating_sum"), F.asc("movie_id")], n)
