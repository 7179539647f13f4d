"""Rating statistics per film, viewer, genre, occupation and release year.

The recurring plan shape: reduce the rating log to its join key first (per film,
per viewer, or per segment and film), with partial aggregation before the
shuffle, then join the small aggregated table to the dimension tables and explode
genres on the aggregate, so an explode never multiplies the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import distinct_genres, genre_tokens, release_year
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.relations import join_checked, mean, per_movie_counts, viewer_attributes, viewers_with_occupation
from reelstats.plans.audience import AGE_BAND_SQL
from reelstats.sources.tables import Tables, tables

ROWS_PER_TASK = 1_000_000

GENRES_SQL = "list_filter(string_split(genres, '|'), lambda x: x <> '')"
YEAR_SQL = r"CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER)"


def movie_rating_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per movie_id in the log: rows, ratings, total, mean, distinct raters, time range, catalogue flag."""
    t = tables(spark, source)
    per_movie = t.ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"),
    )
    catalogue = t.films.select("movie_id", F.lit(True).alias("in_catalogue"))
    return per_movie.join(catalogue, "movie_id", "left").select(
        "movie_id", "view_count", "rating_count", "rating_sum", mean().alias("avg_rating"),
        "distinct_users", "first_ts", "last_ts", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, COUNT(*) AS view_count, COUNT(rating) AS rating_count, SUM(rating) AS rating_sum,
       AVG(rating) AS avg_rating, COUNT(DISTINCT user_id) AS distinct_users,
       MIN(rating_ts) AS first_ts, MAX(rating_ts) AS last_ts,
       r.movie_id IN (SELECT movie_id FROM films) AS in_catalogue
FROM rating_log r GROUP BY r.movie_id
"""


def user_rating_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per user_id in the log: rows, ratings, mean, distinct films, time range, viewer flag."""
    t = tables(spark, source)
    per_user = t.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"),
    )
    known = t.viewers.select("user_id", F.lit(True).alias("in_viewers"))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "view_count", "rating_count", mean().alias("avg_rating"), "distinct_movies",
        "first_ts", "last_ts", F.coalesce("in_viewers", F.lit(False)).alias("in_viewers"),
    )


USER_RATING_STATS_SQL = """
SELECT r.user_id, COUNT(*) AS view_count, COUNT(rating) AS rating_count, AVG(rating) AS avg_rating,
       COUNT(DISTINCT movie_id) AS distinct_movies, MIN(rating_ts) AS first_ts, MAX(rating_ts) AS last_ts,
       r.user_id IN (SELECT user_id FROM viewers) AS in_viewers
FROM rating_log r GROUP BY r.user_id
"""


def genre_rating_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per genre of catalogue films: rows, ratings, total, mean, distinct films and viewers.

    Totals come from one aggregate row per film, multiplied by the film's few
    genres; a film with rows counts once per genre, so no distinct aggregate is
    needed for films. Distinct viewers are counted on one row per (genre, viewer).
    """
    t = tables(spark, source)
    film_genres = t.films.select("movie_id", F.explode(distinct_genres("genres")).alias("genre"))
    totals = (
        per_movie_counts(t.ratings)
        .join(film_genres, "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.count(F.lit(1)).alias("movie_count"),
        )
    )
    viewers = user_genre_views(t.ratings, t.films).groupBy("genre").agg(F.count("user_id").alias("user_count"))
    return totals.join(viewers, "genre", "inner").select(
        "genre", "view_count", "rating_count", "rating_sum", mean().alias("avg_rating"), "movie_count", "user_count"
    )


GENRE_RATING_STATS_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({GENRES_SQL}) AS genre FROM films)
SELECT g.genre, COUNT(*) AS view_count, COUNT(r.rating) AS rating_count, SUM(r.rating) AS rating_sum,
       AVG(r.rating) AS avg_rating, COUNT(DISTINCT r.movie_id) AS movie_count, COUNT(DISTINCT r.user_id) AS user_count
FROM rating_log r JOIN g ON r.movie_id = g.movie_id
GROUP BY g.genre
"""


def occupation_rating_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per occupation name: viewers who rated, rows, ratings and mean rating.

    The log is reduced to one row per user_id before it meets the viewers, so a
    viewer counts once per name without a distinct aggregate.
    """
    t = tables(spark, source)
    per_user = t.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("view_count"), F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    named = viewers_with_occupation(t.viewers.select("user_id", "occupation_id"), t.occupations)
    return (
        per_user.join(named, "user_id", "inner")
        .groupBy("occupation_name")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.sum("view_count").alias("view_count"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .select("occupation_name", "user_count", "view_count", "rating_count", mean().alias("avg_rating"))
    )


OCCUPATION_RATING_STATS_SQL = """
SELECT o.occupation_name, COUNT(DISTINCT r.user_id) AS user_count, COUNT(*) AS view_count,
       COUNT(r.rating) AS rating_count, AVG(r.rating) AS avg_rating
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id JOIN occupation_codes o ON v.occupation_id = o.occupation_id
GROUP BY o.occupation_name
"""


def release_year_rating_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per release year of catalogue films (NULL included): films rated, rows, ratings and mean."""
    t = tables(spark, source)
    per_film = per_movie_counts(t.ratings).join(t.films.select("movie_id", "title"), "movie_id", "inner")
    return (
        per_film.groupBy(release_year("title").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("view_count").alias("view_count"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .select("release_year", "movie_count", "view_count", "rating_count", mean().alias("avg_rating"))
    )


RELEASE_YEAR_RATING_STATS_SQL = f"""
SELECT {YEAR_SQL} AS release_year, COUNT(DISTINCT r.movie_id) AS movie_count, COUNT(*) AS view_count,
       COUNT(r.rating) AS rating_count, AVG(r.rating) AS avg_rating
FROM rating_log r JOIN films f ON r.movie_id = f.movie_id
GROUP BY 1
"""


def segment_genre_views(ratings: DataFrame, viewers: DataFrame, films: DataFrame, segment: str) -> DataFrame:
    """Rows per (viewer segment, distinct film genre) for known viewers and films."""
    attrs = viewer_attributes(viewers).select("user_id", segment)
    per_film = ratings.select("user_id", "movie_id").join(attrs, "user_id", "inner").groupBy(segment, "movie_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_film.join(films.select("movie_id", "genres"), "movie_id", "inner")
        .select(segment, "n", F.explode(distinct_genres("genres")).alias("genre"))
        .groupBy(segment, "genre")
        .agg(F.sum("n").alias("view_count"))
    )


def genre_views_by_gender(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rows per stored gender value and film genre."""
    t = tables(spark, source)
    return segment_genre_views(t.ratings, t.viewers, t.films, "gender")


def _segment_genre_sql(segment_expr: str, segment: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({GENRES_SQL}) AS genre FROM films)
SELECT {segment_expr} AS {segment}, g.genre, COUNT(*) AS view_count
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id JOIN g ON r.movie_id = g.movie_id
GROUP BY 1, 2
"""


GENRE_VIEWS_BY_GENDER_SQL = _segment_genre_sql("v.gender", "gender")


def genre_views_by_age_band(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rows per viewer age band (NULL included) and film genre."""
    t = tables(spark, source)
    return segment_genre_views(t.ratings, t.viewers, t.films, "age_band")


GENRE_VIEWS_BY_AGE_BAND_SQL = _segment_genre_sql(f"CAST({AGE_BAND_SQL.replace('age', 'v.age')} AS INTEGER)", "age_band")


def occupation_genre_views(ratings: DataFrame, viewers: DataFrame, films: DataFrame, occupations: DataFrame) -> DataFrame:
    """Views per (occupation name, genre token): one per (row, listed token), repeats kept.

    The log is reduced per (occupation name, list of genres) before the explode. There
    are few such lists however many films there are, so the counts stay small in memory.
    """
    named = viewers_with_occupation(viewers.select("user_id", "occupation_id"), occupations).select(
        "user_id", "occupation_name"
    )
    rows = join_checked(ratings.select("user_id", "movie_id"), films.select("movie_id", "genres"), "movie_id", "inner")
    per_list = join_checked(rows, named, "user_id", "inner").groupBy("occupation_name", "genres").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_list.select("occupation_name", "n", F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("occupation_name", "genre")
        .agg(F.sum("n").alias("view_count"))
    )


def genre_views_per_occupation(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rows per occupation name and genre token, for all occupations."""
    t = tables(spark, source)
    return occupation_genre_views(t.ratings, t.viewers, t.films, t.occupations)


GENRE_VIEWS_PER_OCCUPATION_SQL = f"""
SELECT o.occupation_name, unnest({GENRES_SQL.replace('genres', 'f.genres')}) AS genre, r.user_id
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id
JOIN occupation_codes o ON v.occupation_id = o.occupation_id JOIN films f ON r.movie_id = f.movie_id
"""
GENRE_VIEWS_PER_OCCUPATION_SQL = (
    "SELECT occupation_name, genre, COUNT(*) AS view_count FROM (" + GENRE_VIEWS_PER_OCCUPATION_SQL + ") GROUP BY 1, 2"
)


def user_genre_views(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rows per (user_id, distinct genre) over catalogue films.

    A viewer's rows are brought together first, a bounded number of rows to a task, so
    that no task has to hold the counts of more viewers than that, however long the log is.
    """
    rows = ratings.select("user_id", "movie_id")
    by_user = rows.repartition(max(1, rows.count() // ROWS_PER_TASK), "user_id")
    genres = films.select("movie_id", distinct_genres("genres").alias("genres"))
    return (
        join_checked(by_user, genres, "movie_id", "inner")
        .select("user_id", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def user_genre_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each viewer's share of rating rows per genre; a viewer's shares add up to 1.

    The share's denominator is a window over one user's genre rows, which are at
    most one per genre name.
    """
    t = tables(spark, source)
    views = user_genre_views(t.ratings, t.films)
    total = F.sum("view_count").over(Window.partitionBy("user_id"))
    return views.select("user_id", "genre", "view_count", (F.col("view_count") / total).alias("share"))


USER_GENRE_PROFILE_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({GENRES_SQL}) AS genre FROM films),
v AS (SELECT r.user_id, g.genre, COUNT(*) AS view_count FROM rating_log r JOIN g ON r.movie_id = g.movie_id GROUP BY 1, 2)
SELECT user_id, genre, view_count, view_count / SUM(view_count) OVER (PARTITION BY user_id) AS share FROM v
"""


def user_top_genre(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each viewer's most-watched genre, ties by the smallest name."""
    t = tables(spark, source)
    views = user_genre_views(t.ratings, t.films)
    best = top_k_per_group(views, ["user_id"], [F.desc("view_count"), F.asc("genre")], 1)
    return best.select("user_id", "genre", "view_count")


USER_TOP_GENRE_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({GENRES_SQL}) AS genre FROM films),
v AS (SELECT r.user_id, g.genre, COUNT(*) AS view_count FROM rating_log r JOIN g ON r.movie_id = g.movie_id GROUP BY 1, 2)
SELECT user_id, genre, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY view_count DESC, genre) AS rk FROM v
) WHERE rk = 1
"""


def gender_rating_gap(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per catalogue film rated by both men and women: counts, means and the gap."""
    t = tables(spark, source)
    sexes = t.viewers.where(F.col("gender").isin("M", "F")).select("user_id", "gender")
    per_film = (
        t.ratings.where(F.col("rating").isNotNull())
        .select("user_id", "movie_id", "rating")
        .join(sexes, "user_id", "inner")
        .groupBy("movie_id")
        .agg(
            F.count_if(F.col("gender") == "M").alias("m_count"),
            F.count_if(F.col("gender") == "F").alias("f_count"),
            F.avg(F.when(F.col("gender") == "M", F.col("rating"))).alias("m_avg"),
            F.avg(F.when(F.col("gender") == "F", F.col("rating"))).alias("f_avg"),
        )
        .where((F.col("m_count") >= 1) & (F.col("f_count") >= 1))
    )
    return per_film.join(t.films.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", "m_count", "f_count", "m_avg", "f_avg", (F.col("m_avg") - F.col("f_avg")).alias("gap")
    )


GENDER_RATING_GAP_SQL = """
SELECT r.movie_id, COUNT(*) FILTER (WHERE v.gender = 'M') AS m_count, COUNT(*) FILTER (WHERE v.gender = 'F') AS f_count,
       AVG(r.rating) FILTER (WHERE v.gender = 'M') AS m_avg, AVG(r.rating) FILTER (WHERE v.gender = 'F') AS f_avg,
       AVG(r.rating) FILTER (WHERE v.gender = 'M') - AVG(r.rating) FILTER (WHERE v.gender = 'F') AS gap
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id
WHERE r.rating IS NOT NULL AND v.gender IN ('M', 'F') AND r.movie_id IN (SELECT movie_id FROM films)
GROUP BY r.movie_id
HAVING COUNT(*) FILTER (WHERE v.gender = 'M') >= 1 AND COUNT(*) FILTER (WHERE v.gender = 'F') >= 1
"""


def rating_value_histogram(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rows per stored rating value (NULL its own value) and their share of all rows.

    The total comes from a window over the aggregated histogram, which holds one
    row per distinct value.
    """
    ratings = tables(spark, source).ratings
    histogram = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return histogram.select("rating", "row_count", (F.col("row_count") / total).alias("share"))


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS row_count, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM rating_log GROUP BY rating
"""


def movie_popularity_percentiles(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Nearest-rank 50th, 90th and 99th percentiles and maximum of rows per movie_id.

    Per-film counts are reduced to a histogram of count values (at most about
    sqrt(2 * rows) distinct values), whose running total picks each percentile
    exactly with integer arithmetic.
    """
    ratings = tables(spark, source).ratings
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("v"))
    histogram = per_movie.groupBy("v").agg(F.count(F.lit(1)).alias("movies"))
    running = histogram.select(
        "v",
        F.sum("movies").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("movies").over(Window.partitionBy()).alias("total"),
    )

    def nearest_rank(p: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("v")))

    return running.agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("movie_count"),
        nearest_rank(50).alias("p50"),
        nearest_rank(90).alias("p90"),
        nearest_rank(99).alias("p99"),
        F.max("v").alias("max_views"),
    )


MOVIE_POPULARITY_PERCENTILES_SQL = """
WITH c AS (SELECT movie_id, COUNT(*) AS v FROM rating_log GROUP BY movie_id),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, COUNT(*) OVER () AS total FROM c)
SELECT CAST(COALESCE(MAX(total), 0) AS BIGINT) AS movie_count,
       MIN(v) FILTER (WHERE rn * 100 >= total * 50) AS p50,
       MIN(v) FILTER (WHERE rn * 100 >= total * 90) AS p90,
       MIN(v) FILTER (WHERE rn * 100 >= total * 99) AS p99,
       MAX(v) AS max_views
FROM r
"""


def genre_monthly_trend(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per genre of catalogue films and UTC month of the event: rating rows and mean rating.

    The log is reduced per (film, month) before the genre explode.
    """
    from reelstats.functions.columns import month_start

    t = tables(spark, source)
    timed = t.ratings.where(F.col("rating_ts").isNotNull()).withColumn("month_start", month_start("rating_ts"))
    per_film = per_movie_counts(timed, by=("month_start",))
    return (
        per_film.join(t.films.select("movie_id", "genres"), "movie_id", "inner")
        .select("month_start", "view_count", "rating_count", "rating_sum", F.explode(distinct_genres("genres")).alias("genre"))
        .groupBy("genre", "month_start")
        .agg(F.sum("view_count").alias("view_count"), F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))
        .select("genre", "month_start", "view_count", "rating_count", mean().alias("avg_rating"))
    )


GENRE_MONTHLY_TREND_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({GENRES_SQL}) AS genre FROM films)
SELECT g.genre, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(r.rating_ts / 86400) AS INTEGER)) AS DATE) AS month_start,
       COUNT(*) AS view_count, COUNT(r.rating) AS rating_count, AVG(r.rating) AS avg_rating
FROM rating_log r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating_ts IS NOT NULL
GROUP BY 1, 2
"""

STARS = [1, 2, 3, 4, 5]


def film_rating_distribution(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per catalogue film with rows: rows per star value 1-5, other non-NULL values, and NULL ratings."""
    t = tables(spark, source)
    per_film = t.ratings.groupBy("movie_id").agg(
        *[F.count_if(F.col("rating") == float(star)).alias(f"stars_{star}") for star in STARS],
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").isin([float(s) for s in STARS])).alias("other_values"),
        F.count_if(F.col("rating").isNull()).alias("null_ratings"),
    )
    return per_film.join(t.films.select("movie_id"), "movie_id", "left_semi")


FILM_RATING_DISTRIBUTION_SQL = """
SELECT movie_id, """ + ", ".join(f"COUNT(*) FILTER (WHERE rating = {s}) AS stars_{s}" for s in STARS) + """,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) AS other_values,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_ratings
FROM rating_log WHERE movie_id IN (SELECT movie_id FROM films) GROUP BY movie_id
"""


def occupation_age_band_matrix(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers per occupation name and age band (NULL band included), for audience composition."""
    from reelstats.functions.columns import age_band

    t = tables(spark, source)
    named = viewers_with_occupation(t.viewers.select("user_id", "age", "occupation_id"), t.occupations)
    return named.groupBy("occupation_name", age_band("age").alias("age_band")).agg(F.count(F.lit(1)).alias("user_count"))


OCCUPATION_AGE_BAND_MATRIX_SQL = f"""
SELECT o.occupation_name, CAST({AGE_BAND_SQL.replace('age', 'v.age')} AS INTEGER) AS age_band, COUNT(*) AS user_count
FROM viewers v JOIN occupation_codes o ON v.occupation_id = o.occupation_id
GROUP BY 1, 2
"""
