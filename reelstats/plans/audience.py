"""Viewer analyses: age bands, occupations, postal areas and viewing histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import age_band, zip_prefix
from reelstats.operators.ranking import top_k
from reelstats.operators.relations import known_films, viewers_with_occupation
from reelstats.sources.tables import Tables, tables

AGE_BAND_SQL = """CASE WHEN age < 18 THEN 1 WHEN age < 25 THEN 18 WHEN age < 35 THEN 25 WHEN age < 45 THEN 35
 WHEN age < 50 THEN 45 WHEN age < 56 THEN 50 WHEN age >= 56 THEN 56 END"""


def viewer_age_bands(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each viewer with the band code of their age."""
    return tables(spark, source).viewers.select("user_id", "age", age_band("age").alias("age_band"))


VIEWER_AGE_BANDS_SQL = f"SELECT user_id, age, CAST({AGE_BAND_SQL} AS INTEGER) AS age_band FROM viewers"


def users_per_band(viewers: DataFrame) -> DataFrame:
    """Viewers per age band, ascending, the NULL band last."""
    return (
        viewers.groupBy(age_band("age").alias("age_band"))
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.asc_nulls_last("age_band"))
    )


def users_per_age_band(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers per age band, rated or not."""
    return users_per_band(tables(spark, source).viewers)


USERS_PER_AGE_BAND_SQL = f"""
SELECT CAST({AGE_BAND_SQL} AS INTEGER) AS age_band, COUNT(*) AS user_count
FROM viewers GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def band_user_count(viewers: DataFrame, band: int = 1) -> DataFrame:
    """One row: viewers in the band (a NULL age is in no band)."""
    return viewers.where(age_band("age") == band).agg(F.count(F.lit(1)).alias("user_count"))


def age_band_user_count(spark: SparkSession, source: "str | Tables", band: int = 1) -> DataFrame:
    """Viewers in one age band, whether or not they rated anything."""
    return band_user_count(tables(spark, source).viewers, band)


AGE_BAND_USER_COUNT_SQL = f"SELECT COUNT(*) AS user_count FROM viewers WHERE {AGE_BAND_SQL} = 1"


def users_per_gender_age_band(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers per stored gender value and age band; NULLs are groups too."""
    viewers = tables(spark, source).viewers
    return viewers.groupBy("gender", age_band("age").alias("age_band")).agg(F.count(F.lit(1)).alias("user_count"))


USERS_PER_GENDER_AGE_BAND_SQL = f"""
SELECT gender, CAST({AGE_BAND_SQL} AS INTEGER) AS age_band, COUNT(*) AS user_count
FROM viewers GROUP BY 1, 2
"""


def occupation_listing(viewers: DataFrame, occupations: DataFrame, n: int | None = None) -> DataFrame:
    """Viewers with a known occupation and its name, by occupation then viewer."""
    rows = viewers_with_occupation(viewers, occupations).select(
        "occupation_id", "user_id", "gender", "age", "zip_code", "occupation_name"
    )
    return top_k(rows, [F.col("occupation_id"), F.col("user_id")], n)


def users_with_occupation(spark: SparkSession, source: "str | Tables", n: int | None = None) -> DataFrame:
    """Every viewer whose occupation code is known, with the occupation's name."""
    t = tables(spark, source)
    return occupation_listing(t.viewers, t.occupations, n)


USERS_WITH_OCCUPATION_SQL = """
SELECT v.occupation_id, v.user_id, v.gender, v.age, v.zip_code, o.occupation_name
FROM viewers v JOIN occupation_codes o ON v.occupation_id = o.occupation_id
ORDER BY v.occupation_id, v.user_id
"""


def occupation_user_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers per occupation name, zero for names nobody holds."""
    t = tables(spark, source)
    per_code = t.viewers.groupBy("occupation_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        t.occupations.join(per_code, "occupation_id", "left")
        .groupBy("occupation_name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("user_count"))
    )


OCCUPATION_USER_COUNTS_SQL = """
SELECT o.occupation_name, CAST(COUNT(v.user_id) AS BIGINT) AS user_count
FROM occupation_codes o LEFT JOIN viewers v ON v.occupation_id = o.occupation_id
GROUP BY o.occupation_name
"""


def zip_prefix_activity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per three-digit postal prefix: viewers, viewers who rated, and their rating rows.

    The log is first reduced to one count per user_id, so the join with viewers
    handles one row per rater.
    """
    t = tables(spark, source)
    per_user = t.ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        t.viewers.select("user_id", zip_prefix("zip_code").alias("zip_prefix"))
        .join(per_user, "user_id", "left")
        .groupBy("zip_prefix")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.count("rows").alias("rater_count"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("view_count"),
        )
    )


ZIP_PREFIX_ACTIVITY_SQL = r"""
WITH r AS (SELECT user_id, COUNT(*) AS n FROM rating_log GROUP BY user_id)
SELECT CASE WHEN regexp_full_match(v.zip_code, '[0-9]{5}(-[0-9]{4})?') THEN substr(v.zip_code, 1, 3) END AS zip_prefix,
       COUNT(*) AS user_count, COUNT(r.n) AS rater_count, CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS view_count
FROM viewers v LEFT JOIN r ON v.user_id = r.user_id
GROUP BY 1
"""


def users_without_ratings(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Viewers that no rating row refers to."""
    t = tables(spark, source)
    return t.viewers.join(t.ratings.select("user_id").distinct(), "user_id", "left_anti").select(
        "user_id", "gender", "age", "occupation_id"
    )


USERS_WITHOUT_RATINGS_SQL = """
SELECT user_id, gender, age, occupation_id FROM viewers
WHERE user_id NOT IN (SELECT user_id FROM rating_log WHERE user_id IS NOT NULL)
"""


def history_rows(ratings: DataFrame, films: DataFrame, user_id: int | None) -> DataFrame:
    """Rating rows of known films (of one viewer when ``user_id`` is given) with title and genres."""
    rows = ratings if user_id is None else ratings.where(F.col("user_id") == user_id)
    return rows.select("movie_id", "user_id").join(films.select("movie_id", "title", "genres"), "movie_id", "inner")


def user_watch_count(spark: SparkSession, source: "str | Tables", user_id: int = 20) -> DataFrame:
    """One row: the viewer's rating rows of catalogue films."""
    t = tables(spark, source)
    rows = known_films(t.ratings.where(F.col("user_id") == user_id).select("movie_id"), t.films)
    return rows.agg(F.count(F.lit(1)).alias("watch_count"))


USER_WATCH_COUNT_SQL = """
SELECT COUNT(*) AS watch_count FROM rating_log r
WHERE r.user_id = 20 AND r.movie_id IN (SELECT movie_id FROM films)
"""


def watch_history_all(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every rating of a catalogue film, for all viewers, with the film's title and genres."""
    t = tables(spark, source)
    return history_rows(t.ratings, t.films, None).select("movie_id", "user_id", "title", "genres")


WATCH_HISTORY_ALL_SQL = """
SELECT r.movie_id, r.user_id, f.title, f.genres FROM rating_log r JOIN films f ON r.movie_id = f.movie_id
"""
