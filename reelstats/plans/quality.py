"""Data-quality checks, orphans, repeats and de-duplication of the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import ZIP_PATTERN, epoch_seconds, genre_tokens, is_valid_rating, release_year
from reelstats.operators.relations import join_checked
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rating_ts", "received_at"]


def _check_rows(table: str, totals: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``total`` and one column per check into rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return totals.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, bad_rows)"),
        F.col("total").alias("total_rows"),
    ).select("table_name", "check_name", F.col("bad_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def data_quality_report(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rows failing each fixed check of the rating log, viewers and films (13 rows).

    Referential checks (unknown viewer or film) use per-key counts (one row per
    user_id or movie_id) joined to the dimension, never on a row-level join.
    """
    t = tables(spark, source)
    r = t.ratings
    row_checks = r.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~is_valid_rating()).alias("invalid_rating"),
        F.count_if(F.col("rating_ts").isNull()).alias("null_rating_ts"),
        F.count_if(epoch_seconds("received_at") < F.col("rating_ts")).alias("arrived_early"),
    )
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(
        t.viewers.select("user_id", F.lit(True).alias("known")), "user_id", "left"
    )
    unknown_user = per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unknown_user")
    )
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).join(
        t.films.select("movie_id", F.lit(True).alias("known")), "movie_id", "left"
    )
    unknown_movie = per_movie.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unknown_movie")
    )
    repeats = r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_row")
    )
    v = t.viewers.join(
        t.occupations.select("occupation_id", F.lit(True).alias("known")), "occupation_id", "left"
    )
    viewer_checks = v.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("gender").isNull() | ~F.col("gender").isin("M", "F")).alias("bad_gender"),
        F.count_if(F.col("age").isNull() | (F.col("age") < 1) | (F.col("age") > 120)).alias("bad_age"),
        F.count_if(F.col("known").isNull()).alias("unknown_occupation"),
        F.count_if(F.col("zip_code").isNull() | ~F.col("zip_code").rlike(ZIP_PATTERN)).alias("bad_zip"),
    )
    film_checks = t.films.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(release_year("title").isNull()).alias("no_year"),
        F.count_if(F.coalesce(F.size(genre_tokens("genres")), F.lit(0)) == 0).alias("no_genres"),
    )
    parts = [
        _check_rows("rating_log", row_checks, ["null_rating", "invalid_rating", "null_rating_ts"]),
        _check_rows("rating_log", unknown_user, ["unknown_user"]),
        _check_rows("rating_log", unknown_movie, ["unknown_movie"]),
        _check_rows("rating_log", repeats, ["repeated_row"]),
        _check_rows("rating_log", row_checks, ["arrived_early"]),
        _check_rows("viewers", viewer_checks, ["bad_gender", "bad_age", "unknown_occupation", "bad_zip"]),
        _check_rows("films", film_checks, ["no_year", "no_genres"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


DATA_QUALITY_REPORT_SQL = r"""
WITH r AS (SELECT COUNT(*) AS total FROM rating_log),
v AS (SELECT COUNT(*) AS total FROM viewers),
f AS (SELECT COUNT(*) AS total FROM films)
SELECT 'rating_log' AS table_name, 'null_rating' AS check_name, (SELECT COUNT(*) FROM rating_log WHERE rating IS NULL) AS bad_rows, (SELECT total FROM r) AS total_rows
UNION ALL SELECT 'rating_log', 'invalid_rating', (SELECT COUNT(*) FROM rating_log WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)), (SELECT total FROM r)
UNION ALL SELECT 'rating_log', 'null_rating_ts', (SELECT COUNT(*) FROM rating_log WHERE rating_ts IS NULL), (SELECT total FROM r)
UNION ALL SELECT 'rating_log', 'unknown_user', (SELECT COUNT(*) FROM rating_log WHERE user_id NOT IN (SELECT user_id FROM viewers)), (SELECT total FROM r)
UNION ALL SELECT 'rating_log', 'unknown_movie', (SELECT COUNT(*) FROM rating_log WHERE movie_id NOT IN (SELECT movie_id FROM films)), (SELECT total FROM r)
UNION ALL SELECT 'rating_log', 'repeated_row', (SELECT total FROM r) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rating_log)), (SELECT total FROM r)
UNION ALL SELECT 'rating_log', 'arrived_early', (SELECT COUNT(*) FROM rating_log WHERE epoch_us(received_at) / 1000000.0 < rating_ts), (SELECT total FROM r)
UNION ALL SELECT 'viewers', 'bad_gender', (SELECT COUNT(*) FROM viewers WHERE gender IS NULL OR gender NOT IN ('M', 'F')), (SELECT total FROM v)
UNION ALL SELECT 'viewers', 'bad_age', (SELECT COUNT(*) FROM viewers WHERE age IS NULL OR age < 1 OR age > 120), (SELECT total FROM v)
UNION ALL SELECT 'viewers', 'unknown_occupation', (SELECT COUNT(*) FROM viewers WHERE occupation_id IS NULL OR occupation_id NOT IN (SELECT occupation_id FROM occupation_codes)), (SELECT total FROM v)
UNION ALL SELECT 'viewers', 'bad_zip', (SELECT COUNT(*) FROM viewers WHERE zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')), (SELECT total FROM v)
UNION ALL SELECT 'films', 'no_year', (SELECT COUNT(*) FROM films WHERE NOT regexp_matches(title, '\([0-9]{4}\)$')), (SELECT total FROM f)
UNION ALL SELECT 'films', 'no_genres', (SELECT COUNT(*) FROM films WHERE genres IS NULL OR len(list_filter(string_split(genres, '|'), lambda x: x <> '')) = 0), (SELECT total FROM f)
"""


def orphan_ratings(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Rating rows whose viewer or film does not exist, flagged by which one is missing.

    The unknown ids are found on the distinct ids of the log (one row per id),
    so the log itself only meets those few ids, broadcast after a check of
    their count, instead of joining every row with both dimension tables.
    """
    t = tables(spark, source)
    unknown_users = (
        t.ratings.select("user_id").distinct()
        .join(t.viewers.select("user_id"), "user_id", "left_anti")
        .select("user_id", F.lit(True).alias("unknown_user"))
    )
    unknown_movies = (
        t.ratings.select("movie_id").distinct()
        .join(t.films.select("movie_id"), "movie_id", "left_anti")
        .select("movie_id", F.lit(True).alias("unknown_movie"))
    )
    flagged = (
        join_checked(join_checked(t.ratings, unknown_users, "user_id", "left"), unknown_movies, "movie_id", "left")
        .select(
            *RATING_COLUMNS,
            F.coalesce("unknown_user", F.lit(False)).alias("unknown_user"),
            F.coalesce("unknown_movie", F.lit(False)).alias("unknown_movie"),
        )
    )
    return flagged.where(F.col("unknown_user") | F.col("unknown_movie"))


ORPHAN_RATINGS_SQL = """
SELECT r.*, v.user_id IS NULL AS unknown_user, f.movie_id IS NULL AS unknown_movie
FROM rating_log r LEFT JOIN viewers v ON r.user_id = v.user_id LEFT JOIN films f ON r.movie_id = f.movie_id
WHERE v.user_id IS NULL OR f.movie_id IS NULL
"""


def duplicate_rating_pairs(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """(viewer, film) pairs with two or more rows: rows, distinct rows, distinct ratings, time range.

    Exact repeats collapse in a first aggregate over all five columns, so the
    second aggregate per pair counts distinct rows without a distinct operator.
    """
    r = tables(spark, source).ratings
    distinct_rows = r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("user_id", "movie_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_row_count"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rating_ts").alias("first_ts"),
            F.max("rating_ts").alias("last_ts"),
        )
        .where(F.col("row_count") >= 2)
        .select("user_id", "movie_id", F.col("row_count").cast("bigint"), "distinct_row_count",
                "distinct_ratings", "first_ts", "last_ts")
    )


DUPLICATE_RATING_PAIRS_SQL = """
SELECT user_id, movie_id, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rating_log d WHERE d.user_id = r.user_id AND d.movie_id = r.movie_id)) AS distinct_row_count,
       COUNT(DISTINCT rating) AS distinct_ratings, MIN(rating_ts) AS first_ts, MAX(rating_ts) AS last_ts
FROM rating_log r GROUP BY user_id, movie_id HAVING COUNT(*) >= 2
"""


def distinct_rating_rows(ratings: DataFrame) -> DataFrame:
    """The log without exact repeats (NULLs equal to each other)."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates()


def dedup_rating_log(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Write the log without exact repeats as a new table version and return it.

    The version becomes current only once every task has committed, so readers
    never see a partial table; a rerun writes an identical version.
    """
    target = out_dir or storage.shared_path(spark, "tables", "rating_log_dedup")
    return storage.publish_and_read(distinct_rating_rows(tables(spark, source).ratings), target)


DEDUP_RATING_LOG_SQL = "SELECT DISTINCT * FROM rating_log"


def latest_rating_per_pair(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each (viewer, film) pair's latest row by event time.

    Ties go to the later arrival, then to the larger rating; NULLs count as
    smallest. A max over a struct ordered that way is an ordinary aggregate with
    partial aggregation, so a hot pair is reduced before the shuffle.
    """
    r = tables(spark, source).ratings
    best = r.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rating_ts", "received_at", "rating")).alias("best")
    )
    return best.select("user_id", "movie_id", "best.rating", "best.rating_ts", "best.received_at")


LATEST_RATING_PER_PAIR_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rating_ts, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rating_ts DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rk
  FROM rating_log
) WHERE rk = 1
"""


def unrated_movies(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Catalogue films that no rating row refers to."""
    t = tables(spark, source)
    return t.films.join(t.ratings.select("movie_id").distinct(), "movie_id", "left_anti").select("movie_id", "title")


UNRATED_MOVIES_SQL = "SELECT movie_id, title FROM films WHERE movie_id NOT IN (SELECT movie_id FROM rating_log)"
