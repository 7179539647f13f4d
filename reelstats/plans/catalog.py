"""Catalogue analyses: release years, genre rows and film counts.

These read only the film table, which is small next to the rating log; each is a
projection with an explode and a grouped count, planned with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import distinct_genres, genre_tokens, release_year
from reelstats.sources.tables import Tables, tables


def film_release_years(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each film with the year taken from the final ``(YYYY)`` of its title, or NULL."""
    films = tables(spark, source).films
    return films.select("movie_id", "title", release_year("title").alias("release_year"))


FILM_RELEASE_YEARS_SQL = r"""
SELECT movie_id, title,
       CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year
FROM films
"""


def film_genre_rows(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per listed genre token of each film, with its 1-based position."""
    films = tables(spark, source).films
    return films.select("movie_id", F.posexplode(genre_tokens("genres")).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("genre_pos"), "genre"
    )


FILM_GENRE_ROWS_SQL = r"""
WITH t AS (
  SELECT movie_id, list_filter(string_split(genres, '|'), lambda x: x <> '') AS g FROM films
)
SELECT movie_id, CAST(unnest(range(1, len(g) + 1)) AS INTEGER) AS genre_pos, unnest(g) AS genre
FROM t WHERE len(g) > 0
"""


def genre_token_rows(films: DataFrame) -> DataFrame:
    """(movie_id, title, genres, release_year, genre) per listed token, repeats kept."""
    return films.select(
        "movie_id", "title", "genres", release_year("title").alias("release_year"),
        F.explode(genre_tokens("genres")).alias("genre"),
    )


def genre_counts(films: DataFrame) -> DataFrame:
    """Films per genre token, largest first, then by name."""
    return (
        genre_token_rows(films)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("genre"))
    )


GENRE_COUNTS_SQL = r"""
SELECT genre, COUNT(*) AS movie_count
FROM (SELECT unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films)
GROUP BY genre
ORDER BY movie_count DESC, genre
"""


def release_year_counts(films: DataFrame) -> DataFrame:
    """Films per release year, ascending, the NULL year last."""
    return (
        films.groupBy(release_year("title").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.asc_nulls_last("release_year"))
    )


RELEASE_YEAR_COUNTS_SQL = r"""
SELECT CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
       COUNT(*) AS movie_count
FROM films GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def movies_per_year_genre(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """(film, genre token) occurrences per release year and genre, NULL year included."""
    films = tables(spark, source).films
    return genre_token_rows(films).groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("movie_count"))


MOVIES_PER_YEAR_GENRE_SQL = r"""
SELECT CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
       genre, COUNT(*) AS movie_count
FROM (SELECT title, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films)
GROUP BY 1, 2
"""


def year_genre_counts(films: DataFrame, year: int = 2000) -> DataFrame:
    """Genre token occurrences among the films of one release year, by genre name."""
    return (
        genre_token_rows(films.where(release_year("title") == year))
        .groupBy("release_year", "genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy("genre")
    )


YEAR_GENRE_COUNTS_SQL = r"""
SELECT * FROM (
  SELECT CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
         genre, COUNT(*) AS movie_count
  FROM (SELECT title, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films)
  GROUP BY 1, 2
) WHERE release_year = 2000 ORDER BY genre
"""


def genre_cooccurrence(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Films listing both genres of each unordered genre pair (genre_a < genre_b).

    The pairs are formed inside each film's own short genre list with array
    functions, so there is no join and no shuffle before the final count.
    """
    films = tables(spark, source).films
    genres = F.array_sort(distinct_genres("genres"))
    pairs = F.flatten(
        F.transform(
            genres,
            lambda a, i: F.transform(
                F.slice(genres, i + 2, F.greatest(F.size(genres) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        films.where(F.size(genres) >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("film_count"))
    )


GENRE_COOCCURRENCE_SQL = r"""
WITH g AS (
  SELECT DISTINCT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films
)
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS film_count
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""
