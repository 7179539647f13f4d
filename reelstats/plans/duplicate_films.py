"""Films that stand in the catalogue more than once, and their ratings taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import RELEASE_YEAR_PATTERN, release_year
from reelstats.operators.relations import mean, per_movie_counts
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

TRAILING_ARTICLE = r"(?s)^(.*), (the|an|a)\z"


def comparable_name(title: str = "title") -> F.Column:
    """What is left of a title to compare: letters with their accents, and digits, in lower case.

    The year suffix goes, and a trailing article moves to the front.
    """
    name = F.lower(F.trim(F.regexp_replace(title, RELEASE_YEAR_PATTERN, "")))
    return F.regexp_replace(F.regexp_replace(name, TRAILING_ARTICLE, "$2 $1"), r"[^\p{L}\p{M}\p{Nd}]", "")


def film_works(films: DataFrame) -> DataFrame:
    """(movie_id, work_id, release_year) of films that share name and year with another; work_id is the smallest movie_id."""
    named = films.select("movie_id", comparable_name().alias("name"), release_year("title").alias("release_year")).where(
        "release_year is not null and name <> ''")
    works = named.groupBy("name", "release_year").agg(F.min("movie_id").alias("work_id"), F.count(F.lit(1)).alias("films")).where("films > 1")
    return named.join(works, ["name", "release_year"]).select("movie_id", "work_id", "release_year")


def duplicate_film_entries(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """One row per film entered more than once, with the rating totals of all its entries.

    The table of movie_id and work_id is published below ``out_dir`` as ``film_works``,
    so that other analyses can merge the entries too.
    """
    t = tables(spark, source)
    root = (out_dir or storage.shared_path(spark, "duplicate_film_entries")).rstrip("/")
    works = storage.publish_and_read(film_works(t.films), f"{root}/film_works")
    totals = works.join(per_movie_counts(t.ratings), "movie_id", "left").groupBy("work_id", "release_year").agg(
        F.count(F.lit(1)).alias("film_count"), *(F.sum(c).alias(c) for c in ("view_count", "rating_count", "rating_sum")))
    return totals.fillna(0, ["view_count", "rating_count"]).select(
        "work_id", "release_year", "film_count", "view_count", "rating_count", mean().alias("avg_rating"))


DUPLICATE_FILM_ENTRIES_SQL = r"""
WITH named AS (
  SELECT movie_id, CAST(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER) AS release_year,
         regexp_replace(regexp_replace(lower(trim(regexp_replace(title, '\([0-9]{4}\)$', ''))), '^(.*), (the|an|a)$', '\2 \1', 's'),
                        '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS name
  FROM films WHERE regexp_matches(title, '\([0-9]{4}\)$')
), works AS (
  SELECT movie_id, release_year, MIN(movie_id) OVER w AS work_id FROM named WHERE name <> ''
  WINDOW w AS (PARTITION BY name, release_year) QUALIFY COUNT(*) OVER w > 1
)
SELECT work_id, release_year, COUNT(DISTINCT w.movie_id) AS film_count, COUNT(r.movie_id) AS view_count,
       COUNT(r.rating) AS rating_count, AVG(r.rating) AS avg_rating
FROM works w LEFT JOIN rating_log r ON w.movie_id = r.movie_id GROUP BY 1, 2
"""
