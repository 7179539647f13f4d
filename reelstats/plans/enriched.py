"""The wide rating table: each rating with its viewer, occupation and film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.columns import age_band, release_year
from reelstats.operators.relations import viewers_with_occupation
from reelstats.plans.audience import AGE_BAND_SQL
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

ENRICHED_COLUMNS = [
    "user_id", "movie_id", "rating", "rating_ts", "received_at", "gender", "age", "age_band",
    "occupation_id", "occupation_name", "title", "genres", "release_year",
]


def enriched_rows(t: Tables) -> DataFrame:
    """Ratings of known viewers with a known occupation, on catalogue films, widened.

    These are row-level joins of the whole log. The viewer and film sides are
    projected to what is kept and left for Spark to size: broadcast while under
    the broadcast threshold, otherwise sort-merge joined with skewed partitions
    split by adaptive execution.
    """
    people = viewers_with_occupation(t.viewers, t.occupations).select(
        "user_id", "gender", "age", age_band("age").alias("age_band"), "occupation_id", "occupation_name"
    )
    catalogue = t.films.select("movie_id", "title", "genres", release_year("title").alias("release_year"))
    return t.ratings.join(people, "user_id", "inner").join(catalogue, "movie_id", "inner").select(*ENRICHED_COLUMNS)


def enriched_ratings(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Write the wide rating table as a new table version and return it."""
    target = out_dir or storage.shared_path(spark, "tables", "enriched_ratings")
    return storage.publish_and_read(enriched_rows(tables(spark, source)), target)


ENRICHED_RATINGS_SQL = rf"""
SELECT r.user_id, r.movie_id, r.rating, r.rating_ts, r.received_at, v.gender, v.age,
       CAST({AGE_BAND_SQL.replace('age', 'v.age')} AS INTEGER) AS age_band, v.occupation_id, o.occupation_name,
       f.title, f.genres, CAST(NULLIF(regexp_extract(f.title, '\(([0-9]{{4}})\)$', 1), '') AS INTEGER) AS release_year
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id
JOIN occupation_codes o ON v.occupation_id = o.occupation_id JOIN films f ON r.movie_id = f.movie_id
"""
