"""Viewers and their ratings in a form that can be published.

Nobody may belong to a small group of people with the same gender, age band and
region. Where a group is too small, its viewers lose the region first, then
everything, and are withheld if even then too few share that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import ZIP_PATTERN, age_band
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

TRAITS = ["gender", "age_band", "zip_region"]


def zip_region(zip_code: str = "zip_code") -> F.Column:
    """First digit of a well-formed postal code, else NULL."""
    return F.when(F.col(zip_code).rlike(ZIP_PATTERN), F.substring(zip_code, 1, 1))


def _with_group_size(viewers: DataFrame, traits: list[str]) -> DataFrame:
    """``viewers`` with ``size``, the number of them that share ``traits``; NULLs are equal.

    The sizes are a table of a few combinations, so no group of viewers is gathered.
    """
    sizes = viewers.groupBy(*(F.col(c).alias(f"of_{c}") for c in traits)).agg(F.count(F.lit(1)).alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in traits]
    return viewers.join(sizes, same, "left").drop(*(f"of_{c}" for c in traits))


def generalised(viewers: DataFrame, k: int) -> DataFrame:
    """(user_id, gender, age_band, zip_region) of all viewers that can be released in groups of ``k``."""
    exact = _with_group_size(viewers.select("user_id", "gender", age_band("age").alias("age_band"), zip_region().alias("zip_region")), TRAITS)
    keeps_all = F.col("zip_region").isNotNull() & (F.col("size") >= k)
    detailed = exact.where(keeps_all).drop("size")
    others = _with_group_size(exact.where(~keeps_all).drop("size").withColumn("zip_region", F.lit(None).cast("string")), TRAITS[:2])
    coarse = others.where(F.col("size") >= k).drop("size")
    rest = others.where(F.col("size") < k).select("user_id", *(F.lit(None).cast(others.schema[c].dataType).alias(c) for c in TRAITS))
    return detailed.unionByName(coarse).unionByName(_with_group_size(rest, TRAITS).where(F.col("size") >= k).drop("size"))


def smallest_group(released: DataFrame) -> int | None:
    """Size of the smallest group of released viewers with equal traits, or None without viewers."""
    return released.groupBy(TRAITS).agg(F.count(F.lit(1)).alias("size")).agg(F.min("size")).first()[0]


def anonymised_ratings_release(spark: SparkSession, source: "str | Tables", k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Publish ``viewers`` and ``ratings`` below ``out_dir`` without user_ids; returns the viewers.

    Both tables name a viewer by the same ``release_id``. It is drawn at random, so it
    cannot be computed from a user_id, and the table that links the two is removed
    once both are written. Nothing is published if a group has fewer than ``k`` viewers.
    """
    t = tables(spark, source)
    root = (out_dir or storage.shared_path(spark, "anonymised_ratings_release")).rstrip("/")
    with storage.scratch_folder(spark) as scratch:
        generalised(t.viewers, k).withColumn("release_id", F.expr("uuid()")).write.parquet(scratch)
        keyed = spark.read.parquet(scratch)
        smallest = smallest_group(keyed)
        if smallest is not None and smallest < k:
            raise ValueError(f"a group of {smallest} viewers would be released, but {k} are required")
        views = t.ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("view_count"))
        viewers = keyed.join(views, "user_id", "left").select("release_id", *TRAITS, F.coalesce("view_count", F.lit(0)).alias("view_count"))
        ratings = t.ratings.join(keyed.select("user_id", "release_id"), "user_id").select("release_id", "movie_id", "rating", "rating_ts", "received_at")
        storage.publish(ratings, f"{root}/ratings")
        # Sorted by the random id, since the order of the source would tell viewers apart.
        return storage.publish_and_read(viewers.orderBy("release_id"), f"{root}/viewers")


GENERALISED_VIEWERS_SQL = """
WITH v AS (
  SELECT user_id, gender, CASE WHEN age < 18 THEN 1 WHEN age < 25 THEN 18 WHEN age < 35 THEN 25 WHEN age < 45 THEN 35
         WHEN age < 50 THEN 45 WHEN age < 56 THEN 50 WHEN age >= 56 THEN 56 END AS age_band,
         CASE WHEN regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN zip_code[1] END AS zip_region
  FROM viewers
), a AS (SELECT *, zip_region IS NOT NULL AND COUNT(*) OVER (PARTITION BY gender, age_band, zip_region) >= 5 AS detailed FROM v),
b AS (SELECT *, detailed OR COUNT(*) OVER (PARTITION BY detailed, gender, age_band) >= 5 AS grouped FROM a),
c AS (SELECT *, grouped OR COUNT(*) OVER (PARTITION BY grouped) >= 5 AS released FROM b)
SELECT CASE WHEN grouped THEN gender END AS gender, CASE WHEN grouped THEN age_band END AS age_band,
       CASE WHEN detailed THEN zip_region END AS zip_region, (SELECT COUNT(*) FROM rating_log r WHERE r.user_id = c.user_id) AS view_count
FROM c WHERE released
"""
