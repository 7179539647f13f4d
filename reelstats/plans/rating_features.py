"""What was known about a rating's film and viewer when it arrived, as features for models.

A running count along a film's or a viewer's rows would put all of them into one
task. Here rows are counted per key and stretch of arrival time first. Running sums
over the stretches give what came before each one, and only the rows inside one
stretch are put in order. Stretches are long enough for most to hold several rows,
since each of them is sent about as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.relations import mean
from reelstats.sources.tables import Tables, tables

STRETCH = 30 * 86_400_000_000  # microseconds


def with_past(rows: DataFrame, log: DataFrame, key: str, prefix: str, stretch: int = STRETCH) -> DataFrame:
    """``rows`` with the number and the total of the ratings of the same ``key`` that arrived earlier.

    ``rows`` has ``arrived`` in microseconds, and ``stretch`` is the length of time whose
    rows of one key are put in order together. Rows that arrived at the same instant
    are not in each other's past. ``log`` holds the same ratings; they are counted there,
    so that whatever ``rows`` has gained before is not worked out twice.
    """
    rows, log = (df.withColumn("stretch", F.floor(F.col("arrived") / stretch)) for df in (rows, log))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = log.groupBy(key, "stretch").agg(F.count("rating").alias("n"), F.sum("rating").alias("total")).select(
        key, "stretch", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("total_before"))
    inside = Window.partitionBy(key, "stretch").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)

    def both(before: str, here: F.Column) -> F.Column:
        return F.coalesce(F.col(before), F.lit(0)) + F.coalesce(here, F.lit(0))

    return rows.join(stretches, [key, "stretch"]).select(
        *(c for c in rows.columns if c != "stretch"), both("n_before", F.count("rating").over(inside)).alias(f"{prefix}_count"),
        both("total_before", F.sum("rating").over(inside)).alias(f"{prefix}_total"))


def rating_history_features(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every rating row with its film's and its viewer's earlier ratings, and whether the pair was rated before.

    Earlier means by arrival, so later rows never change the features of those before.
    Rows without an arrival time have no past and are in nobody's past.
    """
    log = tables(spark, source).ratings
    dated = log.where("received_at is not null").withColumn("arrived", F.unix_micros("received_at")).drop("received_at")
    first = F.min("arrived").over(Window.partitionBy("user_id", "movie_id"))
    known = dated.withColumn("rated_before", first < F.col("arrived"))
    for key, prefix in (("movie_id", "film"), ("user_id", "viewer")):
        known = with_past(known, dated, key, prefix)
    # Only now, since totals of stars take far less room in a shuffle than the many digits of a mean.
    for prefix in ("film", "viewer"):
        known = known.withColumn(f"{prefix}_avg", mean(f"{prefix}_total", f"{prefix}_count"))
    known = known.withColumn("received_at", F.timestamp_micros("arrived"))
    columns = [*log.columns, "film_count", "film_avg", "viewer_count", "viewer_avg"]
    undated = log.where("received_at is null")
    for prefix in ("film", "viewer"):
        undated = undated.withColumn(f"{prefix}_count", F.lit(0).cast("bigint")).withColumn(f"{prefix}_avg", F.lit(None).cast("double"))
    return known.select(*columns, "rated_before").unionByName(
        undated.withColumn("rated_before", F.lit(False)))


RATING_HISTORY_FEATURES_SQL = """
SELECT user_id, movie_id, rating, rating_ts, received_at,
       COUNT(rating) OVER film AS film_count, AVG(rating) OVER film AS film_avg,
       COUNT(rating) OVER viewer AS viewer_count, AVG(rating) OVER viewer AS viewer_avg,
       received_at > MIN(received_at) OVER (PARTITION BY user_id, movie_id) AS rated_before
FROM rating_log
WINDOW film AS (PARTITION BY movie_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       viewer AS (PARTITION BY user_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
