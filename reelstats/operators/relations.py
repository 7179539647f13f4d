"""Joins between the rating log and its dimension tables.

The rating log is the only large table, and its keys are skewed: one film holds
about a tenth of all rows and one viewer a fiftieth. The helpers therefore
aggregate the log down to its join key before joining whenever the analysis
allows it, so the join sees one row per key instead of the raw log. Where a
row-level join is unavoidable, the dimension side is left for Spark to size:
it is broadcast when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and sort-merge joined otherwise, with adaptive execution splitting the skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import age_band
from reelstats.sources import storage


def known_films(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows whose movie_id is in the catalogue."""
    return ratings.join(films.select("movie_id"), "movie_id", "left_semi")


def known_viewers(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rating rows whose user_id is a viewer."""
    return ratings.join(viewers.select("user_id"), "user_id", "left_semi")


def viewers_with_occupation(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Viewers whose occupation_id is a known code, with the occupation name."""
    return viewers.join(occupations, "occupation_id", "inner")


def viewer_attributes(viewers: DataFrame) -> DataFrame:
    """Viewer columns used for segmenting, with the derived age band."""
    return viewers.select("user_id", "gender", "age", age_band("age").alias("age_band"), "occupation_id", "zip_code")


def per_movie_counts(ratings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per movie_id (and ``by`` columns): rows, non-NULL ratings and their total.

    Partial aggregation runs before the shuffle, so a hot film costs one row per
    map task.
    """
    return ratings.groupBy("movie_id", *by).agg(
        F.count(F.lit(1)).alias("view_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def mean(total: str = "rating_sum", count: str = "rating_count") -> F.Column:
    """total / count, NULL when the count is zero."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


BROADCAST_MAX_ROWS = 2_000_000


def sized(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small``, checkpointed, and broadcast in the joins that follow when it has at most ``max_rows`` rows."""
    storage.checkpoint_root(small.sparkSession)
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small


def join_checked(big: DataFrame, small: DataFrame, on, how: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    ``small`` is checkpointed first (to the session's checkpoint folder), so it is
    computed once for both the size check and the join. Above the bound the join
    is an ordinary shuffle join.
    """
    return big.join(sized(small, max_rows), on, how)
