"""Top-k and ranked-per-group selection.

``top_k`` is a sort with a limit, which Spark runs as ``TakeOrderedAndProject``:
each task keeps its own best k and only those reach the final merge. ``top_k_per_group``
uses ``row_number`` with a ``rank <= n`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a group holding a large share of the
rows still sends at most n rows per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows under ``order`` (all rows, sorted, when ``n`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n inside each group under ``order``; the rank is a bigint."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("bigint")).where(F.col(rank_col) <= n)
