"""Sessions per viewer: gaps, far times and the SQL statement."""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql, data_dir
from reelstats.plans import activity


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(activity.user_sessions(spark, folder), folder, activity.USER_SESSIONS_SQL)


def test_times_far_in_the_future(spark):
    ratings = spark.createDataFrame([(1, 10, 10**13), (1, 11, 10**13 + 5), (1, 11, 3)], "user_id long, movie_id long, rating_ts long")
    assert sorted(tuple(r) for r in activity.bucketed_sessions(ratings, 1800).collect()) == [
        (1, 3, 3, 1, 1), (1, 10**13, 10**13 + 5, 2, 2)]


def test_gap_of_exactly_the_limit_continues(spark):
    rows = [(1, 10, 0), (1, 11, 1800), (1, 12, 3601), (1, 12, 3601), (2, 10, 5)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating_ts long")
    got = sorted(tuple(r) for r in activity.bucketed_sessions(ratings, 1800).collect())
    assert got == [(1, 0, 1800, 2, 2), (1, 3601, 3601, 2, 1), (2, 5, 5, 1, 1)]
