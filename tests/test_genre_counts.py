"""Genre counts hold a bounded part of the viewers, or of the films, in each task."""

from __future__ import annotations

import re

import pytest

from reelstats.plans import stats
from reelstats.sources.tables import Tables


@pytest.fixture(scope="module")
def small(spark):
    return Tables.from_frames(
        spark,
        rating_log=spark.createDataFrame([(u, m, 4.0) for u in range(5) for m in (1, 2)], "user_id long, movie_id long, rating double"),
        films=spark.createDataFrame([(1, "A (2000)", "Drama|Drama|War"), (2, "B (2001)", "War")], "movie_id long, title string, genres string"),
        viewers=spark.createDataFrame([(u, u % 2) for u in range(5)], "user_id long, occupation_id int"),
        occupation_codes=spark.createDataFrame([(0, "artist"), (1, "writer")], "occupation_id int, occupation_name string"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_occupations_are_not_counted_per_film(spark, small):
    views = stats.genre_views_per_occupation(spark, small)
    assert {tuple(r) for r in views.collect()} == {("artist", "Drama", 6), ("artist", "War", 6), ("writer", "Drama", 4), ("writer", "War", 4)}
    assert not re.search(r"Aggregate \[[^\]]*movie_id", plan_of(views))
