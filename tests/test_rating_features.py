"""Features of earlier ratings work out each step once."""

from __future__ import annotations

from reelstats.plans.rating_features import rating_history_features
from reelstats.sources.tables import Tables


def test_film_features_are_not_worked_out_again_for_viewers(spark):
    log = spark.sql("""
        SELECT user_id, movie_id, rating, 0L AS rating_ts, timestamp_seconds(days * 86400) AS received_at
        FROM VALUES (1L, 5L, 4D, 0), (2L, 5L, 2D, 10), (1L, 5L, NULL, 70), (1L, 6L, 1D, 70), (1L, 6L, 1D, NULL)
        AS t (user_id, movie_id, rating, days)""")
    found = rating_history_features(spark, Tables.from_frames(spark, rating_log=log))
    assert {(r.user_id, r.movie_id, r.rating, r.film_count, r.film_avg, r.viewer_count, r.viewer_avg, r.rated_before) for r in found.collect()} == {
        (1, 5, 4.0, 0, None, 0, None, False), (2, 5, 2.0, 1, 4.0, 0, None, False), (1, 5, None, 2, 3.0, 1, 4.0, True),
        (1, 6, 1.0, 0, None, 1, 4.0, False), (1, 6, 1.0, 0, None, 0, None, False)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2


def test_means_are_not_carried_through_the_shuffles(spark):
    log = spark.sql("SELECT 1L AS user_id, 5L AS movie_id, 4D AS rating, 0L AS rating_ts, timestamp_seconds(id * 86400) AS received_at FROM range(3)")
    found = rating_history_features(spark, Tables.from_frames(spark, rating_log=log))
    above, below = found._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)
    assert "film_avg" in above and "film_avg" not in below
    assert sorted((r.film_count, r.film_avg, r.viewer_avg) for r in found.collect() if r.film_count) == [(1, 4.0, 4.0), (2, 4.0, 4.0)]
