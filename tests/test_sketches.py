"""Approximate queries against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from oracle import data_dir, duck_for
from reelstats.plans import approx


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_distinct_users_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck_for(folder).execute(
        "SELECT DATE '1970-01-01' + CAST(floor(rating_ts / 86400) AS INTEGER), COUNT(DISTINCT user_id) "
        "FROM rating_log WHERE rating_ts IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.approx_daily_distinct_users(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_raters_per_genre_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck_for(folder).execute("""
        WITH g AS (SELECT DISTINCT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films)
        SELECT g.genre, COUNT(DISTINCT r.user_id) FROM rating_log r JOIN g ON r.movie_id = g.movie_id GROUP BY 1
    """).fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_raters_per_genre(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_within_rank_error(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    values = {}
    for movie_id, rating in con.execute(
        "SELECT movie_id, rating FROM rating_log WHERE rating IS NOT NULL "
        "AND movie_id IN (SELECT movie_id FROM films) ORDER BY movie_id, rating"
    ).fetchall():
        values.setdefault(movie_id, []).append(rating)
    got = {r[0]: (r[1], r[2]) for r in approx.approx_median_rating_per_movie(spark, folder).collect()}
    assert set(got) == set(values)
    for movie_id, sorted_values in values.items():
        count, median = got[movie_id]
        c = len(sorted_values)
        assert count == c
        target = math.ceil(c / 2)
        allowed = {sorted_values[r - 1] for r in range(1, c + 1) if abs(r - target) <= 0.01 * c}
        assert median in allowed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_movies_by_views_within_bounds(spark, scale):
    folder = data_dir(scale)
    n = 10
    exact = dict(duck_for(folder).execute("SELECT movie_id, COUNT(*) FROM rating_log GROUP BY 1").fetchall())
    total = sum(exact.values())
    e = 0.001 * total
    nth = sorted(exact.values(), reverse=True)[n - 1]
    got = {r[0]: r[1] for r in approx.approx_top_movies_by_views(spark, folder, n).collect()}
    assert len(got) <= n
    for movie_id, count in got.items():
        assert abs(count - exact[movie_id]) <= e
        assert exact[movie_id] >= nth - 2 * e
    for movie_id, count in exact.items():
        if count > nth + 2 * e:
            assert movie_id in got
