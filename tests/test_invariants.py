"""Relations that must hold between analyses, on the odd copy of the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from reelstats.plans import audience, catalog, rankings, reports, stats
from reelstats.sources.tables import Tables


@pytest.fixture(scope="module")
def odd_tables(spark):
    return Tables(spark, data_dir("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_band_counts_add_up_to_viewers(spark, odd_tables):
    total = audience.users_per_age_band(spark, odd_tables).agg(F.sum("user_count")).first()[0]
    assert total == odd_tables.viewers.count()
    total = audience.users_per_gender_age_band(spark, odd_tables).agg(F.sum("user_count")).first()[0]
    assert total == odd_tables.viewers.count()


def test_watch_count_is_history_size(spark, odd_tables):
    for user_id in (20, 1, 61):
        count = audience.user_watch_count(spark, odd_tables, user_id=user_id).first()[0]
        assert count == reports.user_watch_history(spark, odd_tables, user_id=user_id).count()


def test_all_groups_forms_filter_to_single_forms(spark, odd_tables):
    per_gender = rankings.top_movies_per_gender(spark, odd_tables).where(F.col("gender") == "F")
    single = reports.top_movies_for_gender_detail(spark, odd_tables, gender="F")
    assert _rows(per_gender.select("movie_id", "title", "rating_sum", "rating_count", "avg_rating")) == _rows(single)
    per_band = rankings.top_movies_per_age_band(spark, odd_tables).where(F.col("age_band") == 1)
    single = reports.top_movies_for_age_band(spark, odd_tables, band=1)
    assert _rows(per_band.select("movie_id", "title", "avg_rating", "rating_sum", "rating_count")) == _rows(single)
    per_year = catalog.movies_per_year_genre(spark, odd_tables).where(F.col("release_year") == 2000)
    assert _rows(per_year) == _rows(reports.genres_in_year(spark, odd_tables, year=2000))
    name = "school student"
    per_name = stats.genre_views_per_occupation(spark, odd_tables).where(F.col("occupation_name") == name)
    assert _rows(per_name) == _rows(reports.genre_views_for_occupation(spark, odd_tables, name=name))
    history = audience.watch_history_all(spark, odd_tables).where(F.col("user_id") == 20)
    assert _rows(history) == _rows(reports.user_watch_history(spark, odd_tables, user_id=20))


@pytest.mark.parametrize("name", ["genre_rating_stats", "user_top_genre", "movie_rating_stats", "user_genre_profile"])
def test_results_do_not_depend_on_partitioning(spark, odd_tables, name):
    function = getattr(stats, name)
    shuffled = Tables.from_frames(
        spark, rating_log=odd_tables.ratings.repartition(13, "rating_ts"), viewers=odd_tables.viewers,
        films=odd_tables.films.repartition(3), occupation_codes=odd_tables.occupations,
    )
    assert _rows(function(spark, odd_tables)) == _rows(function(spark, shuffled))
