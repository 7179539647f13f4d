"""Each analysis against its SQL statement of the same result, run by DuckDB.

Both read the same Parquet tables: the scale-0.01 sample and the small odd copy
with NULLs, repeats and dirty keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql, data_dir
from reelstats.plans import (
    audience, catalog, rankings,
    )

CASES = {
    "film_release_years": (catalog.film_release_years, catalog.FILM_RELEASE_YEARS_SQL, False),
    "film_genre_rows": (catalog.film_genre_rows, catalog.FILM_GENRE_ROWS_SQL, False),
    "movies_per_year_genre": (catalog.movies_per_year_genre, catalog.MOVIES_PER_YEAR_GENRE_SQL, False),
    "genre_cooccurrence": (catalog.genre_cooccurrence, catalog.GENRE_COOCCURRENCE_SQL, False),
    "viewer_age_bands": (audience.viewer_age_bands, audience.VIEWER_AGE_BANDS_SQL, False),
    "users_per_age_band": (audience.users_per_age_band, audience.USERS_PER_AGE_BAND_SQL, True),
    "age_band_user_count": (audience.age_band_user_count, audience.AGE_BAND_USER_COUNT_SQL, False),
    "users_per_gender_age_band": (audience.users_per_gender_age_band, audience.USERS_PER_GENDER_AGE_BAND_SQL, False),
    "users_with_occupation": (audience.users_with_occupation, audience.USERS_WITH_OCCUPATION_SQL, True),
    "occupation_user_counts": (audience.occupation_user_counts, audience.OCCUPATION_USER_COUNTS_SQL, False),
    "zip_prefix_activity": (audience.zip_prefix_activity, audience.ZIP_PREFIX_ACTIVITY_SQL, False),
    "users_without_ratings": (audience.users_without_ratings, audience.USERS_WITHOUT_RATINGS_SQL, False),
    "user_watch_count": (audience.user_watch_count, audience.USER_WATCH_COUNT_SQL, False),
    "watch_history_all": (audience.watch_history_all, audience.WATCH_HISTORY_ALL_SQL, False),
    "top_movies_by_avg": (rankings.top_movies_by_avg, rankings.TOP_MOVIES_BY_AVG_SQL, True),
    "top_movies_by_views": (rankings.top_movies_by_views, rankings.TOP_MOVIES_BY_VIEWS_SQL, True),
    "top_movies_for_gender": (rankings.top_movies_for_gender, rankings.TOP_MOVIES_FOR_GENDER_SQL, True),
    "top_movies_by_avg_min_count": (
        rankings.top_movies_by_avg_min_count, rankings.TOP_MOVIES_BY_AVG_MIN_COUNT_SQL, True),
    "top_movies_per_gender": (rankings.top_movies_per_gender, rankings.TOP_MOVIES_PER_GENDER_SQL, False),
    "top_movies_per_age_band": (rankings.top_movies_per_age_band, rankings.TOP_MOVIES_PER_AGE_BAND_SQL, False),
    "top_movies_per_genre": (rankings.top_movies_per_genre, rankings.TOP_MOVIES_PER_GENRE_SQL, False),
    "top_movies_per_release_year": (
        rankings.top_movies_per_release_year, rankings.TOP_MOVIES_PER_RELEASE_YEAR_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    function, sql, ordered = CASES[name]
    folder = data_dir(scale)
    assert_matches_sql(function(spark, folder), folder, sql, ordered=ordered)
