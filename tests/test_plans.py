"""Physical plans: filters reach the scan, top-k is a bounded sort, no Python in the row path."""

from __future__ import annotations

import pytest

from oracle import data_dir
from reelstats.plans import activity, audience, catalog, ingest, quality, rankings, stats


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_top_k_is_a_bounded_sort(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(rankings.top_movies_by_avg(spark, folder))
    assert "TakeOrderedAndProject" in plan_of(rankings.top_movies_by_views(spark, folder))


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = plan_of(rankings.top_movies_per_genre(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark, folder):
    assert "EqualTo(user_id,20)" in plan_of(audience.user_watch_count(spark, folder))
    assert "EqualTo(gender,M)" in plan_of(rankings.top_movies_for_gender(spark, folder))
    assert "StringStartsWith(file_name,ratings/)" in plan_of(ingest.parse_rating_lines(spark, folder))


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(rankings.top_movies_by_views(spark, folder))
    assert "ReadSchema: struct<movie_id:bigint>" in plan


@pytest.mark.parametrize("query", [
    rankings.top_movies_per_gender, stats.genre_rating_stats, activity.user_sessions, quality.data_quality_report,
    catalog.genre_cooccurrence, ingest.quarantine_malformed_lines, stats.user_genre_profile,
])
def test_no_python_in_the_row_path(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_orphans_meet_only_the_checked_unknown_ids(spark, folder):
    plan = plan_of(quality.orphan_ratings(spark, folder))
    assert plan.count("BroadcastHashJoin") >= 2
