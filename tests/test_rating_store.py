"""Stored results that several steps build: the audience summary, merged deliveries and the clean ratings stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from oracle import data_dir
from reelstats import schemas
from reelstats.plans import audience_summary, history, rankings, reports, stats
from reelstats.sources import storage
from reelstats.sources.tables import Tables
from reelstats.streaming.clean_ratings import CleanRatings, clean_ratings_stream


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rankings_from_the_summary_equal_those_from_the_log(spark, tmp_path, scale):
    folder, out = data_dir(scale), str(tmp_path)
    for _ in range(2):
        audience_summary.film_audience_summary(spark, folder, out_dir=out)
    for name, direct in {"top_by_avg": rankings.top_movies_by_avg, "top_by_views": rankings.top_movies_by_views,
                         "top_movies_per_gender": rankings.top_movies_per_gender, "top_movies_per_age_band": rankings.top_movies_per_age_band}.items():
        written = storage.read_published(spark, f"{out}/{name}")
        assert (written.columns, _rows(written)) == (direct(spark, folder).columns, _rows(direct(spark, folder)))


def test_reports_of_one_bundle_share_the_summary(spark, tmp_path, monkeypatch):
    built = []
    totals = audience_summary.audience_totals
    monkeypatch.setattr(audience_summary, "audience_totals", lambda *args: built.append(1) or totals(*args))
    t = Tables(spark, data_dir("odd"))
    for report in (reports.movie_rankings_report, reports.gender_favourites_report, reports.age_band_report):
        report(spark, t, out_dir=str(tmp_path))
    assert built == [1]


def _at(seconds):
    return dt.datetime(2021, 1, 1) + dt.timedelta(seconds=seconds)


@pytest.fixture()
def small(spark):
    films = spark.createDataFrame([(1, "One (2001)", "Drama"), (2, "Two (2002)", None)], schemas.FILMS)
    viewers = spark.createDataFrame([(10, "F", 25, 1, "12345"), (11, "M", 18, 2, None)], schemas.VIEWERS)
    ratings = spark.createDataFrame([(10, 1, 4.0, 100, _at(0)), (12, 1, None, 100, _at(0))], schemas.RATING_LOG)
    return Tables.from_frames(spark, films=films, viewers=viewers, rating_log=ratings)


def _delivery(spark, *lines):
    numbered = [(name, i + 1, line) for i, (name, line) in enumerate(lines)]
    return spark.createDataFrame(numbered, schemas.DAT_LINES)


GOOD = (10, 1, 4.0, 100, _at(0))
BATCHES = [
    [GOOD, GOOD, (10, 1, None, 100, _at(0)), (10, 1, 3.5, None, _at(1)), (10, 1, 3.0, None, _at(1))],
    [GOOD, (10, 1, 4.0, 100, _at(90000)), (99, 1, 4.0, 100, _at(5)), (10, 99, 4.0, 100, _at(5)), (11, 2, 5.0, 7, _at(-90000))],
    [(11, 2, 5.0, 7, _at(-90000)), (10, 1, None, 100, _at(0)), GOOD],
]
KEPT = Counter([GOOD, (10, 1, 4.0, 100, _at(90000)), (11, 2, 5.0, 7, _at(-90000))])
REASONS = Counter({"repeated_row": 4, "null_rating": 2, "invalid_rating": 1, "null_rating_ts": 1, "unknown_user": 1, "unknown_movie": 1})


def test_clean_stream_with_restarts_and_a_broken_attempt(spark, small, tmp_path, monkeypatch):
    landing, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, schemas.RATING_LOG).coalesce(1).write.parquet(f"{landing}/slice-{i}")
        if i == 1:
            with monkeypatch.context() as broken:
                broken.setattr(storage, "mark_complete", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    clean_ratings_stream(spark, f"{landing}/*/*.parquet", small.viewers, small.films, out)
        result = clean_ratings_stream(spark, f"{landing}/*/*.parquet", small.viewers, small.films, out)
    assert _rows(result) == KEPT
    assert Counter(r["reason"] for r in CleanRatings(spark, out).quarantine().collect()) == REASONS


def test_clean_stream_in_one_batch(spark, small, tmp_path):
    rows = [row for batch in BATCHES for row in batch] + [GOOD] * 2500
    spark.createDataFrame(rows, schemas.RATING_LOG).write.parquet(f"{tmp_path}/in")
    result = clean_ratings_stream(spark, f"{tmp_path}/in", small.viewers, small.films, f"{tmp_path}/out", files_per_batch=100)
    assert _rows(result) == KEPT
    assert Counter(r["reason"] for r in CleanRatings(spark, f"{tmp_path}/out").quarantine().collect()) == REASONS + Counter(repeated_row=2500)


def test_ratings_as_of_a_time(spark):
    rows = [(1, 1, 4.0, 10, _at(0)), (1, 1, 4.0, 20, _at(0)), (1, 1, None, 30, _at(0)), (1, 1, None, 30, _at(-1)), (1, 1, 2.0, 40, _at(0))]
    versions = history.rating_versions(spark.createDataFrame(rows, schemas.RATING_LOG)).persist()
    assert _rows(versions) == Counter([(1, 1, 1, 4.0, 10, 30), (1, 1, 2, None, 30, 40), (1, 1, 3, 2.0, 40, None)])
    assert [[r["rating"] for r in history.ratings_as_of(versions, t).collect()] for t in (9, 10, 29, 30, 40, 99)] == [[], [4.0], [4.0], [None], [2.0], [2.0]]


def test_drift_of_a_viewer_with_all_ratings_on_few_days(spark):
    rows = [(1, i % 7, float(i % 5), 86400 * (i // 40) + i % 40 // 2, _at(i)) for i in range(100)] + [(2, 1, 5.0, 1, _at(0)), (2, 1, 5.0, 1, _at(0))]
    ordered = sorted((r[3], r[4], r[1], r[2]) for r in rows[:100])
    first, last = (sum(r[3] for r in part) / 33 for part in (ordered[:33], ordered[67:]))
    got = {r["user_id"]: tuple(r)[1:] for r in history.drift_between_thirds(spark.createDataFrame(rows, schemas.RATING_LOG)).collect()}
    assert got == {1: (100, pytest.approx(first), pytest.approx(last), pytest.approx(last - first)), 2: (2, None, None, None)}


def test_percentiles_of_an_empty_log(spark):
    t = Tables.from_frames(spark, rating_log=spark.createDataFrame([], schemas.RATING_LOG))
    assert _rows(stats.movie_popularity_percentiles(spark, t)) == Counter([(0, None, None, None, None)])
