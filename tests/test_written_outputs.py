"""Written outputs: the ingest tables and the reports' side outputs."""

from __future__ import annotations

import pytest

from oracle import data_dir
from reelstats.plans import audience, ingest, rankings, reports
from reelstats.sources import storage
from reelstats.sources.tables import Tables


@pytest.fixture(scope="module")
def sample_tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_writes_typed_tables_and_quarantine(spark, sample_tables, tmp_path):
    out = str(tmp_path / "ingest")
    summary = {r["file_name"]: r for r in ingest.ingest_dat_files(spark, sample_tables, out_dir=out).collect()}
    ratings = storage.read_published(spark, f"{out}/ratings")
    assert _rows(ratings) == _rows(ingest.parse_rating_lines(spark, sample_tables))
    assert dict(ratings.dtypes) == {"file_name": "string", "line_no": "bigint", "user_id": "bigint",
                                    "movie_id": "bigint", "rating": "double", "rating_ts": "bigint"}
    quarantine = storage.read_published(spark, f"{out}/quarantine")
    assert _rows(quarantine) == _rows(ingest.quarantine_malformed_lines(spark, sample_tables))
    for row in summary.values():
        assert row["line_count"] == row["blank_count"] + row["record_count"] + row["malformed_count"]
    assert sum(r["malformed_count"] for r in summary.values()) == quarantine.count()
    before = {name: _rows(storage.read_published(spark, f"{out}/{name}")) for name in ("ratings", "users", "quarantine")}
    ingest.ingest_dat_files(spark, sample_tables, out_dir=out)
    after = {name: _rows(storage.read_published(spark, f"{out}/{name}")) for name in ("ratings", "users", "quarantine")}
    assert before == after


def test_report_side_outputs(spark, sample_tables, tmp_path):
    out = str(tmp_path / "reports")
    reports.gender_favourites_report(spark, sample_tables, out_dir=out)
    male = storage.read_published(spark, f"{out}/gender_favourites_report/top_for_male")
    assert _rows(male) == _rows(rankings.top_movies_for_gender(spark, sample_tables, gender="M"))
    reports.age_band_report(spark, sample_tables, out_dir=out)
    bands = storage.read_published(spark, f"{out}/age_band_report/users_per_band")
    assert _rows(bands) == _rows(audience.users_per_age_band(spark, sample_tables))
    count = storage.read_published(spark, f"{out}/age_band_report/band_user_count")
    assert _rows(count) == _rows(audience.age_band_user_count(spark, sample_tables))
    reports.movie_rankings_report(spark, sample_tables, out_dir=out)
    by_views = storage.read_published(spark, f"{out}/movie_rankings_report/top_by_views")
    assert _rows(by_views) == _rows(rankings.top_movies_by_views(spark, sample_tables))
    reports.viewing_history_report(spark, sample_tables, out_dir=out)
    watch = storage.read_published(spark, f"{out}/viewing_history_report/watch_count")
    assert _rows(watch) == _rows(audience.user_watch_count(spark, sample_tables))
    reports.table_sizes_report(spark, sample_tables, out_dir=out)
    listing = storage.read_published(spark, f"{out}/table_sizes_report/users_with_occupation")
    assert _rows(listing) == _rows(audience.users_with_occupation(spark, sample_tables))


def test_reports_entry_counts_every_output(spark, sample_tables, tmp_path):
    out = str(tmp_path / "all")
    listed = {(r["report"], r["output"]): r["row_count"] for r in reports.reports_entry(spark, sample_tables, out_dir=out).collect()}
    assert len(listed) == 16
    for (report, output), count in listed.items():
        assert storage.read_published(spark, f"{out}/{report}/{output}").count() == count
    again = {(r["report"], r["output"]): r["row_count"] for r in reports.reports_entry(spark, sample_tables, out_dir=out).collect()}
    assert again == listed
