"""The anonymised release, films entered twice, and the model of returning viewers."""

from __future__ import annotations

from collections import Counter

import pytest

from oracle import data_dir, duck_for
from reelstats import schemas
from reelstats.plans import anonymised, duplicate_films, viewer_return
from reelstats.sources import storage
from reelstats.sources.tables import Tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_matches_sql_and_hides_viewers(spark, tmp_path, scale):
    folder = data_dir(scale)
    released = anonymised.anonymised_ratings_release(spark, folder, out_dir=str(tmp_path))
    assert _rows(released.drop("release_id")) == Counter(duck_for(folder).execute(anonymised.GENERALISED_VIEWERS_SQL).fetchall())
    ids = {r["release_id"]: r["view_count"] for r in released.collect()}
    assert len(ids) == released.count()
    ratings = storage.read_published(spark, f"{tmp_path}/ratings")
    assert "user_id" not in ratings.columns
    assert {r["release_id"]: r["count"] for r in ratings.groupBy("release_id").count().collect()} == {i: n for i, n in ids.items() if n}
    assert storage.list_outputs(spark, storage.shared_path(spark, "scratch")) == []


def test_too_small_rest_is_withheld(spark):
    people = [(i, "F", 25, 1, "12345") for i in range(5)] + [(5, "M", 25, 1, "12345"), (6, None, None, None, None)]
    viewers = spark.createDataFrame(people, schemas.VIEWERS)
    assert {r["user_id"] for r in anonymised.generalised(viewers, 5).collect()} == set(range(5))
    assert anonymised.generalised(viewers, 2).where("gender is null").count() == 2


def test_names_that_differ_in_form_only(spark):
    titles = ["Harbor, The (1999)", "THE HARBOR!  (1999)", "The Harbör (1999)", "The Harbor (2000)", "theharbor(1999)", "??? (1999)", "!! (1999)",
              "The Harbor", "A Día (2001)", "día, A (2001)"]
    films = spark.createDataFrame([(i, title, None) for i, title in enumerate(titles)], schemas.FILMS)
    assert _rows(duplicate_films.film_works(films).select("movie_id", "work_id")) == Counter([(0, 0), (1, 0), (4, 0), (8, 8), (9, 8)])


def test_returning_viewers_rank_higher(spark, tmp_path):
    folder = data_dir("sf0.1")
    found = {r[0]: r[1] for r in viewer_return.viewer_return_model(spark, folder, out_dir=str(tmp_path)).collect()}
    con = duck_for(folder)
    known = "FROM rating_log WHERE rating_ts IS NOT NULL AND user_id IN (SELECT user_id FROM viewers)"
    cut = con.execute(f"SELECT MAX(rating_ts) - 604800 {known}").fetchone()[0]
    before = {r[0] for r in con.execute(f"SELECT DISTINCT user_id {known} AND rating_ts <= {cut}").fetchall()}
    after = {r[0] for r in con.execute(f"SELECT DISTINCT user_id {known} AND rating_ts > {cut}").fetchall()}
    assert set(found) == before
    yes, no = [p for u, p in found.items() if u in after], [p for u, p in found.items() if u not in after]
    right = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))
    assert right >= 0.65
    assert abs(sum(found.values()) / len(found) - len(yes) / len(found)) < 0.15
    assert viewer_return.latest_return_model(spark, str(tmp_path)).stages[-1].numFeatures == len(viewer_return.MEASURES)


def test_rows_after_the_cut_off_change_nothing(spark):
    week = viewer_return.WEEK_SECONDS
    viewers = spark.createDataFrame([(u, "F", 25, 1, None) for u in range(6)], schemas.VIEWERS)
    past = [(u, 1, 4.0, week * w + u, None) for u in range(6) for w in range(20) if (w * (u + 1)) % 7]
    results = []
    for extra in ([], [(u, 2, 1.0, week * 20 + 5, None) for u in range(1, 6)]):
        log = spark.createDataFrame([*past, (0, 1, 4.0, week * 21, None), *extra], schemas.RATING_LOG)
        df = viewer_return.viewer_return_model(spark, Tables.from_frames(spark, viewers=viewers, rating_log=log))
        results.append({r[0]: round(r[1], 9) for r in df.collect()})
    assert results[0] == results[1] and len(results[0]) == 6
