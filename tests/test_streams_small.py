"""Streaming jobs on small landing folders built by the test, odd rows included."""

from __future__ import annotations

import datetime as dt

from reelstats import schemas
from reelstats.streaming import clean_ratings

T0 = 1_600_000_000
HOUR = T0 - T0 % 3600


def _at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc).replace(tzinfo=None)


def _land(spark, folder, batches):
    """Write each batch of (user_id, movie_id, rating, rating_ts, received_seconds) rows as its own file."""
    for i, rows in enumerate(batches):
        data = [(u, m, r, ts, _at(arrival)) for u, m, r, ts, arrival in rows]
        spark.createDataFrame(data, schemas.RATING_LOG).coalesce(1).write.parquet(f"{folder}/slice-{i:04d}")
    return f"{folder}/slice-*/*.parquet"


def test_clean_rows_are_not_joined_to_a_batch(spark, tmp_path, monkeypatch):
    landing = _land(spark, str(tmp_path / "in"), [[(1, 7, 4.0, 1, 1)], [(1, 7, 4.0, 1, 1), (1, 7, 4.0, 1, 1), (1, 7, 3.0, 2, 1)]])
    viewers, films = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(7,)], "movie_id long")
    plans, repeated = [], clean_ratings.repeated
    monkeypatch.setattr(clean_ratings, "repeated", lambda rows, times: plans.append(
        rows._jdf.queryExecution().analyzed().toString()) or repeated(rows, times))
    out = str(tmp_path / "out")
    result = clean_ratings.clean_ratings_stream(spark, landing, viewers, films, out)
    assert sorted(r.rating for r in result.collect()) == [3.0, 4.0]
    assert [r.reason for r in clean_ratings.CleanRatings(spark, out).quarantine().collect()] == ["repeated_row"] * 2
    assert [plan.count("Join LeftOuter") for plan in plans] == [2, 2]


def test_a_batch_is_read_for_its_time_span_and_once_for_its_rows(spark, tmp_path):
    viewers, films = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(7,)], "movie_id long")
    store, reads = clean_ratings.CleanRatings(spark, str(tmp_path / "out")), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            reads.add(part.num_rows)
            yield part

    first = [(1, 7, 4.0, 1, _at(1)), (1, 7, 3.0, 2, _at(2))]
    second = [(1, 7, 4.0, 1, _at(1)), (1, 7, 5.0, 3, _at(2)), (1, 7, 5.0, 3, _at(2)), (1, 7, None, 3, _at(1)), (2, 7, 4.0, 3, _at(1)), (1, 8, 4.0, None, _at(2))]
    for batch_id, rows in enumerate((first, second)):
        reads.value = 0
        store.add(spark.createDataFrame(rows, schemas.RATING_LOG).mapInArrow(counted, schemas.RATING_LOG), batch_id, viewers, films)
        assert reads.value == 2 * len(rows)
    assert sorted(r.rating for r in store.clean().collect()) == [3.0, 4.0, 5.0]
    assert sorted(r.reason for r in store.quarantine().collect()) == [
        "null_rating", "null_rating_ts", "repeated_row", "repeated_row", "unknown_user"]
