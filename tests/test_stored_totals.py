"""Daily totals by delivery, erasure from stored files, and the text export read back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from reelstats.plans.daily_totals import DailyTotals
from reelstats.plans.erasure import ErasableRatings
from reelstats.plans.text_export import plain_number, text_lines
from reelstats.sources import storage
from reelstats.sources.tables import Tables

RATINGS = "user_id bigint, movie_id bigint, rating double, rating_ts bigint, received_at timestamp"
DAY = 86400


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_rows_correct_past_days_only(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([
        (1, 5, 4.0, 10, None), (1, 5, 4.0, 20, None), (2, 5, None, DAY, None),
        (1, 6, 2.0, 30, None), (3, 6, 1.0, 40, None), (3, 6, 1.0, None, None)], RATINGS)
    first, second = log.where("movie_id = 5"), log.where("movie_id = 6")
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    assert totals.apply(january, first)
    assert rows_of(totals.table()) == [
        (dt.date(1970, 1, 1), 2, 1, 2, 8.0, 1, january), (dt.date(1970, 1, 2), 1, 1, 0, None, 1, january)]

    # A stop after the viewers are stored and before the totals are.
    with monkeypatch.context() as patched:
        patched.setattr(DailyTotals, "table", lambda self: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            totals.apply(february, second)
    again = DailyTotals(spark, str(tmp_path / "totals"))
    assert again.apply(february, second)
    assert not again.apply(february, second) and not again.apply(january, first)
    assert rows_of(again.table()) == [
        (dt.date(1970, 1, 1), 4, 2, 4, 11.0, 2, february), (dt.date(1970, 1, 2), 1, 1, 0, None, 1, january)]
    assert again.apply(dt.date(2020, 3, 1), log.where("false"))
    assert again.apply(dt.date(2020, 4, 1), log.where("user_id = 2"))
    assert rows_of(again.table())[1] == (dt.date(1970, 1, 2), 2, 1, 0, None, 2, dt.date(2020, 4, 1))
    changed = spark.read.parquet(*(str(p) for p in (tmp_path / "totals" / "totals").glob(f"b-*{february.toordinal()}-*")))
    assert [r["rating_date"] for r in changed.collect()] == [dt.date(1970, 1, 1)]


def test_new_totals_read_the_delivered_viewers_once(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([(1, 5, 4.0, 10, None), (1, 5, 2.0, DAY, None)], RATINGS)
    totals, leaves, append = DailyTotals(spark, str(tmp_path / "totals")), [], storage.append_batch

    def watched(df, path, *args):
        if path == totals.totals:
            leaves.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return append(df, path, *args)

    monkeypatch.setattr(storage, "append_batch", watched)
    # An earlier delivery may be applied late; days it has no rows of stay as they are.
    for delivery, rows in ((dt.date(2020, 2, 1), log), (dt.date(2020, 1, 1), log.where("rating = 4"))):
        assert totals.apply(delivery, rows)
    assert leaves[1] == 3  # delivered viewers, earlier viewers, earlier totals
    assert rows_of(totals.table()) == [
        (dt.date(1970, 1, 1), 2, 1, 2, 8.0, 2, dt.date(2020, 2, 1)), (dt.date(1970, 1, 2), 1, 1, 1, 2.0, 1, dt.date(2020, 2, 1))]


def test_no_file_holds_an_erased_viewer(spark, monkeypatch):
    t = Tables(spark, data_dir("odd"))
    store = ErasableRatings(t, buckets=4)
    ids = [r[0] for r in t.ratings.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    users = spark.createDataFrame([(i,) for i in [*ids, ids[0], None]], "user_id bigint")

    with monkeypatch.context() as patched:  # a stop after the new files are written
        patched.setattr(ErasableRatings, "_remove_replaced", lambda self: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            store.erase(users)
    store.erase(users)
    for kind, table in (("ratings", t.ratings), ("viewers", t.viewers)):
        on_disk = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.path}/{kind}")
        left = table.where(~F.col("user_id").isin(ids))
        assert rows_of(on_disk.select(table.columns)) == rows_of(left.select(table.columns))
    totals = rows_of(store.film_totals())
    assert sum(r[1] for r in totals) == t.ratings.where(F.col("user_id").isin(ids)).count()
    assert sum(r[1] + r[2] for r in totals) == t.ratings.count()

    files = sorted(os.path.join(d, f) for d, _, names in os.walk(store.path) for f in names)
    store.erase(users)
    assert files == sorted(os.path.join(d, f) for d, _, names in os.walk(store.path) for f in names)
    more = t.ratings.select("user_id").where(~F.col("user_id").isin(ids)).distinct()
    store.erase(more)  # rows removed earlier are still counted
    assert [(r[0], r[1] + r[2]) for r in totals] == [(r[0], r[1]) for r in rows_of(store.film_totals())]
    assert store.read("ratings").count() == 0


def test_plain_numbers(spark):
    numbers = {4.0: "4", 3.5: "3.5", -1.0: "-1", 0.0: "0", 1e10: "10000000000", 1.25e-5: "0.0000125", 1.234e8: "123400000", 0.05: "0.05",
               123456789.125: "123456789.125"}
    df = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", plain_number("x").alias("text"))
    assert {r["x"]: r["text"] for r in df.collect()} == numbers


def test_unreadable_rows_are_withheld(spark):
    # Titles made up to collide with the text format.
    films = spark.createDataFrame(
        [(1, "A: B", "x"), (2, "A::B", "x"), (3, "ends in:", "x"), (4, "two\nlines", None), (5, None, "")],
        "movie_id bigint, title string, genres string")
    found = {tuple(r) for r in text_lines(films, "movies").collect()}
    assert found == {("1::A: B::x", None), ("2::A::B::x", "separator"), ("3::ends in:::x", "separator"),
                     ("4::two\nlines::", "line_break"), ("5::::", None)}
    ratings = spark.createDataFrame([(1, 2, float("nan"), 3, None), (1, 2, float("-inf"), 3, None), (1, 2, None, None, None)], RATINGS)
    assert sorted(str(r["reason"]) for r in text_lines(ratings, "ratings").collect()) == ["None", "not_finite", "not_finite"]


def test_a_number_is_formatted_once_per_line(spark):
    ratings = spark.createDataFrame([(1, 2, 3.5, 4)], "user_id long, movie_id long, rating double, rating_ts long")
    lines = text_lines(ratings, "ratings").where("reason is null").select("line")
    assert [r.line for r in lines.collect()] == ["1::2::3.5::4"]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("abs(rating") < 12


def test_earlier_viewers_are_not_joined(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([(1, 5, 4.0, 10, None), (None, 5, 4.0, 20, None), (2, 5, 1.0, 30, None)], RATINGS)
    totals, plans, append = DailyTotals(spark, str(tmp_path / "totals")), [], storage.append_batch

    def watched(df, path, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return append(df, path, *args)

    monkeypatch.setattr(storage, "append_batch", watched)
    for month in (1, 2, 3):
        assert totals.apply(dt.date(2020, month, 1), log.where("user_id is null or user_id < 2") if month < 3 else log)
    assert not any("LeftOuter" in plan for plan in plans)
    # A row without a viewer counts as a new one in every delivery.
    assert rows_of(totals.table()) == [(dt.date(1970, 1, 1), 7, 5, 7, 25.0, 3, dt.date(2020, 3, 1))]
