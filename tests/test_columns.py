"""Derived columns and line parsing on small hand-made rows, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.columns import age_band, distinct_genres, event_date, genre_tokens, month_start, release_year, zip_prefix


@pytest.mark.parametrize(
    "title, year",
    [
        ("Murder at 1600 (1997)", 1997), ("X (1990) (1995)", 1995), ("X(1995)", 1995),
        ("Seven (Se7en) (1995)", 1995), ("X (1995) ", None), ("X (95)", None), ("No year", None),
        ("X (1995)\n", None), ("X (١٩٩٥)", None), ("", None),
    ],
)
def test_release_year(spark, title, year):
    assert spark.range(1).select(release_year(F.lit(title))).first()[0] == year


@pytest.mark.parametrize(
    "age, band",
    [(-1, 1), (0, 1), (1, 1), (17, 1), (18, 18), (24, 18), (25, 25), (34, 25), (35, 35), (44, 35),
     (45, 45), (49, 45), (50, 50), (55, 50), (56, 56), (120, 56), (130, 56), (None, None)],
)
def test_age_band(spark, age, band):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(age_band("age")).first()[0] == band


@pytest.mark.parametrize(
    "genres, tokens, distinct",
    [
        ("A|B|", ["A", "B"], ["A", "B"]), ("A||B", ["A", "B"], ["A", "B"]), ("|A", ["A"], ["A"]),
        ("", [], []), ("A|A", ["A", "A"], ["A"]), (None, None, None), ("a| A|A", ["a", " A", "A"], ["a", " A", "A"]),
    ],
)
def test_genre_split(spark, genres, tokens, distinct):
    df = spark.createDataFrame([(genres,)], "genres string")
    row = df.select(genre_tokens("genres"), distinct_genres("genres")).first()
    assert row[0] == tokens and row[1] == distinct


def test_dates_are_utc_calendar_units(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (1583020799,)], "rating_ts long")
    rows = df.select(event_date("rating_ts").cast("string"), month_start("rating_ts").cast("string")).collect()
    assert [tuple(r) for r in rows] == [
        ("1970-01-01", "1970-01-01"), ("1970-01-01", "1970-01-01"), ("1970-01-02", "1970-01-01"),
        ("2020-02-29", "2020-02-01"),
    ]


@pytest.mark.parametrize(
    "zip_code, prefix",
    [("02215", "022"), ("12345-6789", "123"), ("1234", None), (" 12345", None), ("n/a", None), ("", None),
     (None, None), ("12345-678", None), ("12345\n", None)],
)
def test_zip_prefix(spark, zip_code, prefix):
    df = spark.createDataFrame([(zip_code,)], "zip_code string")
    assert df.select(zip_prefix("zip_code")).first()[0] == prefix


# Lines made up for the test: every rule of the delivery format once.
LINES = [
    ("ratings/p.dat", 1, "20::47::4::1004"),
    ("ratings/p.dat", 2, "20::47::4::1004\r"),
    ("ratings/p.dat", 3, "  \t"),
    ("ratings/p.dat", 4, "20::47::::"),
    ("ratings/p.dat", 5, " 20::47::4::1004"),
    ("ratings/p.dat", 6, "20::47::4"),
    ("ratings/p.dat", 7, "20::47::4::1004::"),
    ("ratings/p.dat", 8, "x20::47::4::1004"),
    ("ratings/p.dat", 9, "20::47::3.5::+1004"),
    ("ratings/p.dat", 10, "::47::4::1004"),
    ("ratings/p.dat", 11, "99999999999999999999::47::4::1"),
    ("ratings/p.dat", 12, "20\t47\t4\t1004"),
    ("ratings/p.dat", 13, "20::47::4.5.1::1004"),
    ("ratings/p.dat", 14, "20::47::4::1004\r\r"),
    ("movies/p.dat", 1, '1::"Q" x (1990)::A|B'),
    ("movies/p.dat", 2, "2::T: u, v (1991)::A::extra"),
    ("movies/p.dat", 3, "3::short"),
    ("movies/p.dat", 4, "x::bad id (1990)::A"),
    ("movies/p.dat", 5, "5::e (1999)::"),
    ("users/p.dat", 1, "25::M::18::4::01609"),
    ("users/p.dat", 2, "26:: M::::::"),
    ("users/p.dat", 3, "27::F::3000000000::4::01609"),
    ("occupations.dat", 1, "10::K-12 student"),
    ("occupations.dat", 2, ""),
    ("other/p.dat", 1, "1::2"),
]


def test_calendar_units_ignore_the_session_time_zone(spark):
    import datetime as dt

    from reelstats.functions.columns import arrival_date

    rows = [(dt.datetime(2021, 3, 1, 2, 30), 1614565800)]
    df = spark.createDataFrame(rows, "received_at timestamp, rating_ts long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(
            arrival_date("received_at").cast("string"), event_date("rating_ts").cast("string"),
            month_start("rating_ts").cast("string"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(got) == ("2021-03-01", "2021-03-01", "2021-03-01")
