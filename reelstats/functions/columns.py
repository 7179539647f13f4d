"""Derived columns, all built from Spark's own expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values.
VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]

# A release year is a final "(YYYY)" with nothing after it; \z is the true end of
# the text (a plain $ would also match before a final line break).
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"

# Postal codes: five ASCII digits, optionally "-" and four more.
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"

SECONDS_PER_DAY = 86400


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: "str | Column" = "age") -> Column:
    """Band code of an age: under 18 is 1, then 18-24 is 18, 25-34 is 25, 35-44 is 35,
    45-49 is 45, 50-55 is 50 and 56 or more is 56.

    A NULL age has a NULL band; band codes map to themselves; negative ages give 1.
    """
    age = _col(age)
    return (
        F.when(age < 18, 1)
        .when(age < 25, 18)
        .when(age < 35, 25)
        .when(age < 45, 35)
        .when(age < 50, 45)
        .when(age < 56, 50)
        .when(age >= 56, 56)
        .cast("int")
    )


def release_year(title: "str | Column" = "title") -> Column:
    """The four digits of a final ``(YYYY)`` title suffix as an int, else NULL."""
    digits = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def genre_tokens(genres: "str | Column" = "genres") -> Column:
    """The ``|``-separated genre names, empty tokens dropped, repeats and case kept.

    NULL genres give a NULL array, which explodes to no rows.
    """
    return F.filter(F.split(_col(genres), r"\|"), lambda token: token != "")


def distinct_genres(genres: "str | Column" = "genres") -> Column:
    """Each listed genre once, in first-listed order."""
    return F.array_distinct(genre_tokens(genres))


def event_date(ts_seconds: "str | Column" = "rating_ts") -> Column:
    """UTC calendar date of a seconds-since-epoch value."""
    return F.date_from_unix_date(F.floor(_col(ts_seconds) / SECONDS_PER_DAY).cast("int"))


def arrival_date(ts: "str | Column" = "received_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def month_start(ts_seconds: "str | Column" = "rating_ts") -> Column:
    """First day of the UTC calendar month of a seconds-since-epoch value."""
    return F.trunc(event_date(ts_seconds), "month")


def epoch_seconds(ts: "str | Column") -> Column:
    """A timestamp as fractional seconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def zip_prefix(zip_code: "str | Column" = "zip_code") -> Column:
    """First three characters of a well-formed postal code, else NULL."""
    z = _col(zip_code)
    return F.when(z.rlike(ZIP_PATTERN), F.substring(z, 1, 3))


def is_valid_rating(rating: "str | Column" = "rating") -> Column:
    return _col(rating).isin(VALID_RATINGS)
