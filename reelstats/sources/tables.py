"""Typed access to the input tables.

Every table is read with its declared schema (no inference), so ids stay 64-bit,
zip codes keep their leading zeros and a column missing from a file is an error
rather than a silent NULL column. Reads are lazy; Catalyst prunes the columns and
pushes filters into the Parquet scan of whichever analysis uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas
from reelstats.sources import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one delivery, loaded on first use.

    Build it from a folder of Parquet files, or from ready DataFrames with
    :meth:`from_frames` (tests, or tables that come from another source).
    """

    NAMES = ("rating_log", "viewers", "films", "occupation_codes", "dat_lines")

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames)
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, **frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table computed from this bundle: written on first use, then read by every analysis that asks for it."""
        if name not in self._derived:
            path = storage.shared_path(self.spark, "derived", f"{name}-{uuid.uuid4().hex}")
            self._derived[name] = storage.publish_and_read(build(), path)
        return self._derived[name]

    @property
    def ratings(self) -> DataFrame:
        return self.table("rating_log")

    @property
    def viewers(self) -> DataFrame:
        return self.table("viewers")

    @property
    def films(self) -> DataFrame:
        return self.table("films")

    @property
    def occupations(self) -> DataFrame:
        return self.table("occupation_codes")

    @property
    def dat_lines(self) -> DataFrame:
        return self.table("dat_lines")


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or a ready :class:`Tables` bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
