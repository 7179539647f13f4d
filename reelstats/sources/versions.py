"""A result published again and again under dated versions, the old ones of which can be removed.

A version is complete once Spark has put its ``_SUCCESS`` marker into the folder.
Readers take the newest complete version, and no expiry ever touches that one.
Only folders that this object has handed out itself are removed, never one that
it merely finds in storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import storage

VERSION_COLUMN = "version_date"
REPORT_SCHEMA = f"{VERSION_COLUMN} date, complete boolean, kept boolean"


class DatedVersions:
    """The versions of one result, in a fresh folder below the shared output root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = storage.shared_path(spark, f"{name}-{uuid.uuid4().hex}")
        self._started: set[dt.date] = set()
        #: Versions chosen for removal, with whether they were complete.
        self._expired: dict[dt.date, bool] = {}

    def start(self, version: dt.date) -> str:
        """The folder that a job is to write this version to; each version is written once."""
        if version in self._started:
            raise ValueError(f"version {version} has been started before")
        self._started.add(version)
        return self._folder(version)

    def _folder(self, version: dt.date) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version.isoformat()}"

    def complete(self) -> list[dt.date]:
        """The complete versions in storage, newest first."""
        return sorted((v for v in self._started if storage.is_complete(self.spark, self._folder(v))), reverse=True)

    def newest(self) -> DataFrame:
        """The rows of the newest complete version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return self.spark.read.parquet(self._folder(versions[0]))

    def expire(self, keep: int = 4) -> list[dt.date]:
        """Remove all but the ``keep`` newest complete versions; returns what was removed.

        An incomplete version goes if a newer complete one exists, else its job may
        still be running. A version loses its marker before its files, so one whose
        removal was interrupted is not read any more, and the next expiry removes the rest.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        complete = self.complete()
        old = set(complete[keep:]) | {v for v in self._started - set(complete) if complete and v < complete[0]}
        removed = []
        for version in sorted(old):
            self._expired.setdefault(version, version in complete)
            if storage.remove_version(self.spark, self._folder(version)):
                removed.append(version)
        return removed

    def report(self) -> DataFrame:
        """(version_date, complete, kept, row_count): every version ever started.

        ``row_count`` is what can be read: 0 for a removed version, NULL for an incomplete one that stays.
        """
        readable = [v for v in self.complete() if v not in self._expired]
        rows = [(v, self._expired.get(v, v in readable), v not in self._expired) for v in sorted(self._started)]
        versions = self.spark.createDataFrame(rows, REPORT_SCHEMA)
        if not readable:
            return versions.withColumn("row_count", F.when(~F.col("kept"), F.lit(0).cast("long")))
        stored = self.spark.read.option("basePath", self.path).parquet(*map(self._folder, readable))
        counts = stored.groupBy(F.col(VERSION_COLUMN).cast("date").alias(VERSION_COLUMN)).agg(F.count(F.lit(1)).alias("n"))
        return versions.join(counts, VERSION_COLUMN, "left").select(
            *versions.columns, F.when(~F.col("kept") | F.col("complete"), F.coalesce("n", F.lit(0))).alias("row_count"))
