"""Erasing viewers from stored tables, so that no file holds their rows afterwards.

Viewers and ratings lie in buckets by viewer, together with each bucket's totals per
film. An erasure writes anew only the buckets that hold an erased viewer, and then
removes their old files. Film totals are added up from the buckets, so they never
keep anything of an erased rating but the number of rows removed.

The store lives as long as its object: it removes only files that it has written itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats import schemas
from reelstats.sources import storage
from reelstats.sources.tables import Tables

BUCKETS = 64
FILM_TOTALS = StructType().add("movie_id", "long").add("removed_count", "long").add("view_count", "long").add(
    "rating_count", "long").add("rating_sum", "double")
KINDS = {"viewers": schemas.VIEWERS, "ratings": schemas.RATING_LOG, "totals": FILM_TOTALS}


class ErasableRatings:
    """Viewers, ratings and film totals in a fresh folder below the shared output root.

    Files lie below ``<kind>/part=…/bucket=…``; a part is what one write made.
    """

    def __init__(self, t: Tables, buckets: int = BUCKETS):
        self.spark, self.buckets = t.spark, buckets
        self.path = storage.shared_path(t.spark, f"erasable-{uuid.uuid4().hex}")
        self._parts: list[str] = []
        #: The part that holds each bucket's current files.
        self._current: dict[int, str] = {}
        self._write_buckets(set(range(buckets)), t.viewers, t.ratings, t.viewers.select("user_id").where("false"))

    def _bucket(self) -> Column:
        return F.pmod(F.hash("user_id"), F.lit(self.buckets)).alias("bucket")

    def _folders(self, part: str, kind: str) -> dict[int, str]:
        folder = f"{self.path}/{kind}/part={part}"
        names = storage.list_outputs(self.spark, folder)
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names if name.startswith("bucket=")}

    def read(self, kind: str, buckets: "set[int] | None" = None) -> DataFrame:
        """The current rows of ``viewers``, ``ratings`` or ``totals`` (per bucket and film), with their ``bucket``."""
        paths = [folder for part in self._parts for bucket, folder in self._folders(part, kind).items()
                 if self._current.get(bucket) == part and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], KINDS[kind]).withColumn("bucket", F.lit(0))
        return self.spark.read.option("basePath", f"{self.path}/{kind}").parquet(*paths).select(*KINDS[kind].fieldNames(), "bucket")

    def film_totals(self) -> DataFrame:
        """Per film that ever had a row: rows removed, rows left, ratings left and their total."""
        return self.read("totals").groupBy("movie_id").agg(*(F.sum(c).alias(c) for c in FILM_TOTALS.fieldNames()[1:]))

    def _write_buckets(self, buckets: set[int], viewers: DataFrame, ratings: DataFrame, erased: DataFrame,
                       totals: "DataFrame | None" = None) -> None:
        """Write the rows of these buckets without the erased viewers, then make them current.

        ``totals`` are the buckets' present ones, which know the rows removed before.
        """
        part = uuid.uuid4().hex
        self._parts.append(part)

        def write(rows: DataFrame, kind: str) -> None:
            # Rebalancing gives a bucket few files and splits one that holds a large share of the rows.
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{kind}/part={part}")

        for kind, rows in (("viewers", viewers), ("ratings", ratings)):
            write(rows.join(erased, "user_id", "left_anti").select(*KINDS[kind].fieldNames(), self._bucket()), kind)
        marked = ratings.join(erased.withColumn("erased", F.lit(True)), "user_id", "left").withColumn("bucket", self._bucket())
        left = F.col("erased").isNull()
        counts = marked.groupBy("bucket", "movie_id").agg(
            F.count("erased").alias("removed_count"), F.count(F.when(left, 1)).alias("view_count"),
            F.count(F.when(left, F.col("rating"))).alias("rating_count"), F.sum(F.when(left, F.col("rating"))).alias("rating_sum"))
        if totals is not None:
            before = totals.select("bucket", "movie_id", "removed_count", *(F.lit(0).alias(c) for c in ("view_count", "rating_count")),
                                   F.lit(None).cast("double").alias("rating_sum"))
            counts = counts.unionByName(before).groupBy("bucket", "movie_id").agg(*(F.sum(c).alias(c) for c in FILM_TOTALS.fieldNames()[1:]))
        write(counts, "totals")
        self._current.update(dict.fromkeys(buckets, part))

    def erase(self, users: DataFrame) -> None:
        """Remove all rows of these ``user_id`` values; can be run again after an interruption, or with the same ids."""
        erased = users.select("user_id").where("user_id is not null").distinct()
        asked = self._buckets_of(erased)
        found = set().union(*(
            self._buckets_of(self.read(kind, asked).join(erased, "user_id", "left_semi")) for kind in ("viewers", "ratings")))
        if found:
            self._write_buckets(found, *(self.read(kind, found) for kind in ("viewers", "ratings")), erased, self.read("totals", found))
        self._remove_replaced()

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {row["bucket"] for row in rows.select(self._bucket()).distinct().collect()}

    def _remove_replaced(self) -> None:
        """Remove all files that this store has written and that are not current, those of interrupted writes included."""
        for part in self._parts:
            for kind in KINDS:
                if part not in self._current.values():
                    storage.remove_version(self.spark, f"{self.path}/{kind}/part={part}")
                    continue
                for bucket, folder in self._folders(part, kind).items():
                    if self._current[bucket] != part:
                        storage.remove_version(self.spark, folder)


def erase_viewers(t: Tables, users: DataFrame) -> DataFrame:
    """Store the viewers, ratings and film totals, erase ``users`` (user_id) from them, and return the film totals."""
    store = ErasableRatings(t)
    store.erase(users)
    return store.film_totals()
