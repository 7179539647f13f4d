"""Sorting rating rows as they arrive: each valid row once into a clean table, all others aside with a reason.

Whether a row is a repeat depends on everything that arrived before, without a time
limit. Rows that repeat each other agree in ``received_at`` too, so the clean table
is kept by month of arrival, and a batch is only compared with the rows that arrived
in its own span of time. The clean table is thus the only state: it needs no expiry
and no memory.

Each attempt at a batch writes files of its own, which count once the attempt is
marked as done. A batch that is run again after a stop therefore adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.columns import arrival_date, is_valid_rating
from reelstats.operators.relations import sized
from reelstats.sources import storage
from reelstats.streaming.rating_streams import finish, job_paths, rating_stream

COLUMNS = schemas.RATING_LOG.fieldNames()
REPEATED = "repeated_row"
STORED = "user_id bigint, movie_id bigint, rating double, rating_ts bigint, received_at timestamp, received_month date, attempt string"
COPIES_AT_ONCE = 1000


def arrival_month() -> Column:
    """First day of the UTC month in which a row arrived."""
    return F.trunc(arrival_date(), "month")


def rejection(known_user: Column, known_film: Column) -> Column:
    """The first reason to reject a row for what it says, or NULL."""
    return (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~is_valid_rating("rating"), "invalid_rating")
        .when(F.col("rating_ts").isNull(), "null_rating_ts")
        .when(known_user.isNull(), "unknown_user")
        .when(known_film.isNull(), "unknown_movie")
    )


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, in portions, so that no long list is ever built."""
    portions = rows.withColumn("portion", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / COPIES_AT_ONCE))))
    left = F.least(F.lit(COPIES_AT_ONCE), F.col(times) - F.col("portion") * COPIES_AT_ONCE)
    return portions.withColumn("copy", F.explode(F.sequence(F.lit(1), left))).drop("portion", "copy", times)


def with_known(rows: DataFrame, ids: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` left-joined to ``table`` on ``key``, with True in column ``name`` where it is found.

    Most of the ``ids`` in the rows stand in the table exactly once. Only the others are
    sent to every task, so a large table is not broadcast for every batch.
    """
    listed = table.groupBy(key).agg(F.count(F.lit(1)).alias("times")).hint("merge")
    odd = sized(ids.select(key).distinct().join(listed, key, "left").select(key, F.coalesce("times", F.lit(0)).alias("times")).where("times <> 1"))
    times = F.when(F.col(key).isNull(), 0).otherwise(F.coalesce("times", F.lit(1)))
    found = rows.join(odd, key, "left").withColumn("times", times).withColumn(name, F.when(F.col("times") > 0, True))
    return found.withColumn("times", F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest("times", F.lit(1))))).drop("times")


class CleanRatings:
    """The clean table and the quarantine table below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def done(self) -> dict[int, str]:
        """Batch id to the attempt that counts."""
        return {int(name.split("-")[0]): name for name in reversed(storage.list_outputs(self.spark, f"{self.folder}/done"))}

    def _counted(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of attempts that broke off."""
        attempts = self.spark.createDataFrame([(name,) for name in self.done().values()], "attempt string")
        return rows.join(F.broadcast(attempts), "attempt", "left_semi")  # one row per batch

    def clean(self) -> DataFrame:
        """The clean rows."""
        return self._clean(None)

    def _clean(self, months: set[str] | None) -> DataFrame:
        table = f"{self.folder}/clean"
        stored = [name for name in storage.list_outputs(self.spark, table) if name.startswith("received_month=")]
        wanted = [f"{table}/{name}" for name in stored if months is None or name.split("=")[1] in months]
        if not wanted:
            return self.spark.createDataFrame([], schemas.RATING_LOG)
        return self._counted(self.spark.read.schema(STORED).option("basePath", table).parquet(*wanted)).select(COLUMNS)

    def _clean_like(self, batch: DataFrame) -> DataFrame:
        """The clean rows that arrived within the time of ``batch``; file statistics leave out most others."""
        arrived = F.unix_micros("received_at")
        lo, hi, months = batch.agg(F.min(arrived), F.max(arrived), F.collect_set(arrival_month())).first()
        rows = self._clean({str(month) for month in months})
        return rows if lo is None else rows.where(F.col("received_at").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))

    def quarantine(self) -> DataFrame:
        """Every rejected row with its reason."""
        table = f"{self.folder}/quarantine"
        if not storage.list_outputs(self.spark, table):
            return self.spark.createDataFrame([], schemas.RATING_LOG).withColumn("reason", F.lit(""))
        return self._counted(self.spark.read.parquet(table)).select(*COLUMNS, "reason")

    def add(self, batch: DataFrame, batch_id: int, viewers: DataFrame, films: DataFrame) -> None:
        """Sort one batch into the two tables, unless that was done before."""
        if batch_id in self.done():
            return
        attempt = F.lit(name := f"{batch_id:012d}-{uuid.uuid4().hex[:8]}").alias("attempt")
        # Grouped with the clean rows and not joined to them: they would be broadcast, batch after batch.
        arrived = batch.select(*COLUMNS, F.lit(1).alias("copy"), F.lit(None).cast("boolean").alias("stored"))
        kept = self._clean_like(batch).select(*COLUMNS, F.lit(None).cast("int").alias("copy"), F.lit(True).alias("stored"))
        # Kept for all that follows, so that the landed files are not read again for ids and for each table.
        distinct = (
            arrived.unionByName(kept).groupBy(COLUMNS).agg(F.count("copy").alias("copies"), F.max("stored").alias("stored"))
            .where("copies > 0").persist()
        )
        judged = with_known(with_known(distinct, distinct, viewers, "user_id", "known_user"), distinct, films, "movie_id", "known_film")
        judged = judged.select(*COLUMNS, "copies", "stored", rejection(F.col("known_user"), F.col("known_film")).alias("reason"))
        new = F.col("reason").isNull() & F.col("stored").isNull()
        others = judged.withColumn("copies", F.col("copies") - new.cast("int")).where("copies > 0")
        (repeated(others, "copies").select(*COLUMNS, F.coalesce("reason", F.lit(REPEATED)).alias("reason"), attempt)
         .write.mode("append").partitionBy("attempt").parquet(f"{self.folder}/quarantine"))
        # The clean table comes last: appending to it makes Spark drop what is kept of plans that read it.
        # Rebalancing gives each month few files, and a large month several.
        (judged.where(new).select(*COLUMNS, arrival_month().alias("received_month"), attempt).hint("rebalance", "received_month")
         .write.mode("append").partitionBy("received_month", "attempt").parquet(f"{self.folder}/clean"))
        distinct.unpersist()
        storage.mark_complete(self.spark, f"{self.folder}/done/{name}")


def clean_ratings_stream(
    spark: SparkSession,
    landing: str,
    viewers: DataFrame,
    films: DataFrame,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep each valid rating row once; returns the clean table after all landed files.

    Rows are rejected for the first of these reasons: no rating, a rating other than
    1 to 5, no time, an unknown viewer, an unknown film, or an equal row kept before.
    However late a row arrives, and however the files fall into batches, the result
    is the same.
    """
    out, state = job_paths(spark, "clean_ratings", out_dir, checkpoint)
    store = CleanRatings(spark, out)
    finish(
        rating_stream(spark, landing, files_per_batch).writeStream.option("checkpointLocation", state)
        .foreachBatch(lambda batch, batch_id: store.add(batch, batch_id, viewers, films))
        .trigger(availableNow=True)
        .start()
    )
    return store.clean()
