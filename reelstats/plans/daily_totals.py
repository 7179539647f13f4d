"""Totals per day of rating, kept up to date delivery by delivery.

A late row belongs to a day that has its totals already. Each delivery therefore
adds new totals for the days it has rows of, and no other day is touched:

    <store>/viewer_days/b-…   who rated on which day, by month of the day
    <store>/totals/b-…        totals of the days in the delivery, as of this delivery

Both are written once per delivery, so a delivery that was stopped half-way is taken
up where it ended, and one that comes again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import event_date
from reelstats.plans.activity import timed
from reelstats.sources import storage

VIEWER_DAYS = "rating_date date, user_id bigint, view_count bigint, rating_count bigint, rating_sum double"
TOTALS = ("rating_date date, view_count bigint, user_count bigint, rating_count bigint, rating_sum double, "
          "delivery_count bigint, last_delivery date")


class DailyTotals:
    """The totals stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.viewer_days, self.totals = spark, f"{path.rstrip('/')}/viewer_days", f"{path.rstrip('/')}/totals"

    def table(self) -> DataFrame:
        """One row per day. Every delivery with rows of a day raises its ``delivery_count``, so the highest is current."""
        rows = storage.read_batches(self.spark, self.totals, TOTALS)
        return rows.groupBy("rating_date").agg(F.max_by(F.struct(*rows.columns[1:]), "delivery_count").alias("t")).select("rating_date", "t.*")

    def apply(self, delivery: dt.date, ratings: DataFrame) -> bool:
        """Add the rating rows of the delivery of that date; returns whether it was new. Rows without a time are left out."""
        batch = delivery.toordinal()
        if batch in storage.completed_batches(self.spark, self.totals):
            return False
        counted = timed(ratings).groupBy(event_date().alias("rating_date"), "user_id").agg(
            F.count(F.lit(1)).alias("view_count"), F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        folder = storage.append_batch(
            counted.withColumn("event_month", F.trunc("rating_date", "month")), self.viewer_days, batch, ["event_month"])
        months = set(storage.list_outputs(self.spark, folder))
        others = [f"{path}/{month}" for other, path in storage.completed_batches(self.spark, self.viewer_days).items()
                  if other != batch for month in months.intersection(storage.list_outputs(self.spark, path))]
        delivered = self.spark.read.schema(VIEWER_DAYS).parquet(folder).withColumn("seen", F.lit(None).cast("int"))
        if others:
            # Grouped and not joined: earlier viewers would be broadcast, delivery after delivery.
            seen = self.spark.read.schema(VIEWER_DAYS).parquet(*others).where("user_id is not null").select(
                "rating_date", "user_id", F.lit(1).alias("seen"))
            delivered = delivered.unionByName(seen, allowMissingColumns=True).groupBy("rating_date", "user_id").agg(
                *(F.max(c).alias(c) for c in delivered.columns[2:])).where("view_count is not null")
        added = delivered.groupBy("rating_date").agg(
            F.sum("view_count").alias("view_count"), (F.count(F.lit(1)) - F.count("seen")).alias("user_count"),
            F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"),
            F.lit(1).cast("bigint").alias("delivery_count"), F.lit(delivery).alias("last_delivery"))
        sums = [F.sum(c).alias(c) for c in added.columns[1:-1]]
        # Days are told apart by a mark: joining the totals to the days of the delivery would work these out twice.
        new = added.withColumn("delivered", F.lit(True)).unionByName(self.table(), allowMissingColumns=True).groupBy("rating_date").agg(
            *sums, F.max("last_delivery").alias("last_delivery"), F.max("delivered").alias("delivered")).where("delivered").drop("delivered")
        storage.append_batch(new, self.totals, batch)
        return True
