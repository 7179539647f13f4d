"""Steps that several corpus operators share.

Intermediate tables that are read more than once are written as Parquet below the
session's shared checkpoint folder (``<folder>/corpus-work``) and read back. That
cuts the lineage, survives lost executors, and gives the next join the true size
of the table. The folder can be emptied once a job has ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import ensure_package_on_workers
from reelstats.sources import storage

BROADCAST_ROWS = 1_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 2000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and let Python workers see at most ``BATCH_ROWS`` rows at once.

    Texts are long, and Spark's usual 10,000 of them, with what is computed from them,
    take hundreds of megabytes per worker. A smaller setting of the session stays.
    """
    ensure_package_on_workers(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table."""
    return f"{storage.checkpoint_root(spark)}/corpus-work/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and return the DataFrame that reads it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    ``df`` should be a written table of a few narrow columns, so that counting it
    costs next to nothing and the bound on rows is a bound on bytes. If one of them
    is an array column, name it in ``lists``: then its elements are counted.
    """
    size = df.count() if lists is None else df.agg(F.sum(F.size(lists))).first()[0] or 0
    return F.broadcast(df) if size <= max_rows else df


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups out of Arrow batches that arrive sorted by ``key``.

    Yields tables together with the offsets of their groups (the table's length
    last). Only the group that is still open is carried to the next batch.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and keys[0] != last:
            cut = int(changes[-1]) if len(changes) else 0
        elif len(changes):
            cut = int(changes[-1])
        else:
            cut = -1
        if cut >= 0:
            yield _with_offsets(pa.Table.from_batches([*held, batch.slice(0, cut)]), key)
            held = []
        held.append(batch.slice(max(cut, 0)))
        last = keys[-1]
    if held:
        yield _with_offsets(pa.Table.from_batches(held), key)


def _with_offsets(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return table, np.r_[starts, len(keys)].astype(np.int64)


def in_bounded_groups(rows: DataFrame, bucket: str, member: str, block_rows: int) -> DataFrame:
    """Spread ``rows`` so that all pairs of a bucket meet, but no group exceeds 2 * ``block_rows``.

    A bucket with more rows is cut into blocks by the hash of ``member``, and each
    pair of blocks becomes a group of its own. Adds ``group_key`` (long), ``block``
    and ``crossing`` (whether the group joins two different blocks, so that pairs
    within one block belong to another group). Rows come back partitioned and
    sorted by ``group_key``.
    """
    large = materialize(
        rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
        .select(bucket, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")),
        "large-buckets",
    )
    spread = (
        rows.join(small_side(large), bucket, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group_key", F.xxhash64(bucket, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossing", F.col("block") != F.col("other"))
    )
    # A block's own group holds its rows once; a group of two blocks holds both.
    return spread.drop("blocks", "other").repartition("group_key").sortWithinPartitions("group_key")
