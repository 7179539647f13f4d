"""Where results live, and how a rerun replaces them without deleting anything.

A published output is a folder of versions. Each write goes to a fresh
``v-<utc time>-<random>`` sub-folder; Spark's output committer marks it with
``_SUCCESS`` only when every task has committed, and readers take the newest
version that carries the marker. So a rerun replaces what readers see, a failed
or stopped write is never visible, and publishing deletes nothing. Results whose
old versions are to go are published through :mod:`reelstats.sources.versions`.

Shared locations come from the session: ``reelstats.output.dir`` if set, else
``spark.checkpoint.dir``. Both must name storage every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    In local mode every executor runs inside this process, so when nothing is
    configured a fresh temporary folder is shared by construction and is set as
    the checkpoint folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("reelstats.output.dir", None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/reelstats"


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared output root."""
    return "/".join([output_root(spark), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path of ``path`` in its file system, without scheme, escapes or a trailing slash."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().getPath()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh shared folder for intermediate tables, removed again at the end."""
    folder = shared_path(spark, "scratch", uuid.uuid4().hex)
    try:
        yield folder
    finally:
        fs, made = _fs(spark, folder)
        fs.delete(made, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put the completion marker into ``folder``, for outputs that several writes make up."""
    fs, marker = _fs(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(marker).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the write into ``folder`` has finished."""
    fs, marker = _fs(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    return fs.exists(marker)


def remove_version(spark: SparkSession, folder: str) -> bool:
    """Remove a version that the caller has made, its marker first; returns whether there was anything to remove."""
    fs, marker = _fs(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs.delete(marker, False)
    return fs.delete(marker.getParent(), True)


def new_version(path: str) -> str:
    """A fresh version folder of the output at ``path``, later than all before."""
    return f"{path.rstrip('/')}/{_new_version()}"


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{VERSION_PREFIX}{now}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, tag: str = "") -> str:
    """Write ``df`` as a new complete version of the output at ``path``.

    Returns the version folder. The write never touches earlier versions. A
    ``tag`` (such as a stream batch id) is kept in the version name.
    """
    target = f"{path.rstrip('/')}/{_new_version()}{('-' + tag) if tag else ''}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version folder of ``path`` that finished writing, if any."""
    fs, jpath = _fs(spark, path.rstrip("/"))
    if not fs.exists(jpath):
        return None
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX):
            candidate = f"{path.rstrip('/')}/{name}"
            marker, jmarker = _fs(spark, f"{candidate}/{SUCCESS_MARKER}")
            if marker.exists(jmarker):
                return candidate
    return None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the output at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(version)


def list_outputs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (the outputs written below it)."""
    fs, jpath = _fs(spark, path.rstrip("/"))
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def publish_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the DataFrame of what was written."""
    version = publish(df, path, partition_by)
    return df.sparkSession.read.parquet(version)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from compressed columns, which take far less room than a checkpoint's rows."""
    return publish_and_read(df, shared_path(df.sparkSession, "derived", f"{name}-{uuid.uuid4().hex}"))


BATCH_PREFIX = "b-"


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one stream batch's rows under ``path`` exactly once per batch id.

    Each attempt writes its own folder ``b-<batch id>-<random>``; when an attempt
    already completed for this batch id (a replay after a restart), nothing is
    written. Readers take one completed attempt per batch id, so a batch that
    failed half-way and was retried is counted once.
    """
    attempts = f"{path.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}-"
    fs, done = _fs(df.sparkSession, f"{attempts}*/{SUCCESS_MARKER}")
    found = sorted(status.getPath().getParent().getName() for status in fs.globStatus(done) or [])
    if found:
        return f"{path.rstrip('/')}/{found[0]}"
    target = f"{attempts}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    return target


def completed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id to the first completed attempt folder under ``path``."""
    found: dict[int, str] = {}
    for name in list_outputs(spark, path):
        if not name.startswith(BATCH_PREFIX):
            continue
        candidate = f"{path.rstrip('/')}/{name}"
        marker, jmarker = _fs(spark, f"{candidate}/{SUCCESS_MARKER}")
        batch_id = int(name[len(BATCH_PREFIX):].split("-", 1)[0])
        if batch_id not in found and marker.exists(jmarker):
            found[batch_id] = candidate
    return found


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows appended under ``path``, one completed attempt per batch id."""
    folders = sorted(completed_batches(spark, path).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
