"""A SparkSession configured the way the analyses expect.

Adaptive execution re-plans at run time: it coalesces small shuffle partitions,
turns joins into broadcasts when the measured side is small, and splits skewed
sort-merge join partitions (one film can hold a tenth of all rating rows). All
dates and months are UTC calendar units, so the session time zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the open hourly windows) lives in RocksDB off the JVM heap, checkpointed incrementally through its changelog.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "reelstats",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's base settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> str:
    """Make this package importable on the executors' Python workers.

    Zips the installed ``reelstats`` package and adds it with ``addPyFile``, as
    ``--py-files`` would; needed where executors do not have it installed. The
    Arrow-batched pandas steps run on the workers and import the package there.
    Returns the path of the zip (a fresh temporary file on the driver).
    """
    import os
    import tempfile
    import zipfile

    import reelstats

    package_dir = os.path.dirname(os.path.abspath(reelstats.__file__))
    handle, archive = tempfile.mkstemp(prefix="reelstats-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zipped.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    return archive


SHIPPED_FLAG = "reelstats.package.shipped"


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Ship the package once per session, unless ``reelstats.package.ship`` is ``false``.

    Set that to ``false`` where the package is installed on every executor.
    """
    if spark.conf.get("reelstats.package.ship", "true") == "false":
        return
    if spark.conf.get(SHIPPED_FLAG, "false") != "true":
        ship_package(spark)
        spark.conf.set(SHIPPED_FLAG, "true")
