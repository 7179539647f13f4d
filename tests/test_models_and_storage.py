"""Models on held-out ratings, and versioned outputs that reruns replace."""

from __future__ import annotations

import os

import pytest

from oracle import data_dir
from reelstats.plans import quality
from reelstats.sources import storage
from reelstats.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_rerun_replaces_published_output(spark, tables, tmp_path):
    target = str(tmp_path / "dedup")
    first = quality.dedup_rating_log(spark, tables, out_dir=target)
    second = quality.dedup_rating_log(spark, tables, out_dir=target)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    assert storage.read_published(spark, target).count() == first.count()
    assert len([p for p in os.listdir(target) if p.startswith(storage.VERSION_PREFIX)]) == 2


def test_incomplete_version_is_never_read(spark, tmp_path):
    target = tmp_path / "out"
    storage.publish(spark.range(3), str(target))
    broken = target / "v-99999999999999999999-deadbeef"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    assert storage.read_published(spark, str(target)).count() == 3


def test_batch_appends_are_exactly_once(spark, tmp_path):
    target = str(tmp_path / "batches")
    storage.append_batch(spark.range(2), target, 0)
    storage.append_batch(spark.range(5), target, 1)
    storage.append_batch(spark.range(5), target, 1)
    assert storage.read_batches(spark, target, "id long").count() == 7


def test_command_line_writes_a_version(spark, tmp_path):
    from reelstats.__main__ import main

    target = str(tmp_path / "cli")
    assert main(["rankings.top_movies_by_views", data_dir("sf0.01"), "--out", target, "--param", "n=3"]) == 0
    active = spark.getActiveSession() or spark
    assert active.read.parquet(storage.latest_version(active, target)).count() == 3
