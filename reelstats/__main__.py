"""Run one analysis as a batch job.

    python -m reelstats rankings.top_movies_per_genre /data/ratings --out /shared/out/top_per_genre
    python -m reelstats audience.user_watch_count /data/ratings --param user_id=42 --show 5

The analysis is named as ``<module>.<function>`` from ``reelstats.plans``. Its
result is written as a new version under ``--out`` (readers see it once it is
complete) or printed with ``--show``. Parameters are passed as ``name=value``;
integers and decimals are converted.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from reelstats.session import build_session, ensure_package_on_workers
from reelstats.sources import storage


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelstats", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis", help="<module>.<function> in reelstats.plans, e.g. rankings.top_movies_by_avg")
    parser.add_argument("source", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--out", help="write the result as a new version under this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.analysis.rpartition(".")
    function = getattr(importlib.import_module(f"reelstats.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session("reelstats-" + function_name, master=args.master)
    ensure_package_on_workers(spark)
    result = function(spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.out:
        print(storage.publish(result, args.out))
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
