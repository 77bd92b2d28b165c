"""Command-line runner: run one job over a data folder and write its result.

Usage (``python -m adpulse`` locally; on a cluster
``spark-submit --py-files adpulse.zip adpulse/cli.py`` with the same arguments)::

    python -m adpulse list
    python -m adpulse ingest /raw/logs /data/ads/ad_log.parquet
    python -m adpulse run funnel_report_suite /data/ads /out/funnels
    python -m adpulse run daily_profile_store /data/ads /out/daily --param day=2026-11-07 \\
        --param root=/stores/daily
    python -m adpulse run user_interest_segments /data/ads /out/segments --param k=12 --format json

Every job writes to a new folder; an existing ``OUTPUT`` is an error. Extra
``--param name=value`` pairs are passed to the job as keyword arguments
(whole numbers become integers).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import exports, geo, identity, ingest, models, profiles, reports, streams, updates

MODULES = (exports, geo, identity, ingest, models, profiles, reports, streams, updates)


def _is_job(module, name: str, value) -> bool:
    """Whether this is a public function of the module that takes ``(spark, data_dir, ...)``."""
    if name.startswith("_") or not isfunction(value) or value.__module__ != module.__name__:
        return False
    return list(signature(value).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: value for module in MODULES for name, value in vars(module).items() if _is_job(module, name, value)
}


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def _params(pairs: Sequence[str]) -> dict:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--param needs name=value, got {pair!r}")
        out[name] = _value(value)
    return out


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse", description="Run an adpulse job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    ingest_cmd = sub.add_parser("ingest", help="ingest raw log text files into Snappy Parquet")
    ingest_cmd.add_argument("source", help="raw log text file or folder")
    ingest_cmd.add_argument("target", help="new Parquet folder for the typed log")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the input tables")
    run.add_argument("output", help="new folder for the result")
    run.add_argument("--format", choices=("parquet", "json", "csv"), default="parquet")
    run.add_argument("--param", action="append", default=[], help="job keyword argument, name=value")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "ingest":
        spark = SparkSession.builder.appName("adpulse ingest").getOrCreate()
        ingest.log_to_parquet(spark, args.source, args.target)
        return 0
    spark = SparkSession.builder.appName(f"adpulse {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **_params(args.param))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
