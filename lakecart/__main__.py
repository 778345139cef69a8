"""Run one job from the command line and show or save its result.

    python -m lakecart list
    python -m lakecart top_conversion /data/shop
    python -m lakecart gold_daily_performance /data/shop --output /data/out/daily

A job name is a function ``<name>_job(spark, data_dir)`` in one of the
``lakecart.plans`` modules. Three more commands work on the stored tables, so they need
a session whose catalog outlives it:

    python -m lakecart run_layers /data/events.csv --recipe lenient --layer bronze --layer silver
    python -m lakecart read_events --version 3
    python -m lakecart restore_events --time 2025-04-08T00:00:00
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakecart.operators.history import as_of_timestamp, as_of_version
from lakecart.plans import history, layers
from lakecart.session import build_session

MODULES = [
    "reports",
    "layers",
    "catalog",
    "history",
    "models",
    "text",
    "insights",
    "incremental",
    "dashboard",
    "shoppers",
    "propensity",
]

#: Commands that take a version or time of the event table.
VERSION_COMMANDS = ["read_events", "restore_events"]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"lakecart.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def _utc(text: str) -> datetime:
    """A time in ISO form; without an offset it is UTC."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the commands on stored tables."""
    if args.job == "run_layers":
        recipe = layers.LENIENT if args.recipe == "lenient" else layers.STRICT
        return layers.run_layers(spark, args.data_dir, recipe, args.layer or layers.LAYERS)
    if args.job == "restore_events":
        return history.restore_version(spark, args.time if args.version is None else args.version)
    changes = spark.table(history.CHANGE_TABLE)
    return as_of_timestamp(changes, args.time) if args.version is None else as_of_version(changes, args.version)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakecart", description="Run a lakecart job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files; for run_layers an event file")
    parser.add_argument("--recipe", choices=["strict", "lenient"], default="strict", help="how run_layers cleans events")
    parser.add_argument("--layer", action="append", choices=layers.LAYERS, help="a layer to run; all by default")
    version = parser.add_mutually_exclusive_group()
    version.add_argument("--version", type=int, help="version of the event table to read or restore")
    version.add_argument("--time", type=_utc, help="time whose version of the event table to read or restore")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted([*jobs, "run_layers", *VERSION_COMMANDS]):
            print(name)
        return
    if args.job in VERSION_COMMANDS:
        if args.version is None and args.time is None:
            parser.error(f"{args.job} needs --version or --time")
    elif args.job not in [*jobs, "run_layers"] or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session()
    result = jobs[args.job](spark, args.data_dir) if args.job in jobs else run_command(spark, args)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
