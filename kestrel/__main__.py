"""Run one job from the command line.

    python -m kestrel JOB TABLES_DIR [--param NAME=VALUE ...] [--output PATH] [--show N]

``JOB`` is a job name such as ``similar_items`` or ``degrees_of_separation_job`` (``--list`` shows
them all), ``TABLES_DIR`` the folder of Parquet tables. The readers of raw files, such as
``read_people``, take the file instead, so ``--output`` turns it into a table. Parameters are passed by name; integers and
decimals are recognised, and comma-separated values become tuples (``--param pairs=1:70,1:2``
gives ``((1, 70), (1, 2))``). The result is shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kestrel import sources
from kestrel.plans import exports, graph, model, ratings, similarity, summaries, text
from kestrel.streaming import jobs as streams

MODULES = [ratings, similarity, exports, summaries, text, graph, model, streams]


def available_jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` of the plan and streaming modules, and
    every reader ``(spark, path, ...)`` of raw files."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    for name in sources.__all__:
        if name.startswith("read_") and list(inspect.signature(getattr(sources, name)).parameters)[:2] == ["spark", "path"]:
            found[name] = getattr(sources, name)
    return dict(sorted(found.items()))


def _value(text: str):
    if "," in text:
        return tuple(_value(part) for part in text.split(",") if part)
    if ":" in text:
        return tuple(_value(part) for part in text.split(":"))
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:45s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name.strip()] = _value(value.strip())
    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
