"""Run a named query or job from the command line and store its result as Parquet.

    spark-submit fxroll/plans/cli.py relative_strength --tables s3a://fx/tables \
        --output s3a://fx/results/relative_strength --param anchor=EA19

Jobs that write tables (load_daily, load_rates, load_all, store_daily_by_pair,
load_daily_archives, unzip_ticks) also take --out-dir for the tables they maintain.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every named query and job: name -> function of (spark, tables_dir, **params)."""
    from fxroll.plans import jobs, queries

    named = {}
    for module, suffix in ((queries, "_query"), (jobs, "_job")):
        for attr in dir(module):
            if attr.endswith(suffix) and callable(getattr(module, attr)):
                named[attr[: -len(suffix)]] = getattr(module, attr)
    return named


def parse_params(pairs: list[str]) -> dict[str, object]:
    """key=value parameters; comma-separated values become tuples (e.g. pairs=EURUSD,USDJPY)."""
    params: dict[str, object] = {}
    for item in pairs:
        key, _, value = item.partition("=")
        params[key] = tuple(value.split(",")) if "," in value else value
    return params


def as_lists(query: Callable[..., DataFrame], params: dict[str, object]) -> dict[str, object]:
    """Make a single value a list of one where the query's parameter is a list by default."""
    known = inspect.signature(query).parameters
    lists = {k for k in params if k in known and isinstance(known[k].default, (tuple, list))}
    return {k: (v,) if k in lists and isinstance(v, str) else v for k, v in params.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query or job name")
    parser.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result as Parquet")
    parser.add_argument("--out-dir", help="folder for the tables a write job maintains")
    parser.add_argument("--param", action="append", default=[], help="key=value query parameter")
    args = parser.parse_args(argv)

    named = catalogue()
    if args.name not in named:
        parser.error(f"unknown name {args.name!r}; choose from {', '.join(sorted(named))}")
    spark = SparkSession.builder.appName(f"fxroll-{args.name}").getOrCreate()
    params = as_lists(named[args.name], parse_params(args.param))
    if args.out_dir:
        params["out_dir"] = args.out_dir
    result = named[args.name](spark, args.tables, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    main()
