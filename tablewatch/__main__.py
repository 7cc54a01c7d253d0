"""Run a ready-made job from the command line.

    python -m tablewatch full_run /data/warehouse --store /data/quality
    python -m tablewatch score_history /data/warehouse --output /data/reports/scores

The job is any function of ``tablewatch.plans.jobs``, ``.analysis``,
``.operations`` or ``.streams`` that takes (spark, folder); its result is shown, or written as
Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from .functions.expressions import utc_now
from .plans import analysis, jobs, operations, streams

MODULES = (jobs, analysis, operations, streams)


def available() -> dict:
    """Job name -> function, for every public job taking (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in (
                    "DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, show or write its result."""
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="tablewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", help="point in time to judge freshness at (default: now)")
    parser.add_argument("--store", help="folder of the stores to add to (default: new ones)")
    parser.add_argument("--output", help="write the result to this new folder as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tablewatch {args.job}").getOrCreate()
    fn = jobs_by_name[args.job]
    options = {"as_of": args.as_of or utc_now(), "store": args.store}
    kwargs = {k: v for k, v in options.items() if k in inspect.signature(fn).parameters}
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
