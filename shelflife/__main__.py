"""Run one job by name: ``python -m shelflife JOB DATA_DIR [--show N | --out PATH]``.

The session comes from the usual Spark configuration (spark-submit, spark-defaults
or the environment); with none, Spark starts in local mode.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelflife import entrypoints

_HELPERS = {"raw_items", "landing_listing", "published_items", "cleaned_items", "profiled_rows"}


def job_names() -> list[str]:
    """Names of the runnable jobs in :mod:`shelflife.entrypoints`."""
    names = []
    for name in dir(entrypoints):
        fn = getattr(entrypoints, name)
        if callable(fn) and not name.startswith("_") and name not in _HELPERS:
            if getattr(fn, "__module__", "") == entrypoints.__name__:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the job and prints or writes its result."""
    parser = argparse.ArgumentParser(prog="python -m shelflife", description=__doc__)
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    target.add_argument("--out", help="write the result as Parquet to this URI instead")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelflife-{args.job}").getOrCreate()
    result = getattr(entrypoints, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
