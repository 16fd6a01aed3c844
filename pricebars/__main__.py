"""Run one job from the command line.

    python -m pricebars JOB TABLES_DIR [--output PATH] [--show N]

JOB is a function of ``pricebars.plans.jobs`` taking (spark, tables_dir), for
example ``build_performance_mart`` or ``validate_raw_full``. The result is
written as Parquet to PATH, or its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricebars.plans import jobs
from pricebars.session import tune


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        takes_tables = list(sig.parameters)[:2] == ["spark", "tables_dir"]
        returns_rows = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and takes_tables and returns_rows:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricebars", description="Run a pricebars job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = tune(SparkSession.builder.appName(f"pricebars-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
