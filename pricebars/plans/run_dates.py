"""The scheduled refresh for many run dates at once.

A run date that cannot be loaded, or whose raw table fails the daily gate, must not keep
the others from being built. Load errors are therefore data here: one plan loads, checks
and models all dates, told apart by ``run_date``, instead of one job per date that raises.

Every table is replaced as a whole once it is complete, so a run that stops midway leaves
old or new tables, and the next run ends with the tables of a clean one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators import marts, quality, staging
from pricebars.plans import ingest
from pricebars.schemas import SUMMARY_COLUMNS
from pricebars.sources import warehouse

RAW, SUMMARY, PERFORMANCE = "raw_by_run_date", "mart_summary_by_run_date", "mart_performance_by_run_date"
STOPPED, MODEL_TESTS = "stopped_run_dates", "model_tests_by_run_date"
KEYS = ("run_date", "symbol")
#: Runs start at six in the morning.
RUN_TIME = "06:00:00"


def refresh_run_dates(spark: SparkSession, snapshots: DataFrame, root: str | None = None) -> DataFrame:
    """Refresh every ``snapshot_date`` of landed ``snapshots`` from its own rows.

    Stores the raw rows of all loadable dates, both marts of those that pass the gate, the
    model tests, and for every stopped date the load errors or failed checks. Returns the
    performance mart with the frames of each symbol's last row. A failed model test fails the
    job after all of this, and leaves the models in place.
    """
    problems = snapshots.select(F.col("snapshot_date").alias("run_date"), F.explode(ingest.load_problems()).alias("reason"))
    refused = problems.groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("observed"))
    dates = refused.select(F.col("run_date").alias("snapshot_date")).distinct()
    typed = ingest.conform_raw(snapshots.join(dates, "snapshot_date", "left_anti"), dt.datetime(1970, 1, 1), keep=("snapshot_date",))
    loaded_at = F.concat_ws(" ", "snapshot_date", F.lit(RUN_TIME)).cast("timestamp_ntz")
    raw = warehouse.replace_table(spark, typed.withColumn("loaded_at", loaded_at).withColumnRenamed("snapshot_date", "run_date"), RAW, root)

    failed = quality.validate_daily_by(raw, ["run_date"]).where(~F.col("passed"))
    stopped = refused.withColumn("step", F.lit("load")).unionByName(
        failed.select("run_date", F.col("check").alias("reason"), "observed", F.lit("gate").alias("step"))
    )
    stopped = warehouse.replace_table(spark, stopped.select("run_date", "step", "reason", "observed"), STOPPED, root)

    staged = staging.stage_bars(raw.join(stopped.select("run_date").distinct(), "run_date", "left_anti"), keep=("run_date",))
    framed = marts.with_rolling_frames(staged, keys=KEYS)
    # The last row of a symbol is found by its number, since rows of one day may be alike.
    summary = warehouse.replace_table(spark, framed.select("run_date", *SUMMARY_COLUMNS, F.col("_row").alias("row_in_symbol")), SUMMARY, root)
    scorecard = warehouse.replace_table(spark, marts.performance_mart(staged, KEYS), PERFORMANCE, root)
    tests = warehouse.replace_table(spark, quality.model_tests_by(staged, scorecard, "run_date"), MODEL_TESTS, root)
    quality.enforce_gate(tests.withColumn("test", F.concat_ws(" ", "run_date", "test")), name_col="test")
    return marts.scorecard_with_latest(scorecard, summary.withColumnRenamed("row_in_symbol", "_row"), KEYS)
