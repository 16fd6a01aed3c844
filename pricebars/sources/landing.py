"""Landed snapshots: JSON Lines bar records in dated folders.

Two layouts sit under one landing root:

* ``<root>/stocks/ticker=<symbol>/snapshot_date=<day>/`` -- one snapshot per
  symbol and UTC day,
* ``<root>/combined/snapshot_date=<day>/`` -- all symbols of a day.

Writes use dynamic partition overwrite, so a rerun for the same day replaces
exactly that day's folders and leaves the others alone. Records carry
symbol, date, open, high, low, close, volume and fetched_at in that order;
the folder names carry the partition values. NULL values are written as
``null`` so every record lists every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.schemas import LANDED_BARS, LANDED_RECORD_COLUMNS

PER_SYMBOL = "stocks"
COMBINED = "combined"


class MissingSnapshotError(FileNotFoundError):
    """The requested run date has no landed snapshot."""


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Dynamic-overwrite JSON write, clustered by folder.

    Spark sizes the writing tasks by data volume: a large day is split among
    several, and small ones share a task.
    """
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*partitions)
        .json(path)
    )


def land_by_symbol(bars: DataFrame, root: str) -> None:
    """Write one snapshot per (symbol, snapshot_date); same-day reruns replace it."""
    records = bars.select(*LANDED_RECORD_COLUMNS, F.col("symbol").alias("ticker"), "snapshot_date")
    _write(records, f"{root}/{PER_SYMBOL}", ["ticker", "snapshot_date"])


def land_combined(bars: DataFrame, root: str) -> None:
    """Write all symbols of each snapshot_date as one dated snapshot.

    Nothing is written for a day without bars: dynamic overwrite only touches
    the folders of days present in ``bars``.
    """
    _write(bars.select(*LANDED_RECORD_COLUMNS, "snapshot_date"), f"{root}/{COMBINED}", ["snapshot_date"])


def read_landed(spark: SparkSession, root: str, layout: str = COMBINED) -> DataFrame:
    """All landed records of a layout, with ``snapshot_date`` from the folders.

    The schema is explicit and the mode FAILFAST, so a corrupt record stops
    the read instead of turning into NULLs.
    """
    reader = spark.read.schema(LANDED_BARS).option("mode", "FAILFAST")
    return reader.json(f"{root}/{layout}")


def read_snapshot(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """The combined snapshot of ``run_date``; a missing one is an error."""
    path = f"{root}/{COMBINED}/snapshot_date={run_date}"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        raise MissingSnapshotError(f"no landed snapshot for {run_date} under {root}")
    cols = [f for f in LANDED_BARS.fields if f.name != "snapshot_date"]
    df = spark.read.schema(T.StructType(cols)).option("mode", "FAILFAST").json(path)
    return df.withColumn("snapshot_date", F.lit(run_date))
