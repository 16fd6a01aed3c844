"""Warehouse tables kept in numbered parts, of which an update rewrites only some.

A part is a symbol bucket, a month, or any other whole number a row belongs to.
Rows lie in ``<root>/<name>/data/v=<version>/part=<n>/`` and are never changed.
An index, itself a warehouse table, names the version that holds each part.
An update writes the touched parts as a new version and then replaces the
index in one step: readers see the table before or after an update, never in
between, and an update that fails leaves the table as it was.

The index has one row per part, so its size depends on the number of parts
and not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.sources import warehouse

PART = "part"
INDEX = "index"


def bucket(column: str, buckets: int) -> Column:
    """The bucket, from 0 to ``buckets`` - 1, that a value falls into."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def month(day: str) -> Column:
    """Months since year 0 of a date, -1 for none."""
    return F.coalesce(F.year(day) * 12 + F.month(day), F.lit(-1))


def part_versions(spark: SparkSession, name: str, root: str | None = None) -> dict[int, str]:
    """The folder that holds each part of a table; empty if it was never written."""
    index = warehouse.read_current(spark, INDEX, f"{root or warehouse.tables_root(spark)}/{name}")
    return {} if index is None else {r[PART]: r["folder"] for r in index.collect()}


def _written_parts(spark: SparkSession, version: str) -> dict[int, str]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(version)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()]
    return {int(n.split("=")[1]): f"{version}/{n}" for n in names if n.startswith(f"{PART}=")}


def write_parts(
    spark: SparkSession,
    rows: DataFrame,
    part: Column,
    name: str,
    root: str | None = None,
    replaced: Iterable[int] | None = None,
) -> DataFrame | None:
    """Replace parts of table ``name`` by ``rows`` and return the table.

    ``rows`` hold all rows of every part they touch. Of the ``replaced`` parts,
    those without rows become empty; all other parts stay as they are. Without
    ``replaced``, ``rows`` are the whole table. A large part is written by several tasks.
    """
    base = f"{root or warehouse.tables_root(spark)}/{name}"
    version = warehouse.new_version_path(spark, "data", base)
    rows.withColumn(PART, part).hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(version)
    gone = None if replaced is None else set(replaced)
    kept = {} if gone is None else {p: f for p, f in part_versions(spark, name, root).items() if p not in gone}
    index = sorted({**kept, **_written_parts(spark, version)}.items())
    entries = spark.createDataFrame(index, f"{PART} int, folder string")
    entries.coalesce(1).write.mode("errorifexists").parquet(warehouse.new_version_path(spark, INDEX, base))
    stored = read_parts(spark, name, root)
    return rows.limit(0) if stored is None else stored


def read_parts(spark: SparkSession, name: str, root: str | None = None, only: Iterable[int] | None = None) -> DataFrame | None:
    """The rows of a table, or of ``only`` some of its parts; None where there are no such parts."""
    folders = part_versions(spark, name, root)
    wanted = folders.keys() if only is None else folders.keys() & set(only)
    return spark.read.parquet(*[folders[p] for p in sorted(wanted)]) if wanted else None
