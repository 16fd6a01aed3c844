"""Warehouse tables with all-or-nothing replacement.

A table lives in ``<root>/<name>/`` as a series of version folders
``v=<sortable id>``. A replacement writes a complete new version; Spark's
job commit writes ``_SUCCESS`` only once every task has committed, so the
current version is the newest folder holding that marker. A failed or
interrupted write therefore never becomes visible, and the previous rows stay
in place. The session catalog is pointed at the current version so the table
can be queried by name.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricebars.session import work_root

COMMIT_MARKER = "_SUCCESS"


def tables_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/warehouse"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Committed version folders of a table, oldest first."""
    base = f"{root or tables_root(spark)}/{name}"
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, COMMIT_MARKER)):
                out.append(child.toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def current_location(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    versions = list_versions(spark, name, root)
    return versions[-1] if versions else None


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root or tables_root(spark)}/{name}/v={stamp}"


def register(spark: SparkSession, name: str, location: str) -> None:
    """Point catalog table ``name`` at ``location`` (create it if absent).

    A session view of the same name would shadow the table, so it is dropped.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Replace all rows of table ``name`` with ``df`` in one step; return the stored rows.

    The new rows are written to a fresh version folder first. Only after the
    write commits does the table switch to it, so a failure midway keeps the
    old rows and a rerun with the same input stores the same rows again.
    """
    path = new_version_path(spark, name, root)
    df.write.mode("errorifexists").parquet(path)
    register(spark, name, path)
    return spark.read.parquet(path)


def read_current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The committed rows of table ``name``, or None when it was never written."""
    location = current_location(spark, name, root)
    if location is None:
        return None
    return spark.read.parquet(location)
