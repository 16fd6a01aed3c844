"""Stream sources: tables read as file streams, and stored tables replayed in parts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricebars.schemas import LANDED_BARS
from pricebars.sources.landing import COMBINED
from pricebars.sources.tables import table_path

# Files of a stored table that one micro-batch reads.
FILES_PER_BATCH = 1000


def table_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files of ``folder`` (optionally only those matching
    ``file_glob``) as a stream; new files are picked up as they appear."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stored_table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream, whether it is one file or a folder of files."""
    path = table_path(tables_dir, name)
    files, jpath = _file_system(spark, path)
    if files.getFileStatus(jpath).isDirectory():
        return table_stream(spark, path, schema, max_files=max_files)
    return table_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet", max_files=max_files)


def stored_table_key(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short key of a stored table that stays the same while files are added to it.

    It is made of the oldest file and its time, so a table written anew gets
    another key, and a stream over it starts from the beginning. Files inside
    partition folders do not count.
    """
    files, jpath = _file_system(spark, table_path(tables_dir, name))
    if not files.getFileStatus(jpath).isDirectory():
        found = [files.getFileStatus(jpath)]
    else:
        found = [s for s in files.listStatus(jpath) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    oldest = min(((s.getModificationTime(), s.getPath().getName()) for s in found), default=(0, ""))
    return hashlib.sha1(f"{oldest[0]}:{oldest[1]}".encode()).hexdigest()[:8]


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def landed_json_stream(spark: SparkSession, landing_root: str, max_files: int | None = None) -> DataFrame:
    """Landed snapshot records as a stream: the combined JSON snapshots under
    ``landing_root`` as the landing step writes them, ``snapshot_date`` taken
    from the dated folders. New snapshot folders are picked up as they land."""
    reader = spark.readStream.schema(LANDED_BARS).option("mode", "FAILFAST")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(f"{landing_root}/{COMBINED}")


def replay_as_files(df: DataFrame, folder: str, files: int, key: str | None = None) -> str:
    """Write a stored table as ``files`` Parquet files so a stream can replay it
    in several micro-batches (rows are spread by ``key`` when given)."""
    parts = df.repartition(files, key) if key else df.repartition(files)
    parts.write.mode("errorifexists").parquet(folder)
    return folder
