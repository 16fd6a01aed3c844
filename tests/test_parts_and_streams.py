"""Tables kept in parts, and streams that go on where their last run ended.
Bars built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from pricebars.operators import landed, quality
from pricebars.plans import jobs
from pricebars.schemas import RAW_BARS
from pricebars.sources import parts
from pricebars.streaming import jobs as stream_jobs

LOADED = dt.datetime(2024, 1, 1)


def raw_bars(spark, symbols, days=range(40), close=10.0):
    rows = []
    for k, symbol in enumerate(symbols):
        for i in days:
            p = close + k + i % 5
            rows.append((symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), p, p + 2, p - 1, p + 1, 100 + i, LOADED, LOADED))
    text = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, "
                                       "volume long, fetched_at timestamp_ntz, loaded_at timestamp_ntz")
    return text.select(*[F.col(f.name).cast(f.dataType) for f in RAW_BARS.fields])


def test_replaced_part_without_rows_is_empty(spark, scratch_dir):
    rows = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k int, v string")
    parts.write_parts(spark, rows, F.col("k"), "t", scratch_dir)
    left = parts.write_parts(spark, rows.where("k = 1").withColumn("v", F.lit("new")), F.col("k"), "t", scratch_dir, replaced=[1, 2])
    assert sorted(map(tuple, left.collect())) == [(0, "a"), (1, "new")]
    assert parts.read_parts(spark, "t", scratch_dir, only=[2]) is None


def test_failed_update_leaves_the_table(spark, scratch_dir):
    rows = spark.createDataFrame([(0, "a"), (1, "b")], "k int, v string")
    parts.write_parts(spark, rows, F.col("k"), "t", scratch_dir)
    broken = rows.withColumn("v", F.when(F.col("k") == 1, F.raise_error(F.lit("broken row"))).otherwise("new"))
    with pytest.raises(Exception, match="broken row"):
        parts.write_parts(spark, broken, F.col("k"), "t", scratch_dir, replaced=[0, 1])
    assert sorted(map(tuple, parts.read_parts(spark, "t", scratch_dir).collect())) == [(0, "a"), (1, "b")]


def _append(rows, folder):
    rows.write.mode("append").parquet(folder)


def test_history_stream_goes_on_with_new_files(spark, sf001, scratch_dir):
    """The landed table is a folder; a later run reads only what was added to it."""
    everything = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    days = sorted(r[0] for r in everything.select("snapshot_date").distinct().collect())
    later = F.col("snapshot_date") > days[len(days) // 2]
    folder = f"{scratch_dir}/landed_bars.parquet"
    # The newer snapshots land first.
    _append(everything.where(later).repartition(3), folder)
    first = jobs.stream_upsert_history(spark, scratch_dir)
    batch = landed.merge_history(landed.history_partials(everything.where(later)))
    assert sorted(first.collect()) == sorted(batch.collect())
    assert sorted(jobs.stream_upsert_history(spark, scratch_dir).collect()) == sorted(batch.collect())
    _append(everything.where(~later), folder)
    batch = landed.merge_history(landed.history_partials(everything))
    second = jobs.stream_upsert_history(spark, scratch_dir)
    assert sorted(second.collect()) == sorted(batch.select(*second.columns).collect())


def test_history_batch_touches_only_its_months(spark, scratch_dir):
    schema = ("symbol string, date string, open double, high double, low double, close double, "
              "volume bigint, fetched_at string, snapshot_date string")

    def rows(month, fetched, close):
        return spark.createDataFrame(
            [(s, f"2024-{month:02}-{d:02}", 1.0, 9.0, 1.0, close, 5, f"{fetched}T00:00:00", fetched) for s in "AB" for d in (3, 4)], schema)

    folder = f"{scratch_dir}/landed_bars.parquet"
    _append(rows(1, "2024-02-01", 2.0).unionByName(rows(2, "2024-03-01", 2.0)), folder)
    jobs.stream_upsert_history(spark, scratch_dir)
    base, _ = jobs._stream_dirs(spark, scratch_dir, "bar-history", "landed_bars")
    before = parts.part_versions(spark, stream_jobs.HISTORY_TABLE, base)
    # An older fetch of February's bars arrives late, with an undated row.
    _append(rows(2, "2024-02-20", 7.0).unionByName(rows(2, "2024-02-21", 7.0).limit(1).withColumn("date", F.lit(None).cast("string"))), folder)
    history = jobs.stream_upsert_history(spark, scratch_dir)
    after = parts.part_versions(spark, stream_jobs.HISTORY_TABLE, base)
    assert [p for p in after if after[p] != before.get(p)] == [-1, 2024 * 12 + 2]
    february = history.where("month(date) = 2").collect()
    assert {(float(r.close), r.versions) for r in february} == {(2.0, 2)} and len(february) == 4
