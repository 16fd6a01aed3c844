"""The refresh plan, streaming jobs and approximate statistics. Snapshot rows
built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricebars.operators import quality, staging
from pricebars.plans import jobs

RUN_TS = dt.datetime(2024, 5, 6, 6, 0)
SNAP_SCHEMA = ("symbol string, date string, open double, high double, low double, close double, "
               "volume bigint, fetched_at string, snapshot_date string")


def snapshot(spark, symbols=("MSFT", "GOOGL", "AMZN"), bad=False):
    rows = []
    for k, s in enumerate(symbols):
        for i in range(60):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            p = 10.0 + k + (i % 7) * 0.25
            rows.append((s, d.isoformat(), p, p + 1, p - 1, p + 0.5, 1000 + i, "2024-05-06T05:00:00", "2024-05-06"))
    if bad:
        rows.append(("MSFT", "2024-04-01", 10.0, 11.0, 9.0, 0.0, 10, "2024-05-06T05:00:00", "2024-05-06"))
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_stream_landing_equals_batch(spark, sf001):
    streamed = jobs.stream_land_responses(spark, sf001)
    batch = jobs.parse_response_bars(spark, sf001)
    assert sorted(streamed.collect()) == sorted(batch.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, scale):
    sf001 = f"{data_dir}/{scale}"
    approx = {r.snapshot_date: r.approx_symbols for r in jobs.approx_distinct_symbols_by_snapshot(spark, sf001).collect()}
    exact = {r.snapshot_date: r.symbols for r in jobs.landing_report(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_symbols_bounds(spark, data_dir, scale):
    sf001 = f"{data_dir}/{scale}"
    landed = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    total = landed.count()
    exact = {r.symbol: r["count"] for r in landed.groupBy("symbol").count().collect()}
    got = {r.symbol: r.approx_rows for r in jobs.approx_heavy_symbols(spark, sf001).collect()}
    for s, n in exact.items():
        if n >= 0.01 * total:
            assert s in got
        if n < 0.005 * total:
            assert s not in got
    for s, n in got.items():
        assert abs(n - exact[s]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_close_percentiles_within_rank_error(spark, data_dir, scale):
    sf001 = f"{data_dir}/{scale}"
    staged = jobs._staged(spark, sf001)
    closes = {}
    for r in staged.select("symbol", "close").collect():
        closes.setdefault(r.symbol, []).append(r.close)
    for r in jobs.approx_close_percentiles(spark, sf001).collect():
        values = sorted(closes[r.symbol])
        n = len(values)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "percentile must be an actual close"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_sizes(spark, data_dir, scale):
    sf001 = f"{data_dir}/{scale}"
    staged = jobs._staged(spark, sf001)
    sample = jobs.sample_bars_by_symbol(spark, sf001)
    counts = {r.symbol: r["count"] for r in staged.groupBy("symbol").count().collect()}
    kept = {r.symbol: r["count"] for r in sample.groupBy("symbol").count().collect()}
    for s, n in counts.items():
        k = kept.get(s, 0)
        assert abs(k - n * 0.01) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    # Every sampled row is a staged row.
    assert sample.exceptAll(staged.select(*sample.columns)).count() == 0


def test_history_stream_restart_equals_batch_merge(spark, sf001, scratch_dir):
    from pricebars import schemas
    from pricebars.operators import landed
    from pricebars.streaming import jobs as stream_jobs
    from pricebars.streaming.sources import replay_as_files, table_stream

    folder = replay_as_files(spark.read.parquet(f"{sf001}/landed_bars.parquet"), f"{scratch_dir}/in", 6, "snapshot_date")
    source = table_stream(spark, folder, schemas.LANDED_BARS, max_files=1)
    first = stream_jobs.upsert_history(source, scratch_dir, f"{scratch_dir}/cp", available_now=False)
    stream_jobs.stop_after_batches(first, 2)
    stream_jobs.run_until_done(stream_jobs.upsert_history(source, scratch_dir, f"{scratch_dir}/cp"))
    streamed = stream_jobs.current_history(spark, scratch_dir)
    batch = landed.merge_history(landed.history_partials(spark.read.parquet(f"{sf001}/landed_bars.parquet")))
    assert sorted(streamed.collect()) == sorted(batch.collect())


@pytest.mark.parametrize("run_date", [None, "2024-12-20"])
def test_refresh_of_a_run_date(spark, sf001, run_date):
    from tests.helpers import assert_same, duck

    summary = jobs.daily_refresh(spark, sf001, run_date=run_date)
    sql = f"""
        SELECT symbol, CAST(count(*) AS BIGINT) AS days,
               CAST(max(CAST(CAST(close AS VARCHAR) AS DECIMAL(10,4))) AS DECIMAL(10,4)) AS max_close
        FROM run_snapshots WHERE snapshot_date = '{run_date or "2024-12-31"}' GROUP BY symbol
    """
    assert_same(summary, duck(sf001), sql)
    assert sorted(jobs.rerun_refresh_after_stop(spark, sf001, run_date=run_date).collect()) == sorted(summary.collect())


def test_refresh_takes_latest_snapshot_that_passes(spark, sf001):
    gate = jobs.refresh_gate_by_snapshot(spark, sf001).collect()
    latest = max({r.snapshot_date for r in gate} - {r.snapshot_date for r in gate if not r.passed})
    landed = spark.read.parquet(f"{sf001}/landed_bars.parquet").where(F.col("snapshot_date") == latest)
    counts = {r.symbol: r["count"] for r in landed.groupBy("symbol").count().collect()}
    assert {r.symbol: r.days for r in jobs.refresh_latest_valid_snapshot(spark, sf001).collect()} == counts


def test_staging_view_follows_a_load(spark, sf001):
    jobs.build_staging(spark, sf001)
    loaded = jobs.load_raw_snapshot(spark, sf001)
    assert spark.table(staging.STAGING_VIEW).count() == staging.stage_bars(loaded).count()


def test_failed_model_test_fails_the_job(spark, sf001, monkeypatch):
    report = spark.createDataFrame([("not_null_stg_close", False, 2)], "test string, passed boolean, observed long")
    monkeypatch.setattr(quality, "model_tests", lambda *_: report)
    with pytest.raises(quality.QualityGateError, match="not_null_stg_close"):
        jobs.test_models(spark, sf001)


def test_quality_counts_from_landed_json(spark, sf001, scratch_dir):
    from pricebars.sources import landing
    from pricebars.streaming import jobs as stream_jobs
    from pricebars.streaming.sources import landed_json_stream

    landed_df = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    landing.land_combined(landed_df, f"{scratch_dir}/landing")
    source = landed_json_stream(spark, f"{scratch_dir}/landing", max_files=50)
    stream_jobs.run_until_done(stream_jobs.quality_counts(source, f"{scratch_dir}/counts", f"{scratch_dir}/cp"))
    streamed = stream_jobs.current_quality_counts(spark, f"{scratch_dir}/counts")
    assert sorted(streamed.collect()) == sorted(quality.landed_quality(landed_df).collect())
