"""Runnable jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that store tables write them under the session's shared work folder
(``spark.checkpoint.dir``) and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators import backtests, correlation, coverage, drift, history, marts, payloads, profiling, quality
from pricebars.operators import repair, reports, sampling, signals, staging, versions
from pricebars.operators import landed as landed_ops
from pricebars.operators import models as ml_models
from pricebars.plans import ingest, models, rebuild, refresh, run_dates
from pricebars import schemas
from pricebars.session import ensure_checkpoint_dir
from pricebars.sources import landing, tables, warehouse
from pricebars.streaming import jobs as stream_jobs
from pricebars.streaming.sources import replay_as_files, stored_table_key, stored_table_stream, table_stream


#: The date after which a bar date is an error, as in the quality checks.
AS_OF = dt.date(2025, 1, 1)


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """The warehouse folder for tables built from one input folder.

    Stored tables persist across runs (a rerun replaces or re-applies), and
    runs over different input folders never mix.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    key = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark)}/datasets/{key}"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_prices(spark, tables_dir)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_bars(_raw(spark, tables_dir))


def build_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging view over the raw table and return it."""
    models.publish_raw(spark, _raw(spark, tables_dir))
    return models.build_staging_view(spark)


def build_summary_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the daily summary mart; return the stored rows."""
    models.publish_raw(spark, _raw(spark, tables_dir))
    return models.build_summary(spark, root=dataset_root(spark, tables_dir))


def build_performance_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the per-symbol performance scorecard; return the stored rows."""
    models.publish_raw(spark, _raw(spark, tables_dir))
    return models.build_performance(spark, root=dataset_root(spark, tables_dir))


def _checked(report: DataFrame, enforce: bool) -> DataFrame:
    """Print the report's totals; with ``enforce``, stop naming every failed check."""
    report = report.cache()
    passed, failed = quality.report_totals(report)
    print(f"checks passed: {passed}, failed: {failed}")
    if enforce:
        quality.enforce_gate(report)
    return report


def validate_raw_full(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """The fourteen-check report over the raw table, every check run.

    With ``enforce`` the job then fails naming every failed check, which is
    how a pipeline blocks later steps (see ``plans.refresh``).
    """
    return _checked(quality.validate_raw_full(_raw(spark, tables_dir)), enforce)


def validate_raw_daily(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """The scheduled run's eight-check report over the raw table (gate with ``enforce``)."""
    return _checked(quality.validate_raw_daily(_raw(spark, tables_dir)), enforce)


def test_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build staging and the stored scorecard, then test them; returns the test report.

    A failed test fails the job and leaves the models in place.
    """
    models.publish_raw(spark, _raw(spark, tables_dir))
    scorecard = models.build_performance(spark, root=dataset_root(spark, tables_dir))
    report = quality.model_tests(spark.table(staging.STAGING_VIEW), scorecard).cache()
    quality.enforce_gate(report, name_col="test")
    return report


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held and highest close per raw symbol text (NULL symbol its own group), as logged at the end of a run."""
    return models.run_summary(_raw(spark, tables_dir))


def performance_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard computed without storing it (input of the ranking reports)."""
    return marts.performance_mart(_staged(spark, tables_dir))


# --- reports over staged bars and the scorecard -----------------------------


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance scorecard per symbol and calendar month."""
    return reports.monthly_performance(_staged(spark, tables_dir))


def weekday_direction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up, down and flat days and win rate per symbol and weekday (Sunday 0)."""
    return reports.weekday_direction_counts(_staged(spark, tables_dir))


def performance_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction counts and win rates rolled up symbol -> watchlist exchange -> total."""
    return reports.performance_by_exchange(_staged(spark, tables_dir), tables.watchlist(spark, tables_dir))


def top_win_rate_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten scorecard symbols with the highest win rate."""
    return reports.top_win_rate_symbols(performance_scorecard(spark, tables_dir))


def largest_intraday_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred staged bars with the largest absolute percent change from open to close."""
    return reports.largest_intraday_moves(_staged(spark, tables_dir))


def rank_symbols_by_avg_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorecard symbol numbered by rounded average close, highest first."""
    return reports.rank_symbols_by_avg_close(performance_scorecard(spark, tables_dir))


def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: symbols up, down and flat, total volume and the advance ratio."""
    return reports.market_breadth_daily(_staged(spark, tables_dir))


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged symbol's latest bar (its real last close, not its highest)."""
    return reports.latest_bar_per_symbol(_staged(spark, tables_dir))


def moving_average_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a symbol's 7-row average crosses its 30-row average (golden or death)."""
    ensure_checkpoint_dir(spark)
    return signals.moving_average_crossovers(_staged(spark, tables_dir))


def new_52_week_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that set a new 252-row high once a symbol has 252 rows."""
    ensure_checkpoint_dir(spark)
    return signals.new_52_week_highs(_staged(spark, tables_dir))


def missing_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays without a staged bar strictly inside each symbol's first and last date."""
    return history.missing_weekdays(_staged(spark, tables_dir))


# --- deduplicated history and its series ------------------------------------


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dedupe_bars(_raw(spark, tables_dir))


def dedupe_raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per normalised (symbol, date): the most recently fetched version."""
    return _deduped(spark, tables_dir)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close returns (8 places) over the deduplicated bars with close > 0."""
    return history.daily_returns(_deduped(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's worst fall from its running peak close, with peak and trough dates."""
    return history.max_drawdown(_deduped(spark, tables_dir))


def rolling_volatility_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-row sample standard deviation of daily returns, once 30 returns exist."""
    return history.rolling_volatility(daily_returns(spark, tables_dir))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose volume exceeds three times the mean of the previous 30 volumes."""
    return history.volume_spikes(_deduped(spark, tables_dir))


def ema_close_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recursive 20-period exponential moving average of close per symbol."""
    return history.ema_close(_deduped(spark, tables_dir))


def fill_missing_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free weekday close series per symbol, carrying the last close forward."""
    return history.fill_missing_weekdays(_deduped(spark, tables_dir))


# --- raw-table profiles and row-level quality --------------------------------


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised (symbol, date) keys held by several raw rows, and whether the copies agree."""
    return profiling.duplicate_key_report(_raw(spark, tables_dir))


def symbol_normalization_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw symbol spellings that normalise to a code shared with another spelling."""
    return profiling.symbol_normalization_conflicts(_raw(spark, tables_dir))


def profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and min/max (as text) of every raw column."""
    return profiling.profile_columns(_raw(spark, tables_dir))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised raw symbols that no watchlist entry asks for."""
    return profiling.unknown_symbols(_raw(spark, tables_dir), tables.watchlist(spark, tables_dir))


def landing_lag_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their date bars reached the raw table, per stored symbol."""
    return profiling.landing_lag_by_symbol(_raw(spark, tables_dir))


def violations_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level check violations per raw symbol text and check."""
    return quality.violations_by_symbol(_raw(spark, tables_dir))


def landed_quality_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level price checks and repeated keys per landed snapshot date, before any load."""
    return quality.landed_quality(tables.landed_bars(spark, tables_dir))


# --- payloads, landing and history ------------------------------------------


def parse_response_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per (request, date entry) of every well-formed stored response."""
    return payloads.parse_response_bars(tables.api_responses(spark, tables_dir))


def quarantine_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every response; the non-ok ones are stored with their body for replay."""
    responses = tables.api_responses(spark, tables_dir)
    root = dataset_root(spark, tables_dir)
    warehouse.replace_table(spark, payloads.quarantined_responses(responses), "quarantined_responses", root)
    return payloads.classify_responses(responses)


def response_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and distinct symbols per UTC request day and outcome."""
    return payloads.response_outcomes_daily(tables.api_responses(spark, tables_dir))


def preview_payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three bars of each well-formed response, in body order."""
    return payloads.preview_payload_bars(tables.api_responses(spark, tables_dir))


def fetch_and_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stored responses run by run; a malformed one stops its day's run only."""
    root = dataset_root(spark, tables_dir)
    landed, report = ingest.fetch_and_land(spark, tables.api_responses(spark, tables_dir), f"{root}/landing", root)
    counts = {r["verdict"]: r["count"] for r in report.responses.groupBy("verdict").count().collect()}
    print(
        f"landed {report.records} records for {report.symbols} symbols; {counts.get('skip', 0)} responses skipped and "
        f"{counts.get('stop', 0)} runs stopped, listed in table {ingest.LANDING_REPORT}"
    )
    return landed


def land_valid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the latest well-formed response per symbol and day; store all others with their outcome."""
    root = dataset_root(spark, tables_dir)
    landed, rejected = ingest.land_valid_responses(
        spark, tables.api_responses(spark, tables_dir), f"{root}/valid-landing", root
    )
    totals = landed.agg(F.count(F.lit(1)).alias("records"), F.count_distinct("symbol").alias("symbols")).first()
    print(f"landed {totals.records} records for {totals.symbols} symbols; the rest is in table {rejected}")
    return landed


def landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct symbol texts and most rows of one symbol per landed snapshot date."""
    return landed_ops.landing_report(tables.landed_bars(spark, tables_dir))


def approx_distinct_symbols_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct symbol texts per landed snapshot date."""
    return landed_ops.approx_distinct_symbols(tables.landed_bars(spark, tables_dir))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols holding at least 1% of all landed records, with their counts."""
    landed = tables.landed_bars(spark, tables_dir)
    counts = landed_ops.symbol_counts(landed)
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return landed_ops.heavy_symbols(counts, total)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed (symbol, date) keys whose values changed between fetches, with first and last close."""
    return landed_ops.bar_revisions(tables.landed_bars(spark, tables_dir))


def latest_snapshot_dates(landed: DataFrame, n: int) -> list[str]:
    """The ``n`` greatest distinct snapshot dates, newest first."""
    rows = landed.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(n).collect()
    return [r[0] for r in rows]


def snapshot_diff(spark: SparkSession, tables_dir: str, old_date: str | None = None, new_date: str | None = None) -> DataFrame:
    """Bars added, removed or changed between two landed snapshot dates (default: the two latest)."""
    landed = tables.landed_bars(spark, tables_dir)
    if old_date is None or new_date is None:
        newest = latest_snapshot_dates(landed, 2)
        new_date = new_date or newest[0]
        old_date = old_date or (newest[1] if len(newest) > 1 else newest[0])
    return landed_ops.snapshot_diff(landed, old_date, new_date)


def symbol_history_gaps_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars missing from a symbol's snapshot that its previous snapshot held, within
    the dates both cover: the mark of a truncated or partial fetch."""
    return landed_ops.snapshot_gaps(tables.landed_bars(spark, tables_dir))


def merge_snapshots_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every landed snapshot into the persistent bar history and return it."""
    return ingest.upsert_history(spark, tables.landed_bars(spark, tables_dir), dataset_root(spark, tables_dir))


def stale_watchlist_symbols(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    """Active watchlist entries with no landed bar in the latest ``window`` snapshot dates."""
    landed = tables.landed_bars(spark, tables_dir)
    return landed_ops.stale_watchlist(tables.watchlist(spark, tables_dir), landed, latest_snapshot_dates(landed, window))


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist entry: requests, ok requests, landed rows and raw rows."""
    return landed_ops.watchlist_coverage(
        tables.watchlist(spark, tables_dir),
        tables.api_responses(spark, tables_dir),
        tables.landed_bars(spark, tables_dir),
        _raw(spark, tables_dir),
    )


def load_raw_snapshot(spark: SparkSession, tables_dir: str, run_date: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Replace the raw table with one run date's landed records and return its rows.

    The staging view then reads the new rows.
    """
    ensure_checkpoint_dir(spark)
    landed = tables.landed_bars(spark, tables_dir)
    run_date = run_date or latest_snapshot_dates(landed, 1)[0]
    run_ts = run_ts or dt.datetime.combine(dt.date.fromisoformat(run_date), dt.time(6, 0))
    snapshot = landed.where(F.col("snapshot_date") == run_date)
    loaded = ingest.load_raw(spark, snapshot, run_ts, models.RAW_TABLE, dataset_root(spark, tables_dir))
    models.build_staging_view(spark)
    report = warehouse.replace_table(spark, ingest.rows_per_symbol(loaded), models.LOAD_REPORT_TABLE, dataset_root(spark, tables_dir))
    total = report.agg(F.sum("count")).first()[0]
    print(f"loaded {total} rows for {run_date}; rows per symbol are in table {models.LOAD_REPORT_TABLE}")
    return loaded


def discover_landed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the records as JSON snapshots, then infer, register and list their schema."""
    root = ensure_checkpoint_dir(spark)
    location = f"{root}/landing-{uuid.uuid4().hex[:8]}"
    landing.land_combined(tables.landed_bars(spark, tables_dir), location)
    return ingest.discover_schema(spark, f"{location}/{landing.COMBINED}", "landed_records")


# --- row-level quality, sampling and approximate statistics ----------------


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store clean and quarantined raw rows as two tables; return the quarantined rows."""
    root = dataset_root(spark, tables_dir)
    clean, bad = quality.split_bad_bars(_raw(spark, tables_dir))
    warehouse.replace_table(spark, clean, "raw_prices_clean", root)
    return warehouse.replace_table(spark, bad, "raw_prices_quarantine", root)


def sample_bars_by_symbol(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of staged bars at ``fraction`` (the same rate for every symbol)."""
    return sampling.sample_by_symbol(_staged(spark, tables_dir), fraction, seed)


def approx_close_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of close per staged symbol."""
    return sampling.close_percentiles(_staged(spark, tables_dir))


# --- the scheduled refresh ----------------------------------------------------


def _refresh_inputs(snapshots: DataFrame, run_date: str | None, run_ts: dt.datetime | None) -> tuple[DataFrame, dt.datetime]:
    """The rows of one run date (default the latest) and the run's time."""
    run_date = run_date or latest_snapshot_dates(snapshots, 1)[0]
    run_ts = run_ts or dt.datetime.combine(dt.date.fromisoformat(run_date), dt.time(6, 0))
    return snapshots.where(F.col("snapshot_date") == run_date), run_ts


def daily_refresh(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, run_ts: dt.datetime | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load the run date's snapshot, gate it, rebuild staging and marts, test, summarise."""
    ensure_checkpoint_dir(spark)
    snapshot, run_ts = _refresh_inputs(tables.run_snapshots(spark, tables_dir), run_date, run_ts)
    return refresh.daily_refresh(spark, snapshot, run_ts, dataset_root(spark, tables_dir), as_of=as_of)


def daily_refresh_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every landed run date; those that fail the load or the gate are reported, the others built."""
    ensure_checkpoint_dir(spark)
    return run_dates.refresh_run_dates(spark, tables.run_snapshots(spark, tables_dir), dataset_root(spark, tables_dir))


def refresh_latest_valid_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh for the latest snapshot of single fetches that passes the daily gate.

    Newer snapshots that fail it are passed over; without any that passes, the
    job fails and changes no table.
    """
    checks = refresh_gate_by_snapshot(spark, tables_dir)
    valid = checks.groupBy("snapshot_date").agg(F.every("passed").alias("valid")).where("valid")
    run_date = valid.agg(F.max("snapshot_date")).first()[0]
    if run_date is None:
        raise quality.QualityGateError("no landed snapshot passes the daily checks")
    snapshot, run_ts = _refresh_inputs(tables.landed_bars(spark, tables_dir), run_date, None)
    return refresh.daily_refresh(spark, snapshot, run_ts, dataset_root(spark, tables_dir))


def rerun_refresh_after_stop(spark: SparkSession, tables_dir: str, run_date: str | None = None, run_ts: dt.datetime | None = None, stop_after: str = "summary_mart") -> DataFrame:
    """A refresh stopped after ``stop_after`` and rerun; ends like one clean run."""
    ensure_checkpoint_dir(spark)
    snapshot, run_ts = _refresh_inputs(tables.run_snapshots(spark, tables_dir), run_date, run_ts)
    return refresh.rerun_after_stop(spark, snapshot, run_ts, stop_after, dataset_root(spark, tables_dir))


def rebuild_warehouse_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw table and both marts from the stored service responses alone."""
    return rebuild.rebuild_warehouse(spark, tables.api_responses(spark, tables_dir), dataset_root(spark, tables_dir))


def refresh_gate_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily gate over every landed snapshot as the load would store it:
    (snapshot_date, check, passed, observed). Shows which run dates a refresh
    can pass before any load is attempted."""
    landed = tables.landed_bars(spark, tables_dir)
    typed = ingest.conform_raw(landed, dt.datetime(1970, 1, 1), checked=False, keep=("snapshot_date",))
    return quality.validate_daily_by(typed, ["snapshot_date"])


def incremental_summary_mart(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The summary mart built from rows loaded before ``cut`` and updated with the rest."""
    mart = refresh.incremental_summary(spark, _raw(spark, tables_dir), cut, root=dataset_root(spark, tables_dir))
    return mart.select("symbol", "price_date", "close", "moving_avg_7d", "moving_avg_30d", "week_52_high", "week_52_low")


# --- versions of bars, repair and backtests -------------------------------------


def bar_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar's versions and the time in which each was the latest known."""
    return versions.validity_periods(tables.landed_bars(spark, tables_dir))


def moving_averages_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per past run, the moving averages its data gave then and those that later corrections give."""
    return versions.averages_as_known(tables.landed_bars(spark, tables_dir))


def backtest_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth from holding each symbol only while its short average is above its long one."""
    return backtests.moving_average_holding(backtests.sound_bars(_raw(spark, tables_dir)))


def backtest_momentum_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth from holding each month the tenth of all symbols that rose most over a year."""
    return backtests.momentum_portfolio(backtests.sound_bars(_raw(spark, tables_dir)))


def repair_raw_from_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar history with faulty or missing raw bars replaced by sound landed ones.

    Stores it, and beside it the keys that no sound row can repair.
    """
    root = dataset_root(spark, tables_dir)
    merged = warehouse.replace_table(spark, repair.merged_by_soundness(_raw(spark, tables_dir), tables.landed_bars(spark, tables_dir)), "repair_candidates", root)
    warehouse.replace_table(spark, merged.where("source IS NULL").select("symbol", "date"), "unrepairable_bars", root)
    return warehouse.replace_table(spark, merged.where("source IS NOT NULL"), "repaired_bars", root)


def price_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each symbol's closes and volumes moved from one run's snapshot to the next."""
    return drift.price_drift(tables.run_snapshots(spark, tables_dir))


def landed_coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct symbols and bars for every span of months, from stored summaries."""
    summaries = coverage.snapshot_summaries(tables.landed_bars(spark, tables_dir))
    return coverage.coverage_by_span(warehouse.replace_table(spark, summaries, "snapshot_summaries", dataset_root(spark, tables_dir)))


def plan_service_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next request of every active watchlist symbol within the service's daily calls."""
    return coverage.plan_requests(tables.watchlist(spark, tables_dir), tables.landed_bars(spark, tables_dir))


# --- streaming ----------------------------------------------------------------


def _stream_dirs(spark: SparkSession, tables_dir: str, name: str, table: str) -> tuple[str, str]:
    """The folder that stream ``name`` over a stored table keeps its output in, and its checkpoint folder.

    Both stay the same from run to run, so that a run takes up where the last one ended.
    """
    base = f"{dataset_root(spark, tables_dir)}/streams/{name}-{stored_table_key(spark, tables_dir, table)}"
    return base, f"{base}/checkpoint"


def stream_land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed through a stream; returns the bars, sets the rest aside with outcome."""
    base, checkpoint = _stream_dirs(spark, tables_dir, "land-responses", tables.API_RESPONSES)
    source = stored_table_stream(spark, tables_dir, tables.API_RESPONSES, schemas.API_RESPONSES)
    stream_jobs.run_until_done(stream_jobs.land_responses(source, base, checkpoint))
    return stream_jobs.landed_response_bars(spark, base)


def stream_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar history kept current from a stream of the landed records."""
    base, checkpoint = _stream_dirs(spark, tables_dir, "bar-history", tables.LANDED_BARS)
    source = stored_table_stream(spark, tables_dir, tables.LANDED_BARS, schemas.LANDED_BARS)
    stream_jobs.run_until_done(stream_jobs.upsert_history(source, base, checkpoint))
    return stream_jobs.current_history(spark, base)


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-snapshot violation counts kept from a stream of the landed records."""
    base, checkpoint = _stream_dirs(spark, tables_dir, "quality-counts", tables.LANDED_BARS)
    source = stored_table_stream(spark, tables_dir, tables.LANDED_BARS, schemas.LANDED_BARS)
    stream_jobs.run_until_done(stream_jobs.quality_counts(source, f"{base}/counts", checkpoint))
    return stream_jobs.current_quality_counts(spark, f"{base}/counts")


def stream_fetch_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct symbols per hour of fetch time, from a windowed stream."""
    base, checkpoint = _stream_dirs(spark, tables_dir, "fetch-counts", tables.LANDED_BARS)
    source = stored_table_stream(spark, tables_dir, tables.LANDED_BARS, schemas.LANDED_BARS)
    stream_jobs.run_until_done(stream_jobs.fetch_counts_hourly(source, base, checkpoint))
    return stream_jobs.current_hourly_counts(spark, base)


def stream_restart_from_checkpoint(spark: SparkSession, tables_dir: str, stop_after: int = 2, batches: int = 4) -> DataFrame:
    """Rehearse a restart: copy landed records through a stream that is stopped after
    ``stop_after`` of about ``batches`` micro-batches and restarted from its checkpoint;
    returns the sink's rows. Each rehearsal has a folder of its own."""
    base = f"{ensure_checkpoint_dir(spark)}/streams/copy-records-{uuid.uuid4().hex[:8]}"
    landed = tables.landed_bars(spark, tables_dir)
    files = max(batches, landed.rdd.getNumPartitions())
    folder = replay_as_files(landed, f"{base}/input", files)
    source = table_stream(spark, folder, schemas.LANDED_BARS, max_files=-(-files // batches))
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    first = stream_jobs.copy_records(source, sink, checkpoint, available_now=False)
    stream_jobs.stop_after_batches(first, stop_after)
    stream_jobs.run_until_done(stream_jobs.copy_records(source, sink, checkpoint))
    return spark.read.schema(schemas.LANDED_BARS).parquet(sink)


# --- correlation groups and models -----------------------------------------------


def correlated_symbol_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of symbols whose daily returns correlate at 0.9 or more over 60+ shared dates."""
    ensure_checkpoint_dir(spark)
    return correlation.correlated_symbol_groups(daily_returns(spark, tables_dir))


def next_day_direction_model(
    spark: SparkSession, tables_dir: str, holdout_days: int = 90, as_of: dt.date = AS_OF
) -> DataFrame:
    """Train on bars older than the last ``holdout_days`` days; score the recent ones.

    Bars dated after ``as_of`` are errors and take no part.
    """
    ensure_checkpoint_dir(spark)
    bars = _deduped(spark, tables_dir).where(F.col("date") <= F.lit(as_of))
    last = bars.agg(F.max("date")).first()[0]
    return ml_models.next_day_direction(bars, last - dt.timedelta(days=holdout_days))


def bar_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deduplicated bar scored by how unusual its return, range and volume are for its symbol."""
    ensure_checkpoint_dir(spark)
    return ml_models.bar_anomalies(_deduped(spark, tables_dir))


def symbol_return_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Symbols clustered (k-means) by return, volatility, range and volume profiles."""
    ensure_checkpoint_dir(spark)
    return ml_models.return_clusters(_deduped(spark, tables_dir), k)


def volume_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Next-weekday volume per symbol from a pooled regression on lagged log volumes.

    Bars dated after ``as_of`` are errors and take no part.
    """
    ensure_checkpoint_dir(spark)
    return ml_models.volume_forecast(_deduped(spark, tables_dir).where(F.col("date") <= F.lit(as_of)))
