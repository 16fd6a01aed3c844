"""History series, correlation groups and models checked against brute force
or held-out accuracy on rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.operators import correlation, history, landed, models
from pricebars.plans import jobs
from pricebars.schemas import RAW_BARS

T0 = dt.datetime(2024, 1, 9, 6, 0)


def bars_frame(spark, rows):
    return spark.createDataFrame([(s, d, o, h, lo, c, v, T0, T0) for (s, d, o, h, lo, c, v) in rows], RAW_BARS)


def walk(symbol, n, seed, start=dt.date(2020, 1, 1), drift=0.0):
    rnd = random.Random(seed)
    price, out, d = 100.0, [], start
    for _ in range(n):
        price *= 1 + drift + rnd.gauss(0, 0.02)
        p = D(f"{price:.4f}")
        out.append((symbol, d, p, p + D("1"), p - D("1"), p, rnd.randint(1000, 5000)))
        d += dt.timedelta(days=1)
    return out


def test_ema_matches_recursion(spark):
    rows = walk("E", 300, 1) + walk("F", 40, 2)
    got = {(r.symbol, r.date): r.ema_20 for r in history.ema_close(history.dedupe_bars(bars_frame(spark, rows))).collect()}
    alpha = 2 / 21
    for sym in ("E", "F"):
        ema = None
        for s, d, _o, _h, _l, c, _v in [r for r in rows if r[0] == sym]:
            ema = float(c) if ema is None else alpha * float(c) + (1 - alpha) * ema
            assert got[(s, d)] == pytest.approx(ema, rel=1e-12)


def test_drawdown_matches_brute_force(spark):
    rows = walk("D", 400, 3) + walk("U", 50, 4, drift=0.05)
    got = {r.symbol: r for r in history.max_drawdown(history.dedupe_bars(bars_frame(spark, rows))).collect()}
    for sym in ("D", "U"):
        series = [(d, c) for s, d, _o, _h, _l, c, _v in rows if s == sym]
        best, peak, peak_date, worst = D(-1), None, None, None
        for d, c in series:
            if peak is None or c > peak:
                peak, peak_date = c, d
            dd = 1 - c / peak
            if dd > best:
                best, worst = dd, (peak_date, d)
        assert got[sym].max_drawdown == best.quantize(D("0.000001"))
        assert (got[sym].peak_date, got[sym].trough_date) == worst


def test_history_merge_is_idempotent_and_order_free(spark, sf001):
    landed_df = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    once = landed.merge_history(landed.history_partials(landed_df))
    days = sorted(r[0] for r in landed_df.select("snapshot_date").distinct().collect())
    half = landed_df.where(F.col("snapshot_date") <= days[len(days) // 2])
    rest = landed_df.where(F.col("snapshot_date") > days[len(days) // 2])
    # Apply the later half first and the earlier half twice.
    partials = landed.history_partials(rest).unionByName(landed.history_partials(half))
    twice_half = landed.merge_history(partials.unionByName(landed.history_partials(half)).dropDuplicates(["symbol", "date", "snapshot_date"]))
    assert sorted(once.collect()) == sorted(twice_half.collect())


def test_correlated_groups_match_brute_force(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    rnd = np.random.default_rng(5)
    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(120)]
    base = rnd.normal(0, 0.02, len(days))
    series = {
        "AAA": base + rnd.normal(0, 0.001, len(days)),
        "BBB": base + rnd.normal(0, 0.001, len(days)),
        "CCC": base + rnd.normal(0, 0.001, len(days)),
        "DDD": rnd.normal(0, 0.02, len(days)),
        "EEE": rnd.normal(0, 0.02, len(days)),
    }
    other = rnd.normal(0, 0.02, len(days))
    series["EEF"] = other
    series["EEG"] = other * 2 + rnd.normal(0, 0.0001, len(days))
    rows = [(s, d, float(r)) for s, rs in series.items() for d, r in zip(days, rs)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    for block in (2, 256):
        pairs = {(r.symbol_a, r.symbol_b): (r.shared, r.corr) for r in correlation.pair_correlations(returns, block=block, chunk_days=30).collect()}
        names = sorted(series)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                assert pairs[(a, b)][0] == len(days)
                assert pairs[(a, b)][1] == pytest.approx(np.corrcoef(series[a], series[b])[0, 1], abs=1e-9)
    groups = {r.symbol: (r.group_id, r.group_size) for r in correlation.correlated_symbol_groups(returns).collect()}
    assert groups == {"AAA": ("AAA", 3), "BBB": ("AAA", 3), "CCC": ("AAA", 3), "EEF": ("EEF", 2), "EEG": ("EEF", 2)}


def test_direction_model_learns_a_pattern(spark):
    # Closes alternate up and down, so "next close above" is predictable from the last return.
    rows, rnd = [], random.Random(9)
    for s in ("P1", "P2", "P3"):
        price, d = 50.0, dt.date(2022, 1, 3)
        for i in range(400):
            price *= 1.03 if i % 2 == 0 else 0.975
            p = D(f"{price * (1 + rnd.uniform(-0.001, 0.001)):.4f}")
            rows.append((s, d, p, p + 1, p - 1, p, rnd.randint(1000, 2000)))
            d += dt.timedelta(days=1)
    bars = history.dedupe_bars(bars_frame(spark, rows))
    scored = models.next_day_direction(bars, dt.date(2022, 12, 1)).where(F.col("actual_up").isNotNull())
    acc = scored.agg(F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double"))).first()[0]
    assert acc > 0.9


def test_anomaly_model_flags_an_injected_spike(spark):
    rows = walk("A", 200, 11)
    s, d, o, h, lo, c, v = rows[150]
    rows[150] = (s, d, o, h, lo, c, v * 500)
    scored = models.bar_anomalies(history.dedupe_bars(bars_frame(spark, rows)))
    top = scored.orderBy(F.col("anomaly_score").desc()).first()
    assert top.date == d and top.is_anomaly


def test_clusters_separate_two_profiles(spark):
    rows = []
    for i in range(4):
        rows += walk(f"CALM{i}", 200, 20 + i)
        wild = walk(f"WILD{i}", 200, 30 + i)
        rows += [(s, dd, o * 3, h * 3 + 50, lo, c * 3, v * 100) for s, dd, o, h, lo, c, v in wild]
    clusters = {r.symbol: r.cluster for r in models.return_clusters(history.dedupe_bars(bars_frame(spark, rows)), k=2).collect()}
    calm = {clusters[f"CALM{i}"] for i in range(4)}
    wild = {clusters[f"WILD{i}"] for i in range(4)}
    assert len(calm) == 1 and len(wild) == 1 and calm != wild


def test_volume_forecast_tracks_steady_volume(spark):
    rows = [("V", dt.date(2023, 1, 2) + dt.timedelta(days=i), D("10"), D("11"), D("9"), D("10"), 10_000 + (i % 3)) for i in range(120)]
    row = models.volume_forecast(history.dedupe_bars(bars_frame(spark, rows))).first()
    assert abs(row.forecast_volume - 10_001) < 200
    assert row.forecast_date.weekday() < 5 and row.forecast_date > row.last_date


def test_fill_and_gaps_agree(spark, sf001):
    # Every filled weekday is a weekday missing from the deduplicated bars.
    filled = jobs.fill_missing_weekdays(spark, sf001).where("filled")
    kept = jobs.dedupe_raw_bars(spark, sf001).where(F.col("close") > 0).select("symbol", "date")
    assert filled.join(kept, ["symbol", "date"]).count() == 0
    assert filled.where(F.dayofweek("date").isin(1, 7)).count() == 0


def test_snapshot_gaps_find_holes_only(spark):
    # Made-up landed rows: snapshot 2 misses 2024-01-08 inside the overlap and is
    # shorter at the start (not a gap); snapshot 3 repeats snapshot 2 in lower case.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    snap1 = [("ABC", d.isoformat(), "2024-01-12") for d in days[:10]]
    snap2 = [("ABC", d.isoformat(), "2024-01-15") for d in days[3:12] if d != dt.date(2024, 1, 8)]
    snap3 = [(" abc", d, "2024-01-16") for _, d, _ in snap2]
    rows = [(s, d, 1.0, 1.0, 1.0, 1.0, 1, "2024-01-15T06:00:00", sd) for s, d, sd in snap1 + snap2 + snap3]
    landed_df = spark.createDataFrame(
        rows, "symbol string, date string, open double, high double, low double, close double, volume bigint, fetched_at string, snapshot_date string"
    )
    got = [tuple(r) for r in landed.snapshot_gaps(landed_df).collect()]
    assert got == [("ABC", "2024-01-15", "2024-01-12", 1, dt.date(2024, 1, 8), dt.date(2024, 1, 8))]


def test_components_on_a_long_chain(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    # A chain n0-n1-...-n63 given in scrambled order, plus a separate pair.
    names = [f"n{i:02d}" for i in range(64)]
    edges = [(names[i + 1], names[i]) for i in range(63)] + [("x1", "x2")]
    comps = correlation.connected_components(spark.createDataFrame(edges, "a string, b string"))
    labels = {r.node: r.label for r in comps.collect()}
    assert {labels[n] for n in names} == {"n00"}
    assert labels["x1"] == labels["x2"] == "x1"


def test_only_links_that_join_new_symbols_leave_their_task(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(70)]
    rows = [(s, d, sign * float(k * k % 17)) for s, sign in (("A", 1), ("B", 2), ("C", 3), ("X", -1)) for k, d in enumerate(days)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    linked = correlation.pair_correlations(returns, block=2, min_shared=60, min_corr=0.9)
    assert sorted((r.symbol_a, r.symbol_b, r.shared) for r in linked.collect()) == [("A", "B", 70), ("A", "C", 70), ("B", "C", 70)]
    links = linked.coalesce(1).selectExpr("symbol_a a", "symbol_b b").mapInPandas(correlation._joining, "a string, b string")
    assert links.count() == 2
