"""Frames computed in small segments equal those over a whole symbol."""

from __future__ import annotations

import pytest

from pricebars.operators import marts, signals, staging

FRAME_COLS = ["symbol", "price_date", "close", "high", "low",
              "moving_avg_7d", "moving_avg_30d", "week_52_high", "week_52_low"]


@pytest.fixture
def staged(spark, sf001):
    return staging.stage_bars(spark.read.parquet(f"{sf001}/raw_prices.parquet"))


def test_small_segments_equal_whole_symbols(staged):
    whole = marts.with_rolling_frames(staged).select(*FRAME_COLS, "_row")
    split = marts.with_rolling_frames(staged, segment_rows=300).select(*FRAME_COLS, "_row")
    assert sorted(whole.collect()) == sorted(split.collect())


def test_signals_in_small_segments_equal_whole_symbols(staged):
    for fn in (signals.moving_average_crossovers, signals.new_52_week_highs):
        assert sorted(fn(staged).collect()) == sorted(fn(staged, segment_rows=260).collect())


def test_landed_keys_are_dealt_to_all_tasks_before_they_are_grouped(spark):
    from pricebars.operators import quality

    row = "'2024-01-05' snapshot_date, 'A' symbol, '2024-01-04' date, 1D open, 1D high, 1D low, 1D close, 5L volume"
    found = quality.landed_quality(spark.sql(f"select {row} from range(3)"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert [(r.rows, r.duplicate_keys, r.close_not_positive) for r in found.collect()] == [(3, 2, 0)]
