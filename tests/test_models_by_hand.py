"""Staging, marts and checks on small hand-computed inputs, frame edges and
rounding boundaries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pricebars.operators import marts, quality, staging
from pricebars.schemas import RAW_BARS

T0 = dt.datetime(2024, 1, 9, 6, 0)


def raw_rows(spark, rows):
    full = [(s, d, o, h, lo, c, v, T0, T0) for (s, d, o, h, lo, c, v) in rows]
    return spark.createDataFrame(full, RAW_BARS)


def day(s):
    return dt.date.fromisoformat(s)


NINE = [
    (" msft ", day("2024-01-05"), D("100"), D("111"), D("99"), D("110"), 1000),
    ("MSFT", day("2024-01-07"), D("800"), D("801"), D("799"), D("799.96"), 2001),
    ("MSFT", day("2024-01-08"), D("50"), D("50"), D("50"), D("50"), 3000),
    ("TCS", day("2024-01-08"), D("10"), D("11"), D("9"), D("10.5"), 0),
    (None, day("2024-01-08"), D("10"), D("11"), D("9"), D("10.5"), 0),
    ("AMZN", None, D("10"), D("11"), D("9"), D("10.5"), 5),
    ("AMZN", day("2024-01-08"), D("10"), D("11"), D("9"), D("0"), 5),
    ("GOOGL", day("2024-01-08"), None, D("11"), D("9"), D("10.0001"), 2),
    ("GOOGL", day("2024-01-09"), D("10"), D("11"), D("9"), D("10.0002"), 3),
]


def test_staging_rows(spark):
    got = {
        (r.symbol, r.price_date): (r.day_of_week, r.price_change, r.pct_change, r.price_direction)
        for r in staging.stage_bars(raw_rows(spark, NINE)).collect()
    }
    assert got == {
        ("MSFT", day("2024-01-05")): (5, D("10.0000"), D("10.00"), "UP"),
        ("MSFT", day("2024-01-07")): (0, D("-0.0400"), D("-0.01"), "DOWN"),
        ("MSFT", day("2024-01-08")): (1, D("0.0000"), D("0.00"), "FLAT"),
        ("GOOGL", day("2024-01-08")): (1, None, None, "FLAT"),
        ("GOOGL", day("2024-01-09")): (2, D("0.0002"), D("0.00"), "UP"),
    }


def test_performance_mart(spark):
    card = marts.performance_mart(staging.stage_bars(raw_rows(spark, NINE)))
    rows = [tuple(r) for r in marts.performance_by_avg_close(card).collect()]
    assert rows == [
        ("MSFT", 3, day("2024-01-05"), day("2024-01-08"), D("50.0000"), D("801.0000"), D("319.9867"), 2000, 1, 1, 1, D("33.33")),
        ("GOOGL", 2, day("2024-01-08"), day("2024-01-09"), D("9.0000"), D("11.0000"), D("10.0002"), 3, 1, 0, 1, D("50.00")),
    ]


def test_summary_mart_msft(spark):
    mart = marts.summary_mart(staging.stage_bars(raw_rows(spark, NINE)))
    rows = mart.where("symbol = 'MSFT'").orderBy("price_date").collect()
    assert [r.moving_avg_7d for r in rows] == [D("110.0000"), D("454.9800"), D("319.9867")]
    assert [r.moving_avg_30d for r in rows] == [D("110.0000"), D("454.9800"), D("319.9867")]
    assert [r.week_52_high for r in rows] == [D("111"), D("801"), D("801")]
    assert [r.week_52_low for r in rows] == [D("99"), D("99"), D("50")]


def test_full_suite_on_nine_rows(spark):
    report = {r.check: (r.passed, r.observed) for r in quality.validate_raw_full(raw_rows(spark, NINE)).collect()}
    for name in ("dq_symbol_not_null", "dq_date_not_null", "dq_close_positive", "dq_no_zero_volume",
                 "dq_open_positive", "dq_close_in_range", "dq_low_le_close"):
        assert report[name] == (False, 1), name
    for name in ("dq_high_ge_low", "dq_no_future_dates", "dq_high_ge_close", "dq_unique_symbol_date", "dq_volume_cap"):
        assert report[name][0], name
    # INFY is missing; " msft " and NULL are extra.
    assert report["dq_symbol_set"] == (False, 3)
    assert report["dq_min_rows_per_symbol"] == (False, 1)
    assert quality.report_totals(quality.validate_raw_full(raw_rows(spark, NINE))) == (5, 9)


def test_gate_names_every_failed_check(spark):
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(quality.validate_raw_daily(raw_rows(spark, NINE)))
    for name in ("dq_symbol_not_null", "dq_date_not_null", "dq_close_positive", "dq_open_positive", "dq_close_in_range"):
        assert name in str(err.value)


def test_empty_table_checks(spark):
    empty = spark.createDataFrame([], RAW_BARS)
    full = {r.check: r.passed for r in quality.validate_raw_full(empty).collect()}
    assert {k for k, v in full.items() if not v} == {
        "dq_symbol_set", "dq_no_future_dates", "dq_min_rows_per_symbol"
    }
    daily = {r.check: r.passed for r in quality.validate_raw_daily(empty).collect()}
    assert {k for k, v in daily.items() if not v} == {"dq_min_symbols"}
    assert marts.performance_mart(staging.stage_bars(empty)).count() == 0


def test_frame_edges(spark):
    # 260 rows two days apart, all prices equal to the row number.
    rows = [("X", day("2020-01-01") + dt.timedelta(days=2 * i), D(i), D(i), D(i), D(i), 10) for i in range(1, 261)]
    mart = marts.summary_mart(staging.stage_bars(raw_rows(spark, rows))).orderBy("price_date").collect()
    assert mart[0].moving_avg_7d == D("1") and mart[6].moving_avg_7d == D("4") and mart[7].moving_avg_7d == D("5")
    assert mart[29].moving_avg_30d == D("15.5") and mart[30].moving_avg_30d == D("16.5")
    assert mart[251].week_52_low == D("1") and mart[252].week_52_low == D("2")
    falling = [("X", d, D(261 - i), D(261 - i), D(261 - i), D(261 - i), v) for (_, d, i, *_r, v) in rows]
    mart = marts.summary_mart(staging.stage_bars(raw_rows(spark, falling))).orderBy("price_date").collect()
    assert mart[251].week_52_high == D("260") and mart[252].week_52_high == D("259")


def test_win_rate_and_mean_ties(spark):
    base = day("2000-01-03")
    rows = [("W", base + dt.timedelta(days=i), D("1"), D("3"), D("1"), D("2") if i < 23 else D("1"), 5) for i in range(160)]
    card = marts.performance_mart(staging.stage_bars(raw_rows(spark, rows))).first()
    assert card.win_rate_pct == D("14.38")
    rows = [("M", base + dt.timedelta(days=i), D("1"), D("2"), D("1"), D("1.0001") if i < 5000 else D("1.0000"), 1) for i in range(10001)]
    card = marts.performance_mart(staging.stage_bars(raw_rows(spark, rows))).first()
    assert card.avg_close_price == D("1.0000")


def test_open_zero_fails_staging(spark):
    rows = [("Z", day("2024-01-02"), D("0"), D("2"), D("1"), D("1"), 5)]
    with pytest.raises(Exception, match="open is 0"):
        staging.stage_bars(raw_rows(spark, rows)).collect()


@pytest.mark.parametrize(
    "close,volume,passes",
    [(D("0.01"), 9_999_999_999, True), (D("10000"), 1, True), (D("0.0099"), 1, False),
     (D("10000.0001"), 1, False), (D("5"), 10_000_000_000, False)],
)
def test_range_and_cap_boundaries(spark, close, volume, passes):
    rows = [("MSFT", day("2024-01-02"), close, D("20000"), D("0"), close, volume)]
    report = {r.check: r.passed for r in quality.validate_raw_full(raw_rows(spark, rows)).collect()}
    assert (report["dq_close_in_range"] and report["dq_volume_cap"]) == passes


@pytest.mark.parametrize("n,passes", [(50, True), (49, False)])
def test_min_rows_boundary(spark, n, passes):
    rows = [("MSFT", day("2000-01-03") + dt.timedelta(days=i), D("1"), D("1"), D("1"), D("1"), 1) for i in range(n)]
    report = {r.check: r for r in quality.validate_raw_full(raw_rows(spark, rows)).collect()}
    assert report["dq_min_rows_per_symbol"].passed == passes
    assert report["dq_min_rows_per_symbol"].observed == n


def test_direction_counts_add_up(spark, sf001):
    from pricebars.plans import jobs

    card = jobs.performance_scorecard(spark, sf001)
    bad = card.where(F.col("up_days") + F.col("down_days") + F.col("flat_days") != F.col("total_trading_days"))
    assert bad.count() == 0


def test_quarantine_split_is_whole(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_prices.parquet")
    clean, bad = quality.split_bad_bars(raw)
    assert clean.count() + bad.count() == raw.count()
    assert sorted(clean.unionByName(bad.drop("failed_checks")).collect(), key=str) == sorted(raw.collect(), key=str)


def test_enforced_full_suite_names_failures(spark, sf001):
    from pricebars.plans import jobs

    with pytest.raises(quality.QualityGateError, match="dq_symbol_set"):
        jobs.validate_raw_full(spark, sf001, enforce=True)


def test_clean_bars_pass_every_check(spark):
    # Made-up clean bars: the five expected symbols, 60 weekdays each, valid prices.
    rows = []
    for k, s in enumerate(quality.EXPECTED_SYMBOLS):
        for i in range(60):
            p = D("10") + D(k) + D(i) / 100
            rows.append((s, day("2024-01-01") + dt.timedelta(days=i), p, p + 1, p - 1, p + D("0.5"), 1000 + i))
    raw = raw_rows(spark, rows)
    full = quality.validate_raw_full(raw).collect()
    daily = quality.validate_raw_daily(raw).collect()
    assert len(full) == 14 and all(r.passed for r in full)
    assert len(daily) == 8 and all(r.passed for r in daily)
    quality.enforce_gate(quality.validate_raw_daily(raw))
