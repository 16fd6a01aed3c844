"""Physical-plan properties: large symbols spread in the summary mart, filters and
column pruning at the scan, no Python in the SQL-only models, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricebars.operators import history, marts, staging
from pricebars.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_lines(df) -> dict[str, str]:
    """PushedFilters and ReadSchema of the first scan in the formatted plan."""
    lines = formatted(df).splitlines()
    start = next(i for i, line in enumerate(lines) if "Scan parquet" in line)
    found = {}
    for line in lines[start:start + 12]:
        for key in ("PushedFilters", "ReadSchema"):
            if line.startswith(key + ":") and key not in found:
                found[key] = line.split(":", 1)[1].strip()
    return found


def test_summary_mart_spreads_large_symbols_and_has_no_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_prices.parquet")
    plan = plan_text(marts.summary_mart(staging.stage_bars(raw)))
    # Bars are shuffled by symbol and segment; only the counts per day are shuffled by symbol alone.
    assert re.findall(r"Window .*\n.*Sort .*\n.*Exchange hashpartitioning\(symbol#\d+, _seg#", plan)
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_staging_filter_reaches_the_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_prices.parquet")
    scan = scan_lines(marts.performance_mart(staging.stage_bars(raw)))
    for pushed in ("IsNotNull(symbol)", "IsNotNull(date)", "GreaterThan(close,0.0000)", "GreaterThan(volume,0)"):
        assert pushed in scan["PushedFilters"]
    assert "fetched_at" not in scan["ReadSchema"]


def test_run_summary_reads_two_columns(spark, sf001):
    assert scan_lines(jobs.run_summary(spark, sf001))["ReadSchema"] == "struct<symbol:string,close:decimal(10,4)>"


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10**6))
def test_scorecard_ignores_partitioning(spark, sf001, parts, seed):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf001}/raw_prices.parquet")
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    a = marts.performance_mart(staging.stage_bars(raw)).collect()
    b = marts.performance_mart(staging.stage_bars(shuffled)).collect()
    assert sorted(a) == sorted(b)


def test_filling_weekdays_shuffles_no_calendar(spark):
    bars = spark.sql("select 'A' symbol, date'2024-01-05' date, cast(2 as decimal(10,4)) close union all select 'A', date'2024-01-09', 3")
    filled = history.fill_missing_weekdays(bars)
    assert "Join" not in plan_text(filled)
    assert [(r.date.day, int(r.close), r.filled) for r in filled.orderBy("date").collect()] == [(5, 2, False), (8, 2, True), (9, 3, False)]
