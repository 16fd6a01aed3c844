"""Versions of bars, repairs, backtests and run dates against plain Python loops over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricebars.operators import quality, versions
from pricebars.plans import jobs
from pricebars.sources import warehouse

VALUES = ("open", "high", "low", "close", "volume")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def read(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def rounded(x, places: int = 4) -> Decimal | None:
    return None if x is None else Decimal(repr(x) if isinstance(x, float) else x).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def low(x):
    """Sorts before any value if None."""
    return (x is not None, x or 0)


def landed_rows(tables: str) -> list[dict]:
    rows = read(tables, "landed_bars")
    for r in rows:
        r |= {c: rounded(r[c]) for c in VALUES[:4]}
        r |= {"symbol": r["symbol"].strip(" ").upper(), "date": dt.date.fromisoformat(r["date"]), "fetched_at": dt.datetime.fromisoformat(r["fetched_at"])}
        r["order"] = (r["fetched_at"], r["snapshot_date"], *[low(r[c]) for c in ("close", "high", "low", "open", "volume")])
    return rows


def test_validity_periods(spark, tables):
    known: dict = defaultdict(dict)
    for r in sorted(landed_rows(tables), key=lambda r: r["order"]):
        known[r["symbol"], r["date"]][r["fetched_at"]] = tuple(r[c] for c in VALUES)
    expected = []
    for key, fetches in known.items():
        periods: list[list] = []
        for time, values in sorted(fetches.items()):
            if periods and periods[-1][2] == values:
                periods[-1][3] += 1
                continue
            if periods:
                periods[-1][1] = time
            periods.append([time, None, values, 1])
        expected += [(*key, start, end, *values, n) for start, end, values, n in periods]
    found = jobs.bar_validity_periods(spark, tables).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == set(expected)


def test_validity_does_not_depend_on_order_or_repeats(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    shuffled = landed.unionByName(landed.sample(0.3, 1)).orderBy(F.rand(2))
    assert set(versions.validity_periods(shuffled).collect()) == set(versions.validity_periods(landed).collect())


def test_values_at_given_times(spark, sf001):
    periods = versions.validity_periods(spark.read.parquet(f"{sf001}/landed_bars.parquet")).cache()
    rows = periods.limit(400).collect()
    day = dt.timedelta(days=1)
    asked = {(r.symbol, r.date, at) for r in rows for at in (r.valid_from, r.valid_from - day, r.valid_from + 40 * day)}
    by_key = defaultdict(list)
    for r in periods.collect():
        by_key[r.symbol, r.date].append(r)
    found = versions.values_at(periods, spark.createDataFrame(sorted(asked), "symbol string, date date, at timestamp_ntz"))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    answers = {(r.symbol, r.date, r["at"]): (r.valid_from, r.close) for r in found.collect()}
    assert set(answers) == asked
    for (symbol, date, at), answer in answers.items():
        holds = [(r.valid_from, r.close) for r in by_key[symbol, date] if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)]
        assert [answer] == (holds or [(None, None)])


def mean(closes: list[Decimal]) -> Decimal | None:
    return rounded(sum(closes) / len(closes)) if closes else None


def test_averages_as_known(spark, tables):
    rows = sorted(landed_rows(tables), key=lambda r: r["order"])
    first, last = rows[0]["fetched_at"], rows[-1]["fetched_at"]
    runs = [dt.datetime.combine(first.date(), dt.time(6)) + dt.timedelta(days=i) for i in range((last - first).days + 6)]
    runs = [r for r in runs if r > first and r.weekday() < 5]
    runs = runs[: next(i for i, r in enumerate(runs) if r > last) + 1]
    at, bars, seen = 0, defaultdict(dict), []
    for run in runs:
        while at < len(rows) and rows[at]["fetched_at"] < run:
            bars[rows[at]["symbol"]][rows[at]["date"]] = rows[at]
            at += 1
        for symbol, dates in bars.items():
            closes = [(d, r["close"]) for d, r in sorted(dates.items()) if (r["close"] or 0) > 0 and (r["volume"] or 0) > 0]
            if closes:
                seen.append((run, symbol, closes))
    final = {symbol: closes for run, symbol, closes in seen if run == runs[-1]}
    expected = set()
    for run, symbol, closes in seen:
        values = [c for _, c in closes]
        upto = [c for d, c in final.get(symbol, []) if d <= closes[-1][0]]
        expected.add((run, symbol, *closes[-1], mean(values[-7:]), mean(values[-30:]), mean(upto[-7:]), mean(upto[-30:])))
    found = jobs.moving_averages_as_known(spark, tables).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def sound(r: dict) -> bool:
    o, h, lo, c, v = (r[x] for x in VALUES)
    exempt = r["symbol"] in ("TCS", "INFY")
    return (
        None not in (o, h, lo, c, v) and o > 0 and h >= lo and h >= c >= lo and Decimal("0.01") <= c <= 10000
        and v < 10_000_000_000 and (v != 0 or exempt) and r["date"] <= dt.date(2025, 1, 1)
    )


def raw_rows(tables: str) -> list[dict]:
    rows = [r for r in read(tables, "raw_prices") if r["symbol"] is not None and r["date"] is not None]
    for r in rows:
        r["symbol"] = r["symbol"].strip(" ").upper()
        r["order"] = tuple(low(r[c]) if r[c] is None or not isinstance(r[c], dt.datetime) else (True, r[c]) for c in ("fetched_at", "loaded_at", "close", "high", "low", "open", "volume"))
        r["order"] = tuple((a, b if a else 0) for a, b in r["order"])
    return rows


def latest(rows: list[dict]) -> dict:
    best: dict = {}
    for r in rows:
        key = r["symbol"], r["date"]
        if key not in best or r["order"] > best[key]["order"]:
            best[key] = r
    return best


def sound_series(tables: str) -> dict[str, list[tuple[dt.date, Decimal]]]:
    series = defaultdict(list)
    for (symbol, date), r in sorted(latest(raw_rows(tables)).items()):
        if sound(r):
            series[symbol].append((date, r["close"]))
    return series


def test_moving_average_backtest(spark, tables):
    expected = {}
    for symbol, bars in sound_series(tables).items():
        if len(bars) < 31:
            continue
        closes = [c for _, c in bars]
        held = [mean(closes[i - 6 : i + 1]) > mean(closes[i - 29 : i + 1]) for i in range(29, len(bars) - 1)]
        growth = math.prod(float(closes[i + 30]) / float(closes[i + 29]) for i, h in enumerate(held) if h)
        trades = sum(h and not before for h, before in zip(held, [False, *held]))
        expected[symbol] = (bars[29][0], bars[-1][0], len(held), sum(held), trades, growth, float(closes[-1]) / float(closes[29]))
    found = {r.symbol: tuple(r)[1:] for r in jobs.backtest_moving_averages(spark, tables).collect()}
    assert set(found) == set(expected)
    for symbol, values in found.items():
        assert values[:5] == expected[symbol][:5] and values[5:] == pytest.approx(expected[symbol][5:])


def test_momentum_backtest(spark, tables):
    ends, months = defaultdict(dict), set()
    for symbol, bars in sound_series(tables).items():
        for date, close in bars:
            ends[symbol][date.year * 12 + date.month - 1] = close
            months.add(date.year * 12 + date.month - 1)
    expected, growth = [], [1.0, 1.0]
    for month in range(min(months), max(months)):
        ranked = sorted((-rounded(c[month] / c[month - 12], 8), s) for s, c in ends.items() if month in c and month - 12 in c)
        if not ranked:
            continue
        gains = [float(ends[s][month + 1]) / float(ends[s][month]) - 1 if month + 1 in ends[s] else 0.0 for _, s in ranked]
        winners = -(-len(ranked) // 10)
        returns = [sum(gains[:winners]) / winners, sum(gains) / len(gains)]
        growth = [g * (1 + r) for g, r in zip(growth, returns)]
        expected.append((dt.date(month // 12, month % 12 + 1, 1), len(ranked), winners, *returns, *growth))
    found = sorted(tuple(r) for r in jobs.backtest_momentum_portfolio(spark, tables).collect())
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    for a, b in zip(found, expected):
        assert a[3:] == pytest.approx(b[3:], abs=1e-12)


def test_repaired_bars(spark, tables):
    raw, landed = raw_rows(tables), landed_rows(tables)
    expected = {k: (r, "landed") for k, r in latest([r for r in landed if sound(r) and len(r["symbol"]) <= 10 and r["fetched_at"].date() > r["date"]]).items()}
    expected |= {k: (r, "raw") for k, r in latest([r for r in raw if sound(r)]).items()}
    found = jobs.repair_raw_from_landed(spark, tables).collect()
    assert {tuple(r) for r in found} == {(*k, *[r[c] for c in (*VALUES, "fetched_at")], source) for k, (r, source) in expected.items()}
    assert len(found) == len(expected)
    lost = {tuple(r) for r in spark.table("unrepairable_bars").collect()}
    assert lost == {(r["symbol"], r["date"]) for r in [*raw, *landed]} - set(expected)


def test_price_drift(spark, tables):
    runs: dict = defaultdict(lambda: defaultdict(list))
    for r in read(tables, "run_snapshots"):
        runs[r["symbol"].strip(" ").upper()][r["snapshot_date"]].append(r)

    def distance(a: list, b: list) -> float | None:
        if not a or not b:
            return None
        return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})

    expected = {}
    for symbol in sorted(runs)[:9]:
        dates = sorted(runs[symbol])
        for before, date in zip(dates, dates[1:]):
            sides = [[[r[m] for r in runs[symbol][d] if r[m] is not None] for d in (date, before)] for m in ("close", "volume")]
            # The plain loop takes too long for whole histories.
            expected[date, symbol] = (before, *[distance(*s) if len(s[0]) < 500 else None for s in sides])
    found = {(r.snapshot_date, r.symbol): tuple(r)[2:] for r in jobs.price_drift_between_runs(spark, tables).collect()}
    assert len(found) == sum(len(d) - 1 for d in runs.values())
    for key, (before, *distances) in expected.items():
        assert found[key][0] == before
        for got, want in zip(found[key][1:], distances):
            assert want is None or got == pytest.approx(want, abs=1e-12)


def test_rescaled_symbol_drifts(spark):
    rows = [(s, 10.0 + i % 20, 5, f"2024-12-0{d}") for s in "AB" for d in (2, 3) for i in range(60)]
    df = spark.createDataFrame(rows, "symbol string, close double, volume long, snapshot_date string")
    df = df.withColumn("close", F.when((F.col("symbol") == "B") & (F.col("snapshot_date") == "2024-12-03"), F.col("close") * 10).otherwise(F.col("close")))
    from pricebars.operators.drift import price_drift

    assert sorted((r.symbol, r.close_distance, r.volume_distance) for r in price_drift(df).collect()) == [("A", 0.0, 0.0), ("B", 1.0, 0.0)]


def test_coverage_of_month_spans(spark, tables):
    rows = read(tables, "landed_bars")
    months = sorted({r["snapshot_date"][:7] for r in rows})
    found = {(r.from_month, r.to_month): r for r in jobs.landed_coverage_by_period(spark, tables).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), got in found.items():
        held = [r for r in rows if first <= r["snapshot_date"][:7] <= last]
        assert got.records == len(held)
        for approx, exact in ((got.approx_symbols, {r["symbol"] for r in held}), (got.approx_bars, {(r["symbol"], r["date"]) for r in held})):
            assert abs(approx - len(exact)) <= max(1, 0.05 * len(exact))


def test_planned_requests(spark, tables):
    landed = read(tables, "landed_bars")
    last: dict = {}
    for r in landed:
        symbol = r["symbol"].strip(" ").upper()
        last[symbol] = max(last.get(symbol, ""), r["date"])
    wanted = sorted({r["symbol"].strip(" ").upper() for r in read(tables, "watchlist") if r["is_active"]}, key=lambda s: (last.get(s, ""), s))
    day, expected = dt.date.fromisoformat(max(r["snapshot_date"] for r in landed)), []
    for i, symbol in enumerate(wanted):
        if i % 25 == 0:
            day += dt.timedelta(days=1)
            while day.weekday() > 4:
                day += dt.timedelta(days=1)
        since = dt.date.fromisoformat(last[symbol]) if symbol in last else None
        missing = sum((since + dt.timedelta(days=k)).weekday() < 5 for k in range(1, (day - since).days)) if since else None
        expected.append((i + 1, day, symbol, since, missing, "compact" if missing is not None and missing <= 100 else "full"))
    assert sorted(tuple(r) for r in jobs.plan_service_requests(spark, tables).collect()) == expected


def test_rebuilt_warehouse(spark, tables):
    import json

    number, whole = re.compile(r"-?[0-9]+(\.[0-9]+)?"), re.compile("[0-9]+")
    best: dict = {}
    for r in read(tables, "api_responses"):
        try:
            series = json.loads(r["body"])["Time Series (Daily)"]
            texts = {day: [bar[f] for f in ("1. open", "2. high", "3. low", "4. close", "5. volume")] for day, bar in series.items()}
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        if not all(all(isinstance(t, str) and number.fullmatch(t) for t in bar[:4]) and isinstance(bar[4], str) and whole.fullmatch(bar[4]) for bar in texts.values()):
            continue
        for day, bar in texts.items():
            row = dict(zip(VALUES, [*[rounded(t) for t in bar[:4]], int(bar[4])])) | {"symbol": r["symbol"].strip(" ").upper(), "date": dt.date.fromisoformat(day)}
            row["order"] = r["requested_at"], r["request_id"]
            if len(row["symbol"]) <= 10 and sound(row) and (key := (row["symbol"], row["date"])) and (key not in best or best[key]["order"] < row["order"]):
                best[key] = row
    found = {r.symbol: r for r in jobs.rebuild_warehouse_from_responses(spark, tables).collect()}
    assert set(found) == {symbol for symbol, _ in best}
    for symbol, got in found.items():
        bars = [best[k] for k in sorted(best) if k[0] == symbol and best[k]["volume"] > 0]
        closes = [b["close"] for b in bars]
        assert (got.total_trading_days, got.first_date, got.last_date) == (len(bars), bars[0]["date"], bars[-1]["date"])
        assert (got.avg_close_price, got.moving_avg_7d, got.moving_avg_30d) == (mean(closes), mean(closes[-7:]), mean(closes[-30:]))
        assert (got.week_52_high, got.week_52_low) == (max(b["high"] for b in bars[-252:]), min(b["low"] for b in bars[-252:]))
    raw = warehouse.read_current(spark, "raw_rebuilt", jobs.dataset_root(spark, tables))
    assert {(r.symbol, r.date, r.close) for r in raw.collect()} == {(*k, b["close"]) for k, b in best.items()}


def test_price_drift_deals_values_to_all_tasks_before_they_are_grouped(spark):
    from pricebars.operators.drift import price_drift

    df = spark.sql("select 'A' symbol, '2024-01-0' || (1 + id % 2) snapshot_date, double(id) close, id volume from range(8)")
    found = price_drift(df)
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    assert [(r.previous_date, r.close_distance) for r in found.collect()] == [("2024-01-01", 0.25)]
