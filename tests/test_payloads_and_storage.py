"""Payload parsing, landing, loading and table replacement. Responses and
bars below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pricebars.schemas import API_RESPONSES
from pricebars.sources import landing, warehouse

AT = dt.datetime(2024, 3, 4, 6, 30, 0, 123000)


def body(series, **extra):
    return json.dumps({"Meta Data": {"symbol": "X"}, "Time Series (Daily)": series, **extra})


def bar(o="1.5", h="2.0", lo="1.0", c="1.75", v="100"):
    return {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}


CASES = [
    (1, body({"2024-03-01": bar(), "2024-02-29": bar(c="1.8")}), "ok", 2),
    (2, None, "no_body", 0),
    (3, "<html>502 Bad Gateway</html>", "not_json", 0),
    (4, body({"2024-03-01": bar()})[:40], "not_json", 0),
    (5, body({"2024-03-01": bar(v="1.5")}), "bad_bar", 1),
    (6, body({"2024-03-01": {"1. open": "1"}}), "bad_bar", 1),
    (7, body({"2024-03-01": bar(c="1,204.5000")}), "bad_bar", 1),
    (8, body({"2024-03-01": bar(o="n/a")}), "bad_bar", 1),
    (9, json.dumps({"Note": "call frequency exceeded"}), "note", 0),
    (10, json.dumps({"Information": "premium endpoint"}), "information", 0),
    (11, json.dumps({"Error Message": "invalid symbol"}), "error", 0),
    (12, body({}), "empty", 0),
    (13, "[1, 2, 3]", "not_json", 0),
    (14, body({"2024-03-01": bar(o="-0.5", v="0")}), "ok", 1),
]


def responses(spark, rows):
    data = [(rid, rid, "ABCDE", AT, 200, b) for rid, b, *_ in rows]
    return spark.createDataFrame(data, API_RESPONSES)


def test_missing_snapshot_is_an_error(spark, scratch_dir):
    with pytest.raises(landing.MissingSnapshotError):
        landing.read_snapshot(spark, scratch_dir, "2024-01-01")


def test_fetch_payloads_calls_once_per_symbol(spark, scratch_dir):
    from pricebars.sources import service

    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",), (None,)], "symbol string")
    # An offline stand-in for the service, made up for the test.
    stored = service.fetch_payloads(
        spark, symbols, lambda s: (200, body({"2024-03-01": bar()})) if s == "AAA" else (None, None), root=scratch_dir
    )
    rows = {r.symbol: (r.http_status, r.body is not None) for r in stored.collect()}
    assert rows == {"AAA": (200, True), "BBB": (None, False)}
    # Stored once: reading again does not call the service.
    assert warehouse.read_current(spark, "api_responses_fetched", scratch_dir).count() == 2


def test_command_line_lists_jobs():
    from pricebars.__main__ import job_names

    names = job_names()
    assert "build_performance_mart" in names and "daily_refresh" in names
    assert "dataset_root" not in names


def _body(date: str, close: str = "2.0") -> str:
    # Made up for the test.
    bar = f'{{"1. open": "1.0", "2. high": "3.0", "3. low": "0.5", "4. close": "{close}", "5. volume": "7"}}'
    return f'{{"Meta Data": {{}}, "Time Series (Daily)": {{"{date}": {bar}}}}}'


def test_service_is_read_once_per_symbol(spark, scratch_dir):
    import os

    from pricebars.sources.service_reader import DailySeriesSource

    spark.dataSource.register(DailySeriesSource)
    names = ["AAA", "BBB", "DOWN", "AAA"]
    reader = spark.read.format("daily_series").option("client", "tests.helpers:offline_response").option("group_size", "2")
    rows = reader.option("symbols", ",".join(f"{scratch_dir}/{n}" for n in names)).load().select("symbol", "http_status", "body", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.symbol.rsplit("/")[-1], r.http_status) for r in rows) == [("AAA", 200), ("BBB", 200), ("DOWN", None)]
    assert len({r.task for r in rows}) == 2
    assert [os.path.getsize(f"{scratch_dir}/{n}.calls") for n in names[:3]] == [1, 1, 1]
    with pytest.raises(Exception, match="missing option"):
        spark.read.format("daily_series").option("client", "tests.helpers:offline_response").load().collect()
