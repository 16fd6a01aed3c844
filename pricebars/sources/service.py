"""Requests to the daily-series service, one per symbol, run as a Spark job.

The HTTP client is supplied by the caller (``fetch(symbol) -> (status, body)``),
so the job works with any client and with offline replays. Requests have side
effects and a quota: the symbols are spread over a small, fixed number of
partitions to cap concurrent calls, and the responses are written out once so
that a recomputed lineage never calls the service again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.sources import warehouse

RESPONSE_SCHEMA = "symbol string, requested_at timestamp_ntz, http_status int, body string"

Fetch = Callable[[str], tuple[int | None, str | None]]


def _caller(fetch: Fetch):
    def call(batches):
        for pdf in batches:
            out = []
            for symbol in pdf["symbol"]:
                status, body = fetch(symbol)
                out.append((symbol, pd.Timestamp.utcnow().tz_localize(None), status, body))
            yield pd.DataFrame(out, columns=["symbol", "requested_at", "http_status", "body"]).astype(
                {"http_status": "Int32"}
            )

    return call


def fetch_payloads(
    spark: SparkSession,
    symbols: DataFrame,
    fetch: Fetch,
    table: str = "api_responses_fetched",
    concurrency: int = 4,
    root: str | None = None,
) -> DataFrame:
    """Call ``fetch`` once per distinct symbol and store the responses.

    Returns the stored responses (symbol, requested_at, http_status, body).
    """
    wanted = symbols.select(F.col("symbol")).where(F.col("symbol").isNotNull()).distinct()
    calls = wanted.repartition(concurrency).mapInPandas(_caller(fetch), RESPONSE_SCHEMA)
    return warehouse.replace_table(spark, calls, table, root)
