"""The daily-series service as a data source that Spark reads from.

    spark.dataSource.register(DailySeriesSource)
    responses = (spark.read.format("daily_series")
                 .option("symbols", "AAA,BBB").option("client", "my_client:fetch").load())

``client`` names a function ``fetch(symbol) -> (status, body)`` that executors can
import. Every group of ``group_size`` symbols is one partition, read by one task, so the
number of concurrent calls is that of running tasks. Requests cost quota: store the
responses before using them twice (``service.fetch_payloads`` does).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pricebars.sources.service import RESPONSE_SCHEMA


@dataclass
class SymbolGroup(InputPartition):
    symbols: tuple[str, ...]


class DailySeriesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        missing = [name for name in ("symbols", "client") if not options.get(name)]
        if missing:
            raise ValueError(f"missing option(s): {', '.join(missing)}")
        self.symbols = sorted({s for s in options["symbols"].split(",") if s})
        self.client = options["client"]
        self.group_size = int(options.get("group_size", "25"))

    def partitions(self) -> list[SymbolGroup]:
        return [SymbolGroup(tuple(self.symbols[i : i + self.group_size])) for i in range(0, len(self.symbols), self.group_size)]

    def read(self, partition: SymbolGroup) -> Iterator[tuple]:
        module, _, name = self.client.partition(":")
        fetch = getattr(import_module(module), name)
        for symbol in partition.symbols:
            status, body = fetch(symbol)
            yield symbol, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body


class DailySeriesSource(DataSource):
    """One request per distinct symbol: (symbol, requested_at, http_status, body)."""

    @classmethod
    def name(cls) -> str:
        return "daily_series"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DailySeriesReader:
        return DailySeriesReader(self.options)
