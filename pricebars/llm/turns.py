"""Conversations as streams: the turns of one after the other, however many it has.

Tables of turns have the columns conv_id, turn, role and text. Tasks read them row by
row, so a conversation needs memory for one batch of rows, not for all of its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_order() -> list[Column]:
    """By turn, nulls first; rows of the same turn by role and by a digest of their text."""
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.sha2("text", 256).asc_nulls_first()]


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Deal rows by conversation and sort each one's, by the columns ``first`` before ``turn_order``."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *turn_order())


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """(first column, rows) of every run of rows that share it, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, most_chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows, cut earlier once their texts are long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or chars > most_chars:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
