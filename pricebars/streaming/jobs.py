"""Streaming jobs. Each keeps its progress in a checkpoint folder and writes
its output keyed by micro-batch id, so a batch replayed after a failure
replaces its own output instead of adding to it: exactly-once results on top
of Spark's at-least-once batch execution.

* ``land_responses``: classify and flatten responses as they arrive,
* ``upsert_history``: keep the bar history current (latest fetch wins),
* ``quality_counts``: running per-snapshot violation counts,
* ``fetch_counts_hourly``: event-time hourly windows with Spark state,
* ``copy_records``: append normalised records to a file sink.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricebars.functions.columns import normalize_symbol
from pricebars.operators import landed as landed_ops
from pricebars.operators import payloads, quality
from pricebars.schemas import BAR_HISTORY
from pricebars.sources import parts

PARSED_BARS = "request_id bigint, symbol string, date date, open double, high double, low double, close double, volume bigint"


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _start(stream: DataFrame, checkpoint: str, handler: Callable, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


# --- responses ----------------------------------------------------------------


def land_responses(responses: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten qualifying responses into ``<out>/bars`` and set the others aside
    in ``<out>/quarantine`` with their outcome and body."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = payloads.with_payload(batch).persist()
        try:
            _write_batch(payloads.tagged_response_bars(tagged), f"{out}/bars", batch_id)
            bad = tagged.where(F.col("outcome") != payloads.OK).drop("_keys", "_series")
            _write_batch(bad, f"{out}/quarantine", batch_id)
        finally:
            tagged.unpersist()

    return _start(responses, checkpoint, handle, available_now=available_now)


def landed_response_bars(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PARSED_BARS + ", batch_id bigint").parquet(f"{out}/bars").drop("batch_id")


# --- bar history ----------------------------------------------------------------

HISTORY_TABLE = "bar_history"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def upsert_history(landed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the bar history table current from a stream of landed records.

    Spark's keyed state holds, per (symbol, date), the number of landed rows and
    the latest fetched values. Each micro-batch is reduced per key before it is
    shuffled to the state, which returns the changed keys as they now stand.
    These replace their rows in the stored history, whose parts are bar
    months; a batch reads and writes only the months it has bars of, so its
    cost does not grow with the history.

    A batch repeated after a restart starts from the state before it, and so
    stores the same rows again: nothing is lost or counted twice. An older
    fetch that arrives late adds to the versions but never replaces values.
    """
    latest = landed_ops.publish_history(landed_ops.latest_versions(landed_ops.normalized_records(landed)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            _upsert_months(batch.sparkSession, changed, out)
        finally:
            changed.unpersist()

    with disk_state(landed.sparkSession):
        return _start(latest, checkpoint, handle, mode="update", available_now=available_now)


def _upsert_months(spark: SparkSession, changed: DataFrame, out: str) -> None:
    month = parts.month("date")
    months = [r[0] for r in changed.select(month).distinct().collect()]
    if not months:
        return
    stored = parts.read_parts(spark, HISTORY_TABLE, out, only=months)
    if stored is not None:
        old, new = stored.alias("old"), changed.select("symbol", "date").alias("new")
        same = F.col("old.symbol").eqNullSafe(F.col("new.symbol")) & F.col("old.date").eqNullSafe(F.col("new.date"))
        changed = old.join(new, same, "left_anti").unionByName(changed)
    parts.write_parts(spark, changed, month, HISTORY_TABLE, out, replaced=months)


def current_history(spark: SparkSession, out: str) -> DataFrame:
    """The stored history as of the last finished batch."""
    stored = parts.read_parts(spark, HISTORY_TABLE, out)
    return spark.createDataFrame([], BAR_HISTORY) if stored is None else stored


# --- quality counts ----------------------------------------------------------


def quality_counts(landed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each batch's per-(snapshot, symbol, date) counts; the running totals
    are their fold (``current_quality_counts``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(quality.landed_quality_partials(batch), out, batch_id)

    return _start(landed, checkpoint, handle, available_now=available_now)


def current_quality_counts(spark: SparkSession, out: str) -> DataFrame:
    """The running per-snapshot counts: the fold of every batch written so far."""
    return quality.fold_landed_quality(spark.read.parquet(out))


# --- hourly fetch counts (Spark state) ------------------------------------------


def fetch_counts_hourly(landed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count landed records per one-hour event-time window and symbol text.

    The windowed count lives in Spark's state store and is emitted in update
    mode: each batch carries the full current count of every (window, symbol)
    it changed, written under the batch id. The current table keeps, per
    key, the row of the latest batch. No watermark is set: every row counts,
    however late it arrives.
    """
    counts = (
        landed.withColumn("event_time", F.col("fetched_at").try_cast("timestamp_ntz"))
        .groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "symbol")
        .count()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/updates", batch_id)

    with disk_state(landed.sparkSession):
        return _start(counts, checkpoint, handle, mode="update", available_now=available_now)


def current_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per window: records and distinct symbols, from the latest count of each key."""
    updates = spark.read.parquet(f"{out}/updates")
    latest = updates.groupBy("window_start", "symbol").agg(
        F.max_by("count", "batch_id").alias("count")
    )
    return latest.groupBy("window_start").agg(
        F.sum("count").cast("bigint").alias("records"), F.count(F.lit(1)).alias("symbols")
    )


# --- append-only copy with restart ---------------------------------------------


def normalized_landed(landed: DataFrame) -> DataFrame:
    return landed.select(
        normalize_symbol("symbol").alias("symbol"),
        "date", "open", "high", "low", "close", "volume", "fetched_at", "snapshot_date",
    )


def copy_records(landed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append normalised landed records to a Parquet file sink.

    The file sink commits each batch in its own log, so a restart from the
    checkpoint neither loses nor repeats a batch.
    """
    writer = (
        normalized_landed(landed).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 120.0) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches."""
    import time

    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline and query.isActive:
        progress = query.recentProgress
        if sum(1 for p in progress if p.get("numInputRows", 0) > 0) >= batches:
            break
        time.sleep(0.2)
    query.stop()
