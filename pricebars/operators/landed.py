"""Operators over landed snapshot records: landing reports, revisions between
fetches, snapshot differences, the merged bar history and watchlist coverage.

Landed records repeat a bar once per fetch, and one symbol may hold a large
share of them, so every operator here reduces with partial aggregates keyed
by (symbol, date[, snapshot]) before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol, price_from_double
from pricebars.operators import payloads

PRICE = "decimal(10,4)"


def landing_report(landed: DataFrame) -> DataFrame:
    """Per snapshot_date: records, distinct symbol texts, most rows of one symbol."""
    per_symbol = landed.groupBy("snapshot_date", "symbol").agg(F.count(F.lit(1)).alias("n"))
    return per_symbol.groupBy("snapshot_date").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("symbols"),
        F.max("n").alias("rows_per_symbol_max"),
    )


def approx_distinct_symbols(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbol texts per snapshot_date."""
    return landed.groupBy("snapshot_date").agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("approx_symbols")
    )


def symbol_counts(landed: DataFrame) -> DataFrame:
    """Landed rows per symbol text (partial aggregation pre-counts hot symbols)."""
    return landed.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_rows"))


def heavy_symbols(counts: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of ``total`` rows."""
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


def normalized_records(landed: DataFrame) -> DataFrame:
    """Landed records with normalised symbol, typed date and fetch time, and 4-place prices."""
    return landed.select(
        normalize_symbol("symbol").alias("symbol"),
        F.col("date").try_cast("date").alias("date"),
        *[price_from_double(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"),
        F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"),
        "snapshot_date",
    )


def bar_revisions(landed: DataFrame) -> DataFrame:
    """(symbol, date) keys landed with two or more distinct value tuples.

    The first and last close come from the earliest and latest fetch; ties
    go to the later snapshot, then the greater close (NULLs lowest).
    """
    recs = normalized_records(landed)
    neg_day = -F.unix_date(F.col("snapshot_date").try_cast("date"))
    # For the earliest fetch, a smaller key wins: later snapshot and greater
    # close must sort first, and a NULL close must lose.
    first_key = F.struct(
        F.col("fetched_at").alias("t"),
        neg_day.alias("d"),
        F.col("close").isNull().alias("no_close"),
        (-F.col("close")).alias("c"),
        F.col("close").alias("close"),
    )
    last_key = F.struct(
        F.col("fetched_at").alias("t"),
        F.col("snapshot_date").alias("d"),
        F.col("close").alias("c"),
    )
    per_variant = recs.groupBy("symbol", "date", "open", "high", "low", "close", "volume").agg(
        F.count(F.lit(1)).alias("n"), F.min(first_key).alias("first"), F.max(last_key).alias("last")
    )
    per_key = per_variant.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").cast("bigint").alias("fetches"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "symbol", "date", "versions", "fetches",
        F.col("first.close").alias("first_close"),
        F.col("last.c").alias("last_close"),
    )


def latest_in_snapshot(recs: DataFrame) -> DataFrame:
    """One row per (snapshot_date, symbol, date): the latest fetched values."""
    best = recs.groupBy("snapshot_date", "symbol", "date").agg(
        F.max(F.struct("fetched_at", "close", "high", "low", "open", "volume")).alias("b")
    )
    return best.select(
        "snapshot_date", "symbol", "date",
        "b.open", "b.high", "b.low", "b.close", "b.volume",
    )


def snapshot_diff(landed: DataFrame, old_date: str, new_date: str) -> DataFrame:
    """Bars added, removed or changed between two snapshot dates."""
    recs = normalized_records(landed.where(F.col("snapshot_date").isin(old_date, new_date)))
    best = latest_in_snapshot(recs)
    vals = ["open", "high", "low", "close", "volume"]
    old = best.where(F.col("snapshot_date") == old_date).select(
        "symbol", "date", F.struct(*vals).alias("o")
    )
    new = best.where(F.col("snapshot_date") == new_date).select(
        "symbol", "date", F.struct(*vals).alias("n")
    )
    both = old.join(new, ["symbol", "date"], "full_outer")
    status = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(~F.col("o").eqNullSafe(F.col("n")), "changed")
    )
    return both.select(
        "symbol", "date", status.alias("status"),
        F.col("o.close").alias("old_close"), F.col("n.close").alias("new_close"),
    ).where(F.col("status").isNotNull())


def history_partials(landed: DataFrame) -> DataFrame:
    """Per (symbol, date, snapshot_date): landed rows and the latest fetched values.

    These partials merge associatively, so the history is the same whatever
    order snapshots arrive in, and re-landing a snapshot replaces its partials.
    """
    recs = normalized_records(landed)
    return recs.groupBy("symbol", "date", "snapshot_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(
            F.struct("fetched_at", "snapshot_date", "close", "high", "low", "open", "volume")
        ).alias("best"),
    )


def latest_versions(recs: DataFrame) -> DataFrame:
    """One (symbol, date, versions, best) row per key of normalised records, batch or stream."""
    return recs.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("fetched_at", "snapshot_date", "close", "high", "low", "open", "volume")).alias("best"),
    )


def fold_partials(partials: DataFrame) -> DataFrame:
    """Fold partials to one (symbol, date, versions, best) row per key."""
    return partials.groupBy("symbol", "date").agg(
        F.sum("versions").cast("bigint").alias("versions"), F.max("best").alias("best")
    )


def publish_history(state: DataFrame) -> DataFrame:
    """The history table's columns from folded state."""
    return state.select(
        "symbol", "date",
        "best.open", "best.high", "best.low", "best.close", "best.volume", "best.fetched_at",
        "versions",
    )


def merge_history(partials: DataFrame) -> DataFrame:
    """Fold partials into one row per (symbol, date): latest values and all versions."""
    return publish_history(fold_partials(partials))


def snapshot_gaps(landed: DataFrame) -> DataFrame:
    """Bars a symbol's previous snapshot held that its next snapshot lacks.

    Per normalised symbol, each snapshot date is compared with the symbol's
    previous snapshot date. Only dates inside both snapshots' date ranges
    count, so a shorter (compact) fetch is not a gap, but a hole inside the
    range it covers is. One row per (symbol, snapshot_date) with gaps:
    prev_snapshot_date, missing_bars, first_missing, last_missing.

    Everything runs on (symbol, snapshot, date) keys; the previous snapshot
    comes from a window over one row per (symbol, snapshot).
    """
    keys = landed.select(
        normalize_symbol("symbol").alias("symbol"), "snapshot_date", F.col("date").try_cast("date").alias("date")
    ).where(F.col("date").isNotNull()).distinct()
    spans = keys.groupBy("symbol", "snapshot_date").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    order = Window.partitionBy("symbol").orderBy("snapshot_date")
    paired = spans.select(
        "symbol", "snapshot_date", "lo", "hi",
        F.lag("snapshot_date").over(order).alias("prev_snapshot_date"),
        F.lag("lo").over(order).alias("prev_lo"),
        F.lag("hi").over(order).alias("prev_hi"),
    ).where(F.col("prev_snapshot_date").isNotNull())
    expected = keys.select(
        "symbol", F.col("snapshot_date").alias("prev_snapshot_date"), "date"
    ).join(paired, ["symbol", "prev_snapshot_date"]).where(
        (F.col("date") >= F.greatest("lo", "prev_lo")) & (F.col("date") <= F.least("hi", "prev_hi"))
    )
    missing = expected.join(keys, ["symbol", "snapshot_date", "date"], "left_anti")
    return missing.groupBy("symbol", "snapshot_date", "prev_snapshot_date").agg(
        F.count(F.lit(1)).alias("missing_bars"),
        F.min("date").alias("first_missing"),
        F.max("date").alias("last_missing"),
    )


def stale_watchlist(watchlist: DataFrame, landed: DataFrame, window_dates: list[str]) -> DataFrame:
    """Active watchlist entries with no landed row in the given snapshot dates."""
    per_symbol = landed.groupBy(normalize_symbol("symbol").alias("code")).agg(
        F.max("snapshot_date").alias("last_snapshot"),
        F.max(F.col("snapshot_date").isin(*window_dates)).alias("recent"),
    )
    active = watchlist.where(F.col("is_active")).select(
        "watch_id", "symbol", normalize_symbol("symbol").alias("code")
    )
    joined = active.join(per_symbol, "code", "left")
    return joined.where(~F.coalesce(F.col("recent"), F.lit(False))).select(
        "watch_id", "symbol", "last_snapshot"
    )


def watchlist_coverage(watchlist: DataFrame, responses: DataFrame, landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per watchlist entry: requests, ok requests, landed rows and raw rows.

    Responses are classified in one pass and counted per watch_id; landed and
    raw rows are counted per normalised symbol. Only these small per-entry
    and per-symbol counts are joined to the watchlist.
    """
    outcomes = payloads.with_payload(responses).select("watch_id", "outcome")
    per_watch = outcomes.groupBy("watch_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") == payloads.OK).alias("ok_requests")
    )
    landed_n = landed.groupBy(normalize_symbol("symbol").alias("code")).agg(F.count(F.lit(1)).alias("landed_rows"))
    raw_n = raw.where(F.col("symbol").isNotNull()).groupBy(normalize_symbol("symbol").alias("code")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    entries = watchlist.select("watch_id", "symbol", normalize_symbol("symbol").alias("code"))
    out = entries.join(per_watch, "watch_id", "left").join(landed_n, "code", "left").join(raw_n, "code", "left")
    return out.select(
        "watch_id", "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("requests", "ok_requests", "landed_rows", "raw_rows")],
    )
