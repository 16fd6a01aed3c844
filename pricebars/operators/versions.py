"""What was known when: landed fetches as periods of validity, and as of past run times.

Every fetch of a bar tells its values at that moment. ``validity_periods`` joins
fetches with equal values into periods, ``values_at`` looks values up by time, and
``averages_as_known`` replays the scheduled runs over what each could know.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.landed import normalized_records

VALUES = ("open", "high", "low", "close", "volume")
RUN_HOUR = 6
SHORT, LONG = 7, 30


def fetched_values(landed: DataFrame) -> DataFrame:
    """One row per (symbol, date, fetched_at): the values that count for that fetch.

    Of several rows with one time the later snapshot's counts, then the greater close,
    high, low, open and volume, NULLs lowest. Rows without a readable time are left out.
    """
    best = normalized_records(landed).where(F.col("fetched_at").isNotNull()).groupBy("symbol", "date", "fetched_at").agg(
        F.max(F.struct("snapshot_date", "close", "high", "low", "open", "volume")).alias("b")
    )
    return best.select("symbol", "date", "fetched_at", *[F.col(f"b.{c}").alias(c) for c in VALUES])


def validity_periods(landed: DataFrame) -> DataFrame:
    """Versions of every bar with the time in which each was the latest known.

    Consecutive fetches with equal values (NULLs equal) form one version; values that come
    back after a change start a new one. ``valid_to`` is the next version's ``valid_from``,
    NULL for the latest, so the periods of a bar neither overlap nor leave gaps. Windows
    run per bar, so a symbol with a large share of the rows is spread over its dates.
    """
    fetches = Window.partitionBy("symbol", "date").orderBy("fetched_at")
    whole = Window.partitionBy("symbol", "date").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*VALUES)
    known = fetched_values(landed).select(
        "*", F.row_number().over(fetches).alias("_nth"), F.lag(values).over(fetches).alias("_before"), F.count(F.lit(1)).over(whole).alias("_all")
    )
    starts = known.where((F.col("_nth") == 1) | ~F.col("_before").eqNullSafe(values))
    next_nth = F.coalesce(F.lead("_nth").over(fetches), F.col("_all") + 1)
    return starts.select(
        "symbol", "date", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(fetches).alias("valid_to"),
        *VALUES, (next_nth - F.col("_nth")).cast("bigint").alias("fetches"),
    )


def values_at(periods: DataFrame, asked: DataFrame) -> DataFrame:
    """The values of bars as known at given times: an as-of join on validity periods.

    ``asked`` has the columns symbol, date and ``at``; each of its rows is returned once with
    the values of the period that holds ``at``, NULL where nothing was known yet. Both sides
    are sorted together per bar, and the last values before a question answer it; no pair of
    rows is compared. A question at the very start of a period gets the new values.
    """
    known = periods.select("symbol", "date", F.col("valid_from").alias("at"), F.struct("valid_from", *VALUES).alias("_known"), F.lit(0).alias("_asks"))
    questions = asked.select("symbol", "date", "at", F.lit(None).cast(known.schema["_known"].dataType).alias("_known"), F.lit(1).alias("_asks"))
    before = Window.partitionBy("symbol", "date").orderBy("at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    answered = known.unionByName(questions).withColumn("_known", F.last("_known", ignorenulls=True).over(before))
    return answered.where("_asks = 1").select("symbol", "date", "at", "_known.*")


def next_run(time: Column, hour: int = RUN_HOUR) -> Column:
    """The first run after a time: at ``hour`` o'clock from Monday to Friday."""
    run_day = F.to_date(time + F.make_dt_interval(F.lit(0), F.lit(24 - hour)))
    weekend = F.when(F.weekday(run_day) == 5, 2).when(F.weekday(run_day) == 6, 1).otherwise(0)
    return F.date_add(run_day, weekend).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))


def run_times(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """All run times from ``first`` to ``last``, both run times themselves."""
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return [day for day in days if day.weekday() < 5]


def _mean(closes: list[int]) -> int | None:
    """The mean, rounded half up; prices are positive."""
    return (2 * sum(closes) + len(closes)) // (2 * len(closes)) if closes else None


def _replay(runs: list[dt.datetime]):
    def replay(updates: pd.DataFrame) -> pd.DataFrame:
        symbol = updates["symbol"].iloc[0]
        closes: dict = {}
        dates: list = []
        seen: list[tuple] = []
        due = sorted(zip(updates["run_at"], updates["date"], updates["close"]), key=lambda u: u[0])
        at, row = 0, None
        for run in runs:
            changed = False
            while at < len(due) and due[at][0] <= run:
                _, date, close = due[at]
                if close and date not in closes:
                    insort(dates, date)
                elif not close and date in closes:
                    dates.remove(date)
                    del closes[date]
                if close:
                    closes[date] = close
                at, changed = at + 1, True
            if changed:
                last = [closes[d] for d in dates[-LONG:]]
                row = (dates[-1], last[-1], _mean(last[-SHORT:]), _mean(last)) if dates else None
            if row:
                seen.append((run, *row))
        rows = []
        for run, date, *known in seen:
            upto = dates[: bisect_right(dates, date)]
            final = [closes[d] for d in upto[-LONG:]]
            rows.append((run, symbol, date, *known, _mean(final[-SHORT:]), _mean(final)))
        names = ["run_at", "symbol", "last_date", "close", "short", "long", "final_short", "final_long"]
        return pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in names[3:]})

    return replay


def averages_as_known(landed: DataFrame) -> DataFrame:
    """Per run and symbol: the latest bar and moving averages that the run's data gave,
    beside those that the last run's data give for the same date.

    Fetches are first reduced to the latest per bar and run, so a symbol brings at most one
    row per date and run to its task, which replays the runs in order.
    """
    latest = F.max(F.struct("fetched_at", "snapshot_date", "close", "high", "low", "open", "volume"))
    records = normalized_records(landed).where(F.col("fetched_at").isNotNull() & F.col("date").isNotNull())
    span = records.agg(next_run(F.min("fetched_at")).alias("first"), next_run(F.max("fetched_at")).alias("last")).first()
    runs = run_times(span.first, span.last) if span.first else []
    per_run = records.groupBy("symbol", "date", next_run(F.col("fetched_at")).alias("run_at")).agg(latest.alias("b"))
    sound = (F.col("b.close") > 0) & (F.col("b.volume") > 0)
    updates = per_run.select("symbol", "date", "run_at", F.when(sound, F.col("b.close") * 10000).otherwise(0).cast("long").alias("close"))
    schema = "run_at timestamp_ntz, symbol string, last_date date, close long, short long, long long, final_short long, final_long long"
    price = {c: (F.col(c).cast("decimal(14,0)") / F.lit(10000).cast("decimal(5,0)")).cast("decimal(10,4)") for c in ("close", "short", "long", "final_short", "final_long")}
    return updates.groupBy("symbol").applyInPandas(_replay(runs), schema).select(
        "run_at", "symbol", "last_date", price["close"].alias("close"), price["short"].alias("moving_avg_7d"), price["long"].alias("moving_avg_30d"),
        price["final_short"].alias("final_avg_7d"), price["final_long"].alias("final_avg_30d"),
    )
