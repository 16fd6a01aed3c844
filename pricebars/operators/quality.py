"""Data-quality checks on raw bars, the quality gate and model tests.

Every check sees raw values, before any trimming, and a NULL operand counts as
a violation unless a check says otherwise. All checks of a suite are answered
by one aggregation pipeline over a single scan:

1. ``groupBy(symbol, date)``: rows and violation counts per key,
2. ``groupBy(symbol)``: rows, distinct dates and sums per symbol,
3. one global row with every check's observed value.

Each level aggregates partially before it shuffles, so a symbol holding a
third of all rows costs no more than a small one, and no ``count_distinct``
(with its row-multiplying expand) is needed. The report is then pivoted to
one row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.functions.columns import violates
from pricebars.operators.segments import spread

# Symbols whose zero-volume days are normal (thin venues) and not a violation.
ZERO_VOLUME_EXEMPT = ("TCS", "INFY")
# The instrument set the full suite expects to find, no more and no fewer.
EXPECTED_SYMBOLS = ("MSFT", "GOOGL", "AMZN", "INFY", "TCS")
DEFAULT_AS_OF = dt.date(2025, 1, 1)
CLOSE_MIN, CLOSE_MAX = "0.01", "10000"
VOLUME_CAP = 10_000_000_000
MIN_ROWS_PER_SYMBOL = 50
MIN_SYMBOLS = 3

FULL_SUITE = (
    "dq_symbol_not_null",
    "dq_date_not_null",
    "dq_close_positive",
    "dq_high_ge_low",
    "dq_no_zero_volume",
    "dq_open_positive",
    "dq_symbol_set",
    "dq_no_future_dates",
    "dq_close_in_range",
    "dq_high_ge_close",
    "dq_low_le_close",
    "dq_unique_symbol_date",
    "dq_min_rows_per_symbol",
    "dq_volume_cap",
)

DAILY_SUITE = (
    "dq_symbol_not_null",
    "dq_date_not_null",
    "dq_close_positive",
    "dq_high_ge_low",
    "dq_open_positive",
    "dq_min_symbols",
    "dq_unique_symbol_date",
    "dq_close_in_range",
)

# Row-level checks, named for what a failing row breaks, in report order.
ROW_CHECKS = (
    "symbol_null",
    "date_null",
    "close_not_positive",
    "high_below_low",
    "zero_volume",
    "open_not_positive",
    "future_date",
    "close_out_of_range",
    "high_below_close",
    "low_above_close",
    "volume_cap",
)


class QualityGateError(RuntimeError):
    """Raised when a gate or a model test fails; names every failed check."""


def _c(name: str) -> Column:
    return F.col(name)


def close_in_range(close: Column) -> Column:
    return close.between(F.lit(CLOSE_MIN).cast("decimal(10,4)"), F.lit(CLOSE_MAX).cast("decimal(10,4)"))


def zero_volume(symbol: Column, volume: Column, exempt: Sequence[str] = ZERO_VOLUME_EXEMPT) -> Column:
    """volume = 0 outside the exempt symbols (exact text); a NULL volume passes and
    a NULL symbol is not exempt."""
    return F.coalesce(volume == 0, F.lit(False)) & ~F.coalesce(symbol.isin(*exempt), F.lit(False))


def row_violations(
    as_of: dt.date = DEFAULT_AS_OF, exempt: Sequence[str] = ZERO_VOLUME_EXEMPT
) -> dict[str, Column]:
    """Boolean column per row-level check: True when the row breaks it."""
    s, d = _c("symbol"), _c("date")
    o, h, lo, c, v = _c("open"), _c("high"), _c("low"), _c("close"), _c("volume")
    return {
        "symbol_null": s.isNull(),
        "date_null": d.isNull(),
        "close_not_positive": violates(c > 0),
        "high_below_low": violates(h >= lo),
        "zero_volume": zero_volume(s, v, exempt),
        "open_not_positive": violates(o > 0),
        "future_date": F.coalesce(d > F.lit(as_of), F.lit(False)),
        "close_out_of_range": violates(close_in_range(c)),
        "high_below_close": violates(h >= c),
        "low_above_close": violates(lo <= c),
        "volume_cap": violates(v < F.lit(VOLUME_CAP)),
    }


def _suite_totals(
    raw: DataFrame,
    as_of: dt.date,
    exempt: Sequence[str],
    expected: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row (per ``by`` group) holding every observed value both suites need."""
    by = list(by)
    flags = row_violations(as_of, exempt)
    per_key = raw.groupBy(*by, "symbol", "date").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    sums = [n for n in flags if n != "future_date"]
    per_symbol = per_key.groupBy(*by, "symbol").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.max("date").alias("max_date"),
        F.sum("future_date").alias("future_date"),
        *[F.sum(n).alias(n) for n in sums],
    )
    expected_list = list(expected)
    in_expected = F.coalesce(_c("symbol").isin(*expected_list), F.lit(False))
    return per_symbol.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(_c("n") - _c("keys")), F.lit(0)).alias("duplicate_keys"),
        F.max("max_date").alias("max_date"),
        F.count(F.lit(1)).alias("distinct_symbols"),
        F.count_if(~in_expected).alias("unexpected_symbols"),
        F.count_if(in_expected).alias("expected_present"),
        F.min(F.when(_c("symbol").isNotNull(), _c("n"))).alias("min_rows"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags],
    )


def _check_rows(
    totals: DataFrame, checks: Sequence[str], as_of: dt.date, n_expected: int, by: Sequence[str] = ()
) -> DataFrame:
    t = _c
    defs: dict[str, tuple[Column, Column]] = {}

    def zero_check(name: str, observed: Column) -> None:
        defs[name] = (observed.cast("bigint"), observed == 0)

    zero_check("dq_symbol_not_null", t("symbol_null"))
    zero_check("dq_date_not_null", t("date_null"))
    zero_check("dq_close_positive", t("close_not_positive"))
    zero_check("dq_high_ge_low", t("high_below_low"))
    zero_check("dq_no_zero_volume", t("zero_volume"))
    zero_check("dq_open_positive", t("open_not_positive"))
    zero_check("dq_symbol_set", t("unexpected_symbols") + F.lit(n_expected) - t("expected_present"))
    defs["dq_no_future_dates"] = (
        t("future_date").cast("bigint"),
        F.coalesce(t("max_date") <= F.lit(as_of), F.lit(False)),
    )
    zero_check("dq_close_in_range", t("close_out_of_range"))
    zero_check("dq_high_ge_close", t("high_below_close"))
    zero_check("dq_low_le_close", t("low_above_close"))
    zero_check("dq_unique_symbol_date", t("duplicate_keys"))
    defs["dq_min_rows_per_symbol"] = (
        t("min_rows").cast("bigint"),
        F.coalesce(t("min_rows") >= MIN_ROWS_PER_SYMBOL, F.lit(False)),
    )
    zero_check("dq_volume_cap", t("volume_cap"))
    defs["dq_min_symbols"] = (t("distinct_symbols").cast("bigint"), t("distinct_symbols") >= MIN_SYMBOLS)

    rows = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(name).alias("check"),
            defs[name][1].alias("passed"),
            defs[name][0].alias("observed"),
        )
        for i, name in enumerate(checks)
    ]
    return totals.select(*by, F.inline(F.array(*rows))).select(*by, "check", "passed", "observed")


def validate_raw_full(
    raw: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    exempt: Sequence[str] = ZERO_VOLUME_EXEMPT,
    expected: Sequence[str] = EXPECTED_SYMBOLS,
) -> DataFrame:
    """The full fourteen-check suite as a report: (check, passed, observed)."""
    totals = _suite_totals(raw, as_of, exempt, expected)
    return _check_rows(totals, FULL_SUITE, as_of, len(set(expected)))


def validate_raw_daily(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled run's eight-check gate as a report: (check, passed, observed)."""
    totals = _suite_totals(raw, as_of, ZERO_VOLUME_EXEMPT, EXPECTED_SYMBOLS)
    return _check_rows(totals, DAILY_SUITE, as_of, len(EXPECTED_SYMBOLS))


def validate_daily_by(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """The eight-check gate run separately for every ``by`` group (for example
    per snapshot date): (by..., check, passed, observed)."""
    totals = _suite_totals(raw, DEFAULT_AS_OF, ZERO_VOLUME_EXEMPT, EXPECTED_SYMBOLS, by)
    return _check_rows(totals, DAILY_SUITE, DEFAULT_AS_OF, len(EXPECTED_SYMBOLS), by)


def report_totals(report: DataFrame) -> tuple[int, int]:
    """(passed, failed) check counts of a report; the report is a handful of rows."""
    row = report.agg(
        F.count_if(_c("passed")).alias("passed"), F.count_if(~_c("passed")).alias("failed")
    ).first()
    return int(row["passed"]), int(row["failed"])


def enforce_gate(report: DataFrame, name_col: str = "check") -> None:
    """Raise ``QualityGateError`` naming every failed check of ``report``.

    Only the failed checks' names and observed values reach the driver.
    """
    failed = [
        (r[name_col], r["observed"])
        for r in report.where(~_c("passed")).select(name_col, "observed").collect()
    ]
    if failed:
        detail = ", ".join(f"{name} (observed {obs})" for name, obs in failed)
        raise QualityGateError(f"{len(failed)} check(s) failed: {detail}")


def model_tests(staged: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Model tests: required staging columns and the scorecard's symbol never NULL,
    and each scorecard symbol on one row. Report: (test, passed, observed)."""
    stg = staged.agg(
        *[F.count_if(_c(c).isNull()).alias(c) for c in ("symbol", "price_date", "close", "volume")]
    )
    perf_nulls = scorecard.agg(F.count_if(_c("symbol").isNull()).alias("perf_symbol"))
    repeated = (
        scorecard.where(_c("symbol").isNotNull())
        .groupBy("symbol")
        .count()
        .agg(F.count_if(_c("count") > 1).alias("perf_unique"))
    )
    tests = [
        ("not_null_stg_symbol", stg, "symbol"),
        ("not_null_stg_price_date", stg, "price_date"),
        ("not_null_stg_close", stg, "close"),
        ("not_null_stg_volume", stg, "volume"),
        ("not_null_perf_symbol", perf_nulls, "perf_symbol"),
        ("unique_perf_symbol", repeated, "perf_unique"),
    ]
    parts = [
        df.select(
            F.lit(i).alias("ordinal"),
            F.lit(name).alias("test"),
            (_c(col) == 0).alias("passed"),
            _c(col).cast("bigint").alias("observed"),
        )
        for i, (name, df, col) in enumerate(tests)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test", "passed", "observed")


def model_tests_by(staged: DataFrame, scorecard: DataFrame, by: str) -> DataFrame:
    """``model_tests`` for many builds at once, told apart by column ``by``: (by, test, passed, observed)."""
    columns = ("symbol", "price_date", "close", "volume")
    stg = staged.groupBy(by).agg(*[F.count_if(_c(c).isNull()).alias(f"not_null_stg_{c}") for c in columns])
    per_symbol = scorecard.groupBy(by, "symbol").agg(F.count(F.lit(1)).alias("n"))
    perf = per_symbol.groupBy(by).agg(
        F.sum(F.when(_c("symbol").isNull(), _c("n")).otherwise(0)).alias("not_null_perf_symbol"),
        F.count_if(_c("symbol").isNotNull() & (_c("n") > 1)).alias("unique_perf_symbol"),
    )
    names = [*[f"not_null_stg_{c}" for c in columns], "not_null_perf_symbol", "unique_perf_symbol"]
    rows = [F.struct(F.lit(n).alias("test"), (_c(n) == 0).alias("passed"), _c(n).cast("bigint").alias("observed")) for n in names]
    return stg.join(perf, by, "left").na.fill(0).select(by, F.inline(F.array(*rows)))


def quarantine_columns(as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Array of the row-level checks a raw row fails, in check order."""
    flags = row_violations(as_of)
    names = F.array(*[F.when(flags[n], F.lit(n)) for n in ROW_CHECKS])
    return F.filter(names, lambda x: x.isNotNull())


def split_bad_bars(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows failing no row-level check, and the others with
    ``failed_checks`` listing the broken checks. Together they are the input."""
    tagged = raw.withColumn("failed_checks", quarantine_columns(as_of))
    clean = tagged.where(F.size("failed_checks") == 0).drop("failed_checks")
    bad = tagged.where(F.size("failed_checks") > 0)
    return clean, bad


def violations_by_symbol(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(symbol, check, violations, rows) for every raw symbol text and broken check.

    One ``groupBy(symbol)`` with a conditional count per check, then an unpivot
    of the small per-symbol result.
    """
    flags = row_violations(as_of)
    per_symbol = raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(flags[n]).alias(n) for n in ROW_CHECKS]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("check"), _c(n).alias("violations")) for n in ROW_CHECKS]
    )
    return (
        per_symbol.select("symbol", "rows", F.inline(pairs))
        .where(_c("violations") > 0)
        .select("symbol", "check", "violations", "rows")
    )


def landed_check_flags() -> dict[str, Column]:
    """Row-level price checks of landed records (NULL operand fails)."""
    s, o, h, lo, c, v = (_c(x) for x in ("symbol", "open", "high", "low", "close", "volume"))
    return {
        "close_not_positive": violates(c > 0),
        "high_below_low": violates(h >= lo),
        "open_not_positive": violates(o > 0),
        "close_out_of_range": violates(c.between(0.01, 10000.0)),
        "high_below_close": violates(h >= c),
        "low_above_close": violates(lo <= c),
        "zero_volume": zero_volume(s, v),
    }


def landed_quality_partials(landed: DataFrame) -> DataFrame:
    """Per (snapshot_date, symbol, date): rows and violation counts."""
    flags = landed_check_flags()
    return landed.groupBy("snapshot_date", "symbol", "date").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(f).alias(k) for k, f in flags.items()]
    )


def fold_landed_quality(partials: DataFrame) -> DataFrame:
    """Per snapshot_date totals from partials; repeated keys = rows - distinct keys.

    Partials may come from several batches, so they are re-keyed first.
    """
    flags = list(landed_check_flags())
    per_key = partials.groupBy("snapshot_date", "symbol", "date").agg(
        F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in flags]
    )
    return per_key.groupBy("snapshot_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        *[F.sum(k).cast("bigint").alias(k) for k in flags],
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_keys"),
    )


def landed_quality(landed: DataFrame) -> DataFrame:
    """Row-level price checks per landed snapshot date, plus repeated (symbol, date) keys.

    Only the keys are kept apart, in all shuffle partitions; violations are counted per snapshot.
    """
    flags = landed_check_flags()
    totals = landed.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(f).alias(k) for k, f in flags.items()])
    keys = spread(landed.select("snapshot_date", "symbol", "date"), "snapshot_date", "symbol", "date").distinct()
    distinct = keys.groupBy(_c("snapshot_date").alias("_day")).agg(F.count(F.lit(1)).alias("_keys"))
    return totals.join(distinct, _c("snapshot_date").eqNullSafe(_c("_day"))).select(
        "snapshot_date", "rows", *flags, (_c("rows") - _c("_keys")).alias("duplicate_keys")
    )
