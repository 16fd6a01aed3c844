"""Rebuild the warehouse from the stored service responses alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol
from pricebars.operators import marts, payloads, quality, staging
from pricebars.plans.ingest import MAX_SYMBOL_LENGTH, PRICE_LIMIT
from pricebars.schemas import SUMMARY_COLUMNS
from pricebars.sources import warehouse

RAW, SUMMARY, PERFORMANCE = "raw_rebuilt", "mart_summary_rebuilt", "mart_performance_rebuilt"
UNUSABLE_RESPONSES, UNUSABLE_BARS = "unusable_responses", "unusable_bars"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def response_raw_bars(responses: DataFrame) -> DataFrame:
    """Every bar of the well-formed responses in the form of the raw table, with
    ``reasons``, why it cannot be used (empty if it can).

    Prices are rounded from their text, not from a double.
    """
    entries = payloads.with_payload(responses).where(F.col("outcome") == payloads.OK).select(
        "request_id", "requested_at", "symbol", F.explode("_series").alias("day", "bar")
    )
    wide = entries.select(
        "request_id", normalize_symbol("symbol").alias("symbol"), "day", F.when(F.col("day").rlike(DATE_TEXT), F.col("day").try_cast("date")).alias("date"),
        *[F.col("bar")[field].try_cast("decimal(38,4)").alias(f"_{name}") for name, field in payloads.PRICE_FIELDS],
        F.col("bar")["5. volume"].try_cast("bigint").alias("volume"), F.col("requested_at").alias("fetched_at"),
    )
    names = [name for name, _ in payloads.PRICE_FIELDS]
    fits = [F.coalesce(F.abs(F.col(f"_{n}")) < PRICE_LIMIT, F.lit(False)) for n in names]
    typed = wide.select("*", *[F.when(fit, F.col(f"_{n}")).cast("decimal(10,4)").alias(n) for n, fit in zip(names, fits)])
    own = [
        ("unreadable_date", F.col("date").isNull()), ("symbol_too_long", F.length("symbol") > MAX_SYMBOL_LENGTH),
        *[(f"{n}_too_large", ~fit) for n, fit in zip(names, fits)], ("volume_too_large", F.col("volume").isNull()),
    ]
    reasons = F.concat(F.array(*[F.when(found, F.lit(name)) for name, found in own]), quality.quarantine_columns())
    found = F.filter(reasons, lambda x: x.isNotNull() & (x != "date_null"))
    return typed.select("request_id", "symbol", "day", "date", *names, "volume", "fetched_at", found.alias("reasons"))


def rebuild_warehouse(spark: SparkSession, responses: DataFrame, root: str | None = None) -> DataFrame:
    """Rebuild and store the raw table and both marts from stored responses.

    Per symbol and date, the usable bar of the latest response counts. Responses that are
    not well-formed and bars that cannot be used are stored apart with their reasons. Returns
    the performance mart with the frames of each symbol's last row; failed model tests fail
    the job and leave the models in place.
    """
    unusable = payloads.quarantined_responses(responses).select("request_id", "symbol", "outcome", "body")
    warehouse.replace_table(spark, unusable, UNUSABLE_RESPONSES, root)
    bars = warehouse.replace_table(spark, response_raw_bars(responses), "response_raw_bars", root)
    warehouse.replace_table(spark, bars.where(F.size("reasons") > 0), UNUSABLE_BARS, root)
    values = ["open", "high", "low", "close", "volume", "fetched_at"]
    latest = bars.where(F.size("reasons") == 0).groupBy("symbol", "date").agg(F.max_by(F.struct(*values), F.struct("fetched_at", "request_id")).alias("b"))
    raw = warehouse.replace_table(spark, latest.select("symbol", "date", "b.*", F.col("b.fetched_at").alias("loaded_at")), RAW, root)
    staged = staging.stage_bars(raw)
    framed = marts.with_rolling_frames(staged)
    summary = warehouse.replace_table(spark, framed.select(*SUMMARY_COLUMNS, F.col("_row").alias("row_in_symbol")), SUMMARY, root)
    scorecard = warehouse.replace_table(spark, marts.performance_mart(staged), PERFORMANCE, root)
    quality.enforce_gate(quality.model_tests(staged, scorecard), name_col="test")
    return marts.scorecard_with_latest(scorecard, summary.withColumnRenamed("row_in_symbol", "_row"))
