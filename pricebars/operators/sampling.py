"""Sampling and approximate statistics over staged bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (0.05, 0.5, 0.95)


def sample_by_symbol(staged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each staged row independently with probability ``fraction``.

    A Bernoulli draw per row is a stratified sample of every symbol at the
    same rate; it needs no shuffle and no per-symbol count.
    """
    kept = staged.sample(withReplacement=False, fraction=fraction, seed=seed)
    return kept.select("symbol", "price_date", "close", "volume", "price_direction")


def close_percentiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of close per symbol.

    ``percentile_approx`` keeps a bounded quantile summary per symbol and
    task (rank error about 1/accuracy of the rows) and always returns
    values that occur in the data.
    """
    q = F.percentile_approx("close", list(PERCENTILES), accuracy)
    per_symbol = staged.groupBy("symbol").agg(q.alias("q"))
    return per_symbol.select(
        "symbol",
        *[F.col("q")[i].cast("decimal(10,4)").alias(n) for i, n in enumerate(("p05", "p50", "p95"))],
    )
