"""Drift between runs: how far a symbol's prices and volumes moved from one snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.columns import normalize_symbol
from pricebars.operators.segments import spread

MEASURES = ("close", "volume")


def price_drift(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and symbol, the two-sample distance of its closes and of its volumes
    from those of the symbol's previous snapshot.

    The distance is the greatest difference between the shares of values at or below any
    number: 0 for equal distributions, 1 for values that do not overlap. A feed that is
    rescaled or mixed up stands out even where every single value is plausible. NULLs are
    left out; a distance is NULL when a side has no value. Rows are counted per value first,
    so a window holds a symbol's distinct values of two snapshots, not its rows.
    """
    rows = snapshots.select(normalize_symbol("symbol").alias("symbol"), "snapshot_date", F.col("close"), F.col("volume").cast("double").alias("volume"))
    measured = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")
    counts = spread(rows, "symbol", "snapshot_date").select("symbol", "snapshot_date", measured).groupBy("symbol", "snapshot_date", "m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    dates = rows.select("symbol", "snapshot_date").distinct()
    by_date = Window.partitionBy("symbol").orderBy("snapshot_date")
    linked = dates.select("symbol", "snapshot_date", F.lag("snapshot_date").over(by_date).alias("before"), F.lead("snapshot_date").over(by_date).alias("after"))
    # Each snapshot is the new side of its own comparison and the old side of the next one.
    sides = F.array(F.struct(F.col("snapshot_date").alias("run"), F.lit(1).alias("new")), F.struct(F.col("after").alias("run"), F.lit(0).alias("new")))
    placed = counts.join(linked, ["symbol", "snapshot_date"]).where(F.col("value").isNotNull()).select("symbol", "measure", "value", "n", F.inline(sides)).where(F.col("run").isNotNull())
    new, old = F.when(F.col("new") == 1, F.col("n")).otherwise(0), F.when(F.col("new") == 0, F.col("n")).otherwise(0)
    per_value = spread(placed, "symbol", "run").groupBy("symbol", "run", "measure", "value").agg(F.sum(new).alias("new"), F.sum(old).alias("old"))
    group = Window.partitionBy("symbol", "run", "measure")
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    (new, new_all), (old, old_all) = [(F.sum(side).over(upto), F.sum(side).over(group)) for side in ("new", "old")]
    # Whole numbers up to the division, so that equal shares differ by exactly 0.
    gap = F.abs(new * old_all - old * new_all) / F.nullif(new_all * old_all, F.lit(0))
    gaps = per_value.select("symbol", "run", "measure", gap.alias("gap"))
    distances = gaps.groupBy("symbol", F.col("run").alias("snapshot_date")).agg(*[F.max(F.when(F.col("measure") == m, F.col("gap"))).alias(f"{m}_distance") for m in MEASURES])
    return linked.where(F.col("before").isNotNull()).join(distances, ["symbol", "snapshot_date"], "left").select(
        "snapshot_date", "symbol", F.col("before").alias("previous_date"), "close_distance", "volume_distance"
    )
