"""Signals over the summary mart: moving-average crossovers and new 252-row highs.

Both reuse the mart's frames and row positions, and its bounded segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.operators import segments
from pricebars.operators.marts import SEGMENT_ROWS, YEAR_FRAME, framed_segments, segment_window, with_rolling_frames


def moving_average_crossovers(staged: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Rows where sign(ma7 - ma30) turns positive (golden) or negative (death)
    compared with the previous row of the symbol; a zero sign is no side.

    A segment carries over more rows than the longer average needs, so the row
    before its first one has whole averages too.
    """
    side = F.signum(F.col("moving_avg_7d") - F.col("moving_avg_30d"))
    signed = framed_segments(staged, segment_rows=segment_rows).withColumn("side", side)
    signed = signed.withColumn("prev_side", F.lag("side").over(segment_window())).where(~F.col(segments.COPY))
    kind = (
        F.when((F.col("prev_side") <= 0) & (F.col("side") > 0), "golden")
        .when((F.col("prev_side") >= 0) & (F.col("side") < 0), "death")
    )
    return signed.select(
        "symbol", "price_date", kind.alias("kind"), "moving_avg_7d", "moving_avg_30d"
    ).where(F.col("kind").isNotNull())


def new_52_week_highs(staged: DataFrame, frame: int = YEAR_FRAME, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Rows whose high equals the rolling 252-row high once the symbol has 252 rows."""
    framed = with_rolling_frames(staged, year=frame, segment_rows=segment_rows)
    return framed.where(
        F.col("high").isNotNull() & (F.col("high") == F.col("week_52_high")) & (F.col("_row") >= frame)
    ).select("symbol", "price_date", "high", "close")
