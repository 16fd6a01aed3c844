"""Models over the deduplicated bar history, trained with Spark ML.

Features come from window functions over each symbol's deduplicated history
(one row per day), so every model trains and scores on executors. Feature
tables are checkpointed (to ``spark.checkpoint.dir``) before iterative fits.

* ``next_day_direction``: logistic regression for "next close above this close",
  trained on bars before a time cut and scored on the bars after it.
* ``bar_anomalies``: per-symbol robust z-scores (median and MAD) of return,
  intraday range and volume; the score is the largest of the three.
* ``return_clusters``: k-means over per-symbol return, volatility, range and
  volume profiles.
* ``volume_forecast``: a pooled linear model of log volume on lagged log
  volumes, applied to each symbol's latest bar for the next weekday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.session import ensure_checkpoint_dir

DIRECTION_FEATURES = ["ret_1", "ret_5", "range_pct", "volume_ratio", "ma_gap"]


def bar_features(bars: DataFrame) -> DataFrame:
    """Per deduplicated bar with close > 0: returns, range, volume ratio, average gap
    and the next bar's close (NULL for a symbol's last bar)."""
    w = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close").cast("double")
    kept = bars.where(F.col("close") > 0).select(
        "symbol", "date", close.alias("c"),
        F.col("high").cast("double").alias("h"), F.col("low").cast("double").alias("l"),
        F.col("volume").cast("double").alias("v"),
    )
    return kept.select(
        "symbol", "date", "c", "v",
        (F.try_divide(F.col("c"), F.lag("c").over(w)) - 1).alias("ret_1"),
        (F.try_divide(F.col("c"), F.lag("c", 5).over(w)) - 1).alias("ret_5"),
        F.try_divide(F.col("h") - F.col("l"), F.col("c")).alias("range_pct"),
        # A zero mean volume (a run of zero-volume bars) gives no ratio.
        F.try_divide(F.col("v"), F.avg("v").over(w.rowsBetween(-20, -1))).alias("volume_ratio"),
        (F.try_divide(F.avg("c").over(w.rowsBetween(-6, 0)), F.avg("c").over(w.rowsBetween(-29, 0))) - 1).alias("ma_gap"),
        F.lead("c").over(w).alias("next_c"),
    )


def next_day_direction(bars: DataFrame, cut: dt.date) -> DataFrame:
    """Train on labelled bars dated before ``cut``; score bars from ``cut`` on.

    Output: symbol, date, probability_up, predicted_up, actual_up (NULL when
    the next close is not known yet).
    """
    ensure_checkpoint_dir(bars.sparkSession)
    feats = bar_features(bars).dropna(subset=DIRECTION_FEATURES)
    # Training iterates over the features many times: store them once and cut
    # the lineage, instead of recomputing the windows on every pass.
    labelled = feats.withColumn(
        "label", F.when(F.col("next_c").isNotNull(), (F.col("next_c") > F.col("c")).cast("double"))
    ).checkpoint()
    train = labelled.where((F.col("date") < F.lit(cut)) & F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(labelled.where(F.col("date") >= F.lit(cut)))
    return scored.select(
        "symbol", "date",
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )


def bar_anomalies(bars: DataFrame, threshold: float = 6.0, accuracy: int = 10_000) -> DataFrame:
    """Score every deduplicated bar by how far its return, range and log volume lie
    from the symbol's median, in robust standard deviations (1.4826 x MAD)."""
    feats = bar_features(bars).select(
        "symbol", "date", "ret_1", "range_pct", F.log1p("v").alias("log_volume")
    )
    cols = ["ret_1", "range_pct", "log_volume"]
    medians = feats.groupBy("symbol").agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}_med") for c in cols]
    )
    dev = feats.join(medians, "symbol").select(
        "symbol", "date", *cols,
        *[F.abs(F.col(c) - F.col(f"{c}_med")).alias(f"{c}_dev") for c in cols],
        *[F.col(f"{c}_med") for c in cols],
    )
    mads = dev.groupBy("symbol").agg(
        *[F.percentile_approx(f"{c}_dev", 0.5, accuracy).alias(f"{c}_mad") for c in cols]
    )
    joined = dev.join(mads, "symbol")
    z = {
        c: F.when(F.col(f"{c}_mad") > 0, F.col(f"{c}_dev") / (F.lit(1.4826) * F.col(f"{c}_mad")))
        for c in cols
    }
    scored = joined.select(
        "symbol", "date",
        z["ret_1"].alias("return_z"), z["range_pct"].alias("range_z"), z["log_volume"].alias("volume_z"),
    )
    score = F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ("return_z", "range_z", "volume_z")])
    return scored.withColumn("anomaly_score", score).withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def symbol_profiles(bars: DataFrame) -> DataFrame:
    """One row per symbol: mean and deviation of daily returns, mean range, mean log volume."""
    feats = bar_features(bars)
    return feats.groupBy("symbol").agg(
        F.avg("ret_1").alias("mean_return"),
        F.stddev_samp("ret_1").alias("volatility"),
        F.avg("range_pct").alias("mean_range"),
        F.avg(F.log1p("v")).alias("mean_log_volume"),
        F.count("ret_1").alias("returns"),
    ).where(F.col("returns") >= 2)


def return_clusters(bars: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of symbol profiles (standardised); cluster ids 0..k-1."""
    ensure_checkpoint_dir(bars.sparkSession)
    profiles = symbol_profiles(bars).dropna().checkpoint()
    cols = ["mean_return", "volatility", "mean_range", "mean_log_volume"]
    n = profiles.count()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=max(1, min(k, n)), seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("symbol", F.col("prediction").alias("cluster"), *cols)


def _next_weekday(d: F.Column) -> F.Column:
    nxt = F.date_add(d, 1)
    return F.when(F.dayofweek(nxt) == 7, F.date_add(d, 3)).when(F.dayofweek(nxt) == 1, F.date_add(d, 2)).otherwise(nxt)


def volume_forecast(bars: DataFrame) -> DataFrame:
    """Next-weekday volume per symbol from a pooled regression of log volume on
    the previous day's, 5-day and 20-day mean log volumes."""
    w = Window.partitionBy("symbol").orderBy("date")
    lv = F.log1p(F.col("volume").cast("double"))
    base = bars.where(F.col("volume").isNotNull()).select("symbol", "date", lv.alias("lv"))
    feats = base.select(
        "symbol", "date", "lv",
        F.avg("lv").over(w.rowsBetween(0, 0)).alias("lag_1"),
        F.avg("lv").over(w.rowsBetween(-4, 0)).alias("mean_5"),
        F.avg("lv").over(w.rowsBetween(-19, 0)).alias("mean_20"),
        F.lead("lv").over(w).alias("target"),
        F.row_number().over(w.orderBy(F.col("date").desc())).alias("_from_end"),
    )
    cols = ["lag_1", "mean_5", "mean_20"]
    ensure_checkpoint_dir(bars.sparkSession)
    feats = feats.checkpoint()
    train = feats.where(F.col("target").isNotNull())
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = LinearRegression(labelCol="target", regParam=0.001).fit(assembler.transform(train))
    latest = assembler.transform(feats.where(F.col("_from_end") == 1))
    pred = model.transform(latest)
    return pred.select(
        "symbol",
        F.col("date").alias("last_date"),
        _next_weekday(F.col("date")).alias("forecast_date"),
        F.round(F.expm1("prediction")).cast("bigint").alias("forecast_volume"),
        F.round(F.expm1("mean_20")).cast("bigint").alias("recent_typical_volume"),
    )
