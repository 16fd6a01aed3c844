"""Groups of symbols whose daily returns move together.

Pairwise Pearson correlation needs, per symbol pair, the sums n, Σx, Σy, Σx²,
Σy², Σxy over the dates both symbols have. They are the blocks of a Gram
matrix, computed without materialising pairs per date:

* each symbol's returns become one row, and symbols are dealt to groups,
* each pair of groups is one task, so a row is copied once per group and not
  once per block of symbols,
* the task multiplies dense date x symbol matrices, one pair of blocks at a
  time, and emits finished pairs only, those below the wanted limits left out.

A group holds a bounded number of returns, whatever the number of symbols.
Before linked pairs leave their task, those that join nothing new are dropped.
The rest form components by iterative min-label propagation; lineage is cut
with ``checkpoint()`` after every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.session import ensure_checkpoint_dir

PAIRS = "symbol_a string, symbol_b string, shared long, corr double"
#: Symbol groups: at least so many, and more where one would hold more returns than this.
MIN_GROUPS = 6
GROUP_RETURNS = 4_000_000


def _blocks(pdf: pd.DataFrame, size: int) -> list[tuple]:
    """Blocks (symbols, days, column of each return, its day, the return), those of like history together."""
    pdf = pdf.assign(first=[d.min() for d in pdf["days"]]).sort_values(["first", "symbol"])
    out = []
    for at in range(0, len(pdf), size):
        part = pdf.iloc[at : at + size]
        days = np.concatenate(part["days"].to_list())
        column = np.repeat(np.arange(len(part)), [len(d) for d in part["days"]])
        out.append((part["symbol"].to_numpy(), np.unique(days), column, days, np.concatenate(part["returns"].to_list())))
    return out


def _dense(block: tuple, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Date x symbol matrices of a block: the returns, and 1 where there is one."""
    symbols, _, column, days, returns = block
    row = np.minimum(np.searchsorted(dates, days), len(dates) - 1)
    held = dates[row] == days
    x = np.zeros((len(dates), len(symbols)))
    m = np.zeros_like(x)
    x[row[held], column[held]] = returns[held]
    m[row[held], column[held]] = 1.0
    return x, m


def _pairs_fn(block: int, chunk_days: int, min_shared: int, min_corr: float | None):
    """The per-task function: correlations of all symbol pairs of one pair of groups."""

    def correlated(one: tuple, two: tuple) -> pd.DataFrame | None:
        dates = np.intersect1d(one[1], two[1], assume_unique=True)
        if len(dates) < min_shared:
            return None
        n, sx, sy, sxx, syy, sxy = sums = np.zeros((6, len(one[0]), len(two[0])))
        for at in range(0, len(dates), chunk_days):
            (x, mx), (y, my) = (_dense(side, dates[at : at + chunk_days]) for side in (one, two))
            for total, a, b in zip(sums, (mx, x, mx, x * x, mx, x), (my, my, y, my, y * y, y)):
                total += a.T @ b
        kept = n >= min_shared
        if one is two:
            kept &= np.triu(np.ones_like(kept), k=1)
        a, b = np.nonzero(kept)
        n, sx, sy, sxx, syy, sxy = sums[:, a, b]
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        valid = (vx > 0) & (vy > 0)
        corr = np.full(len(n), np.nan)
        corr[valid] = (sxy - sx * sy / n)[valid] / np.sqrt((vx * vy)[valid])
        found = pd.DataFrame({"symbol_a": one[0][a], "symbol_b": two[0][b], "shared": n.astype("int64"), "corr": corr})
        return found if min_corr is None else found[corr >= min_corr]

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = pdf["i"].iloc[0], pdf["j"].iloc[0]
        ones = _blocks(pdf[pdf["group"] == i], block)
        twos = ones if i == j else _blocks(pdf[pdf["group"] == j], block)
        found = [correlated(a, b) for k, a in enumerate(ones) for b in (twos[k:] if i == j else twos)]
        found = [f for f in found if f is not None]
        if not found:
            return pd.DataFrame(columns=["symbol_a", "symbol_b", "shared", "corr"], dtype=object)
        out = pd.concat(found, ignore_index=True)
        swapped = out["symbol_a"] > out["symbol_b"]
        out.loc[swapped, ["symbol_a", "symbol_b"]] = out.loc[swapped, ["symbol_b", "symbol_a"]].to_numpy()
        return out

    return pairs


def pair_correlations(
    returns: DataFrame, block: int = 256, chunk_days: int = 365, min_shared: int = 1, min_corr: float | None = None
) -> DataFrame:
    """(symbol_a, symbol_b, shared, corr) for every pair with ``min_shared`` or more shared return
    dates and, if given, a correlation of ``min_corr`` or more."""
    held = returns.where(F.col("symbol").isNotNull())
    groups = max(MIN_GROUPS, -(-held.count() // GROUP_RETURNS))
    day = F.struct(F.unix_date("date").alias("day"), F.col("daily_return").cast("double").alias("ret"))
    rows = held.groupBy("symbol").agg(F.collect_list(day).alias("r")).where(F.size("r") >= min_shared).select(
        "symbol", F.col("r.day").alias("days"), F.col("r.ret").alias("returns"), F.pmod(F.hash("symbol"), F.lit(groups)).alias("group")
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("k")
    routed = rows.select("*", other).select("symbol", "days", "returns", "group", F.least("group", "k").alias("i"), F.greatest("group", "k").alias("j"))
    return routed.groupBy("i", "j").applyInPandas(_pairs_fn(block, chunk_days, min_shared, min_corr), PAIRS)


def _joining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links (a, b) that join two parts not yet connected by earlier ones of the task."""
    above: dict[str, str] = {}

    def top(x: str) -> str:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    for links in batches:
        kept = []
        for a, b in zip(links["a"], links["b"]):
            a, b = top(a), top(b)
            kept.append(a != b)
            above[b] = a
        yield links[kept]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the least node of the node's component.

    Each round gives every node the least label among itself and its
    neighbours, then the label of its label; the loop ends when no label
    changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), F.col("label"))
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a node also takes its label's label, so long chains
        # settle in about log(length) rounds instead of one hop per round.
        hop = spread.select(F.col("node").alias("_via"), F.col("label").alias("_next"))
        new = (
            spread.join(hop, spread.label == hop._via, "left")
            .select("node", F.least("label", F.coalesce("_next", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def correlated_symbol_groups(returns: DataFrame, threshold: float = 0.9, min_shared: int = 60) -> DataFrame:
    """(symbol, group_id, group_size) for symbols linked by strongly correlated returns."""
    ensure_checkpoint_dir(returns.sparkSession)
    # The returns are counted before they are dealt to groups: compute them once.
    returns = returns.select("symbol", "date", "daily_return").checkpoint()
    pairs = pair_correlations(returns, min_shared=min_shared, min_corr=threshold)
    links = pairs.select(F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    comps = connected_components(links.mapInPandas(_joining, "a string, b string"))
    sized = comps.join(comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")), "label")
    return sized.select(F.col("node").alias("symbol"), F.col("label").alias("group_id"), "group_size")
