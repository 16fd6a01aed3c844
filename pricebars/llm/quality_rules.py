"""Quality filter: learned decision lists over text statistics, as Spark conditions.

Sequential covering learns an ordered list of rules from labelled statistics. Each
rule is a conjunction of thresholds that marks bad documents; it is grown on two
thirds of the rows that no earlier rule covers, pruned on the last third, and kept
while it is right more often than not. The list becomes one ``CASE WHEN``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that the rules are learned from: those with the smallest hash of doc_id.
SAMPLE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: What the rules may test; all are ratios, so one threshold serves short and long texts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Test], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for test in rule:
        hit &= test.holds(x)
    return hit


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Add the test of the largest information gain until only bad rows are covered."""
    rule: list[Test] = []
    inside = np.ones(len(bad), bool)
    while (~bad[inside]).any() and len(rule) < 6:
        p0, n0 = bad[inside].sum(), (~bad[inside]).sum()
        best = (1e-9, None)
        for name, values in x.items():
            v, b = values[inside], bad[inside]
            order = np.argsort(v, kind="stable")
            v, good_left, bad_left = v[order], np.cumsum(~b[order]), np.cumsum(b[order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                p = p0 - bad_left[cut] if above else bad_left[cut]
                n = n0 - good_left[cut] if above else good_left[cut]
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - np.log2(p0 / (p0 + n0)))
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (gain[i], Test(name, above, float(v[cut[i]] + v[cut[i] + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(x)
    return rule


def _prune(rule: list[Test], x: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Drop last tests while that does not lower (bad - good) / covered on unseen rows."""

    def worth(r: list[Test]) -> float:
        hit = _covered(r, x, len(bad))
        return (bad[hit].sum() - (~bad[hit]).sum()) / hit.sum() if hit.any() else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12) -> list[list[Test]]:
    """Learn an ordered rule list from feature arrays and a bad-row mark.

    No rows, or none that are bad, give no rules. Ties go to the earlier feature.
    """
    rules: list[list[Test]] = []
    rows = np.random.default_rng(7).permutation(len(bad))
    while len(rules) < max_rules and bad[rows].any():
        third = max(len(rows) // 3, 1)
        pick = lambda r: ({k: v[r] for k, v in x.items()}, bad[r])
        rule = _grow(*pick(rows[third:]))
        if not rule:
            break
        rule = _prune(rule, *pick(rows[:third]))
        every, marks = pick(rows)
        hit = _covered(rule, every, len(rows))
        if not hit.any() or marks[hit].mean() < 0.75:
            break
        rules.append(rule)
        rows = rows[~hit]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The rule list as an ordered condition: false at the first rule that holds, else true."""
    out = None
    for rule in rules:
        holds = rule[0].column()
        for test in rule[1:]:
            holds = holds & test.column()
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def _count(text: Column, chars: str) -> Column:
    """How many of the characters of the class ``chars`` a text holds."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]", ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with word, symbol and repetition counts.

    A null or empty text has zero counts. Words are maximal runs without white space.
    A word counts as repeated if it lies in a three-word window that stands at least
    twice in the text. Windows are compared by 64-bit hashes, one text at a time.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda s: s.rlike(WORD)).alias("lines"),
    )
    count = F.size("words")
    # (window hash, place), sorted: equal windows become neighbours.
    windows = F.when(count >= 3, F.expr(
        "array_sort(transform(sequence(0, size(words) - 3), i ->"
        " named_struct('h', xxhash64(words[i], words[i + 1], words[i + 2]), 'i', i)))"
    ))
    base = base.withColumn("windows", windows)
    repeated = F.expr(
        "array_sort(transform(filter(windows, (w, k) ->"
        " coalesce(get(windows, k - 1).h = w.h, false) or coalesce(get(windows, k + 1).h = w.h, false)), w -> w.i))"
    )
    base = base.withColumn("repeated", repeated)
    covered = F.expr(
        "aggregate(repeated, named_struct('n', 0L, 'to', 0),"
        " (a, i) -> named_struct('n', a.n + (i + 3 - greatest(i, a.to)), 'to', i + 3)).n"
    )
    bare = F.regexp_replace("text", SPACES, "")
    return base.select(
        "doc_id",
        count.cast("long").alias("n_words"),
        F.length(bare).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _count(F.col("text"), r"\p{Lu}").cast("long").alias("n_upper"),
        _count(F.col("text"), "!?").cast("long").alias("n_marks"),
        _count(F.col("text"), "0-9").cast("long").alias("n_digits"),
    )


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Test]]:
    """Learn rules from the labelled rows (labels: doc_id, quality; 0 marks a bad document).

    At most ``sample_rows`` labelled rows are used. Rows with a null label are left out.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(sample_rows)
    )
    rows = (
        text_statistics(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
        .join(chosen, "doc_id")
        .select("doc_id", "quality", *(F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    x = {name: np.array([r[name] for r in rows], float) for name in FEATURES}
    return learn_rules(x, np.array([r.quality == 0 for r in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Statistics, the fixed base test and the verdict for every row of ``docs``.

    ``base_failed`` holds for texts under 50 words and for those in which more than
    half of the words are repeated; such rows are not kept, whatever the rules say.
    """
    stats = text_statistics(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"),
    )
