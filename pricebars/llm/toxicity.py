"""Toxicity scores: subword-bag embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, and a linear softmax on
that mean gives the chance that the word makes a text toxic. Vectors and softmax are
trained together, so a misspelt insult scores by the n-grams it shares with the known
one. A text is as toxic as its worst word: insults stay visible in long texts.

Labels mark whole texts. Training therefore names witnesses in every toxic text: the
words clearly more common in toxic texts, or else the worst word if the model already
finds it toxic, as a misspelling of known ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts learned from: this many of either class, those with the smallest hash of doc_id.
SAMPLE_PER_CLASS = 1_500
#: N-grams share this many vectors by hash.
BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
#: Standard deviations by which a word's count in toxic texts tops what clean texts suggest, to be a sure witness.
CLEAR_SURPLUS = 4.0
#: The share of toxic texts that a sure witness stands in at least.
CLEAR_SHARE = 0.02
#: Texts scored at a time; each character takes some two hundred bytes in memory.
SLICE_CHARS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([chr(c).isalnum() for c in range(0x3000)])


def word_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's words as bags of n-grams: buckets, the word that each belongs to, and word starts.

    Words are runs of letters and digits. An n-gram may begin or end with the edge of
    its word; every word of one letter or more has some.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = np.zeros(len(codes) + 2, bool)
    letter[1:-1] = np.where(codes < len(_LETTER), _LETTER[np.minimum(codes, len(_LETTER) - 1)], True)
    padded = np.full(len(codes) + 2, 32, np.uint64)
    padded[1:-1] = np.where(letter[1:-1], codes, 32)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])
    gaps = np.concatenate([[0], np.cumsum(~letter)])
    found, places = [], []
    for n in GRAMS:
        size = len(padded) - n + 1
        if size <= 0:
            break
        at = np.flatnonzero(gaps[n - 1 : n - 1 + size] == gaps[1 : size + 1])
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value = (value ^ padded[at + k]) * _BASE
            value ^= value >> np.uint64(29)
        found.append((value % np.uint64(BUCKETS)).astype(np.int64))
        places.append(at)
    if not found or not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.searchsorted(starts, np.concatenate(places) + 1, "right") - 1
    return np.concatenate(found), np.maximum(word, 0), starts


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[b]`` is the toxic-minus-clean logit of bucket b's vector."""

    weights: np.ndarray
    bias: float

    def word_logits(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The logit and the start of every word."""
        buckets, word, starts = word_grams(text)
        total = np.bincount(word, self.weights[buckets], len(starts))
        return self.bias + total / np.maximum(np.bincount(word, minlength=len(starts)), 1), starts

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxic probability of each text: that of its worst word, or near 0 without words."""
        texts = [t.lower() for t in texts]
        logits, starts = self.word_logits("\n".join(texts))
        worst = np.full(len(texts), -20.0)
        row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        np.maximum.at(worst, row, logits)
        return 1 / (1 + np.exp(-np.clip(worst, -20, 20)))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _fit_words(vocabulary: list[str], toxic: np.ndarray, clean: np.ndarray, size: int, epochs: int) -> ToxicityModel:
    """Fit n-gram vectors and softmax on words that weigh ``toxic`` and ``clean`` for either class."""
    rng = np.random.default_rng(11)
    buckets, word, _ = word_grams("\n".join(vocabulary))
    order = np.argsort(word, kind="stable")
    buckets, first = buckets[order], np.searchsorted(word[order], np.arange(len(vocabulary) + 1))
    vectors = rng.normal(0, 0.1, (BUCKETS, size))
    softmax, bias = rng.normal(0, 1, (size, 2)), np.zeros(2)
    past, past_softmax, past_bias = np.full(BUCKETS, 1e-6), np.full((size, 2), 1e-6), np.full(2, 1e-6)
    want = np.stack([clean / clean.sum(), toxic / toxic.sum()], 1) * len(vocabulary) / 2
    for _ in range(epochs):
        for group in np.array_split(rng.permutation(len(vocabulary)), len(vocabulary) // 4096 + 1):
            counts = first[group + 1] - first[group]
            row = np.repeat(np.arange(len(group)), counts)
            ids = buckets[np.arange(len(row)) + np.repeat(first[group] - np.cumsum(counts) + counts, counts)]
            mine, share = vectors[ids], (1 / np.maximum(counts, 1))[row]
            mean = np.stack([np.bincount(row, share * mine[:, k], len(group)) for k in range(size)], 1)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p * want[group].sum(1, keepdims=True) - want[group]) / len(group)
            back = error @ softmax.T
            slope = np.stack([np.bincount(ids, share * back[row, k], BUCKETS) for k in range(size)], 1)
            past += (slope**2).mean(1)
            vectors -= 0.3 * slope / np.sqrt(past)[:, None]
            for value, g, total in ((softmax, mean.T @ error, past_softmax), (bias, error.sum(0), past_bias)):
                total += g**2
                value -= 0.1 * g / np.sqrt(total)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(texts: list[str], toxic: np.ndarray, size: int = 4, epochs: int = 5) -> ToxicityModel:
    """Learn from whole texts and their labels; classes weigh the same, whatever their share.

    Without words in texts of both classes, the model gives every text the class that
    it knows, or clean if it knows none.
    """
    vocabulary: dict[str, int] = {}
    bags = []
    for text in texts:
        bags.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in sorted(set(_words(text)))], np.int64))
    clean, bad = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for bag, is_toxic in zip(bags, toxic):
        (bad if is_toxic else clean)[bag] += 1
    if not clean.any() or not bad.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 5.0 if bad.any() else -5.0)
    names = list(vocabulary)
    expected = clean * toxic.sum() / max((~toxic).sum(), 1)
    surplus = (bad - expected) / np.sqrt(expected + 1)
    clear = (surplus >= CLEAR_SURPLUS) & (bad >= CLEAR_SHARE * toxic.sum())
    if not clear.any():
        clear[surplus.argmax()] = True
    witness = np.where(clear, bad, 0.0)
    for again in (True, False):
        model = _fit_words(names, witness, clean, size, epochs)
        rating = model.word_logits("\n".join(names))[0]
        for i in np.flatnonzero(toxic) if again else ():
            if len(bags[i]) and not clear[bags[i]].any() and rating[bags[i]].max() > 0:
                witness[bags[i][rating[bags[i]].argmax()]] += 1
    # Set the bias where the worst words of clean and toxic texts part best.
    worst = np.array([rating[b].max() if len(b) else -20.0 for b in bags])
    cuts = np.unique(worst)
    wrong = [(worst[toxic] < c).mean() + (worst[~toxic] >= c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(wrong, min(wrong)))[0]
    below = worst[worst < cuts[best]]
    middle = (cuts[best] + (below.max() if len(below) else cuts[best])) / 2
    return ToxicityModel(model.weights, model.bias - float(middle))


def is_held_out() -> Column:
    """One document in five, by checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on labelled texts outside the held-out fifth, at most ``per_class`` of either label."""
    usable = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").where(~is_held_out())
    pick = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(pick[0].unionByName(pick[1]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return train([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def _batch_scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Scores of a column of texts, of which few are in memory as strings at a time."""
    scores, texts, chars = [np.zeros(0)], [], 0
    for text in column:
        texts.append(text.as_py() or "")
        chars += len(texts[-1])
        if chars >= SLICE_CHARS:
            scores.append(model.scores(texts))
            texts, chars = [], 0
    if texts:
        scores.append(model.scores(texts))
    return np.concatenate(scores)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs`` (doc_id, text).

    The score reads the whole text and nothing else. Null and empty texts get a score
    near 0; repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _batch_scores(shared.value, batch.column("text"))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    scored = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that the model does not find toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(shared.value, batch.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
