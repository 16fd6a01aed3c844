"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined by shared runs of five words, found with
rolling hashes. Within a pair, the longest common run that overlaps no earlier one is
marked again and again. The marked share of the item tells how much of it the document
holds, whatever the order of its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.text import Texts, slices, words

#: Shortest run of words that counts as a match; shorter items cannot be found.
MIN_RUN = 5
#: Share of an item's words that a contaminated document holds.
MIN_COVERAGE = 0.75
#: Benchmark text that one pass over the documents compares with; more takes more passes.
BLOCK_BYTES = 8_000_000

# Words are compared without case and ASCII punctuation.
_FOLD = np.array([ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)] + list(range(128, 256)), np.uint8)


def _folded_words(texts: Texts):
    return words(Texts(texts.ids, _FOLD[texts.data], texts.offsets))


def tile(pairs: list[tuple[int, int]], run: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in item, place in text, length) from places of equal runs of ``run`` words.

    Equal lengths go to the earliest place in the item, then in the text.
    """
    tiles: list[tuple[int, int, int]] = []
    left = set(pairs)
    while left:
        best = (0, 0, 0)
        for i, d in left:
            if (i - 1, d - 1) not in left:
                n = run
                while (i + n - run + 1, d + n - run + 1) in left:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        tiles.append((i, d, n))
        left = {(a, b) for a, b in left if (a + run <= i or a >= i + n) and (b + run <= d or b >= d + n)}
    return sorted(tiles)


class Items:
    """Benchmark items with an index of their runs of words."""

    def __init__(self, ids: list, texts: list[str]):
        data = [t.encode() for t in texts]
        ends = np.concatenate([[0], np.cumsum([len(t) for t in data])]).astype(np.int64)
        found = _folded_words(Texts(np.arange(len(ids)), np.frombuffer(b"".join(data), np.uint8), ends))
        grams, inside = found.grams(MIN_RUN)
        at = np.flatnonzero(inside)
        order = np.argsort(grams[at], kind="stable")
        self.ids, self.sizes = ids, found.counts
        self.grams, at = grams[at][order], at[order]
        self.item = np.searchsorted(found.first, at, "right") - 1
        self.place = at - found.first[self.item]

    def leaks(self, texts: Texts) -> Iterator[tuple[int, object, float, list[tuple[int, int, int]]]]:
        """(row, item id, coverage, tiles) of every item that a text holds enough of."""
        if not len(self.grams):
            return
        found = _folded_words(texts)
        grams, inside = found.grams(MIN_RUN)
        low = np.searchsorted(self.grams, grams, "left")
        hits = np.flatnonzero(inside & (self.grams[np.minimum(low, len(self.grams) - 1)] == grams))
        high = np.searchsorted(self.grams, grams[hits], "right")
        rows = np.searchsorted(found.first, hits, "right") - 1
        shared = defaultdict(list)
        for at, a, b, row in zip(hits.tolist(), low[hits].tolist(), high.tolist(), rows.tolist()):
            for k in range(a, b):
                shared[row, self.item[k]].append((int(self.place[k]), at))
        for (row, item), pairs in shared.items():
            held = len({i + k for i, _ in pairs for k in range(MIN_RUN)})
            if held < MIN_COVERAGE * self.sizes[item]:
                continue  # tiles cover no more than all common runs do
            tiles = tile(pairs)
            coverage = sum(n for _, _, n in tiles) / self.sizes[item]
            if coverage >= MIN_COVERAGE:
                first = int(found.first[row])
                yield row, self.ids[item], float(coverage), [(i, d - first, n) for i, d, n in tiles]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (item_id, text) in blocks of about BLOCK_BYTES; null texts are left out."""
    rows = benchmark.where("text is not null").select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    count = int(size // BLOCK_BYTES) + 1
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        block.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        if block:
            yield Items([r.item_id for r in block], [r.text for r in block])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, coverage, tiles.

    ``tiles`` are (place in item, place in document, length) in words. Null and empty
    texts hold nothing; repeated rows are reported as often as they stand.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, coverage double, tiles array<array<int>>"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for texts in slices(batches):
                rows = list(shared.value.leaks(texts))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([texts.ids[r[0]] for r in rows]),
                            pa.array([r[1] for r in rows]),
                            pa.array([r[2] for r in rows], pa.float64()),
                            pa.array([r[3] for r in rows], pa.list_(pa.list_(pa.int32()))),
                        ],
                        ["doc_id", "item_id", "coverage", "tiles"],
                    )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good, at = np.ones(len(batch), bool), 0
                for texts in slices([batch.select(["doc_id", "text"])]):
                    good[[at + row for row, *_ in shared.value.leaks(texts)]] = False
                    at += len(texts)
                yield batch.filter(pa.array(good))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
