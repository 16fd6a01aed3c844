"""SentencePiece encoding with N-best segmentations, and exact decoding.

A text is cut between any two characters that stand side by side in no piece of the
vocabulary, so no piece spans two of the stretches. In each stretch, the forward Viterbi scores are an exact
heuristic for a backward A* search over the piece lattice, which finds its N best
segmentations in order. The stretches' best alternatives combine to those of the text.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Vocabularies give pieces that no merge leads to about minus a thousand million.
UNSCORED = -1e8
N_BEST = 2
#: A task forgets its segmentations before the text that follows this many different stretches.
REMEMBERED = 500_000
SLICE_CHARS = 1_000_000
Change = tuple[int, int, tuple[int, ...]]
CHANGES = pa.list_(pa.list_(pa.struct([("place", pa.int32()), ("n_pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])))


class PieceLattice:
    """Encodes with a SentencePiece vocabulary by total piece score.

    Characters without a piece become their UTF-8 bytes, each scored below every piece.
    A literal U+2581 becomes bytes too, so that decoding returns every text exactly.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], n_best: int = N_BEST):
        self.n_best, self.byte_ids = n_best, byte_ids
        #: What each piece stands for, in UTF-8.
        self.raw = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(byte_ids):
            self.raw[i] = bytes((b,))
        skip = set(byte_ids)
        # Spaces alone have no learned score; they rank below all pieces that have one.
        least = min((s for i, s in enumerate(scores) if pieces[i] and i not in skip and s > UNSCORED), default=0.0)
        scores = [max(s, least - 1.0) for s in scores]
        whole = {p.replace(SPACE, " "): (i, scores[i]) for i, p in enumerate(pieces) if p and i not in skip}
        # Beginnings of pieces are there too, so that a search knows where to stop.
        self.index = dict.fromkeys((p[:k] for p in whole for k in range(1, len(p))), ()) | whole
        letters = sorted(set().union(*whole))
        #: Numbers of the characters in pieces, 0 for all others, and which pairs of them stand side by side.
        self.numbers = np.zeros(ord(max(letters, default=" ")) + 2, np.uint16)
        self.numbers[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for p in whole:
            at = self.numbers[[ord(c) for c in p]]
            self.joined[at[:-1], at[1:]] = True
        self.byte_score = least - 10.0
        self.forget()

    def forget(self) -> None:
        """Drop all remembered segmentations.

        Stretch k has the best score ``scores[k]``, the pieces from ``ends[k]`` to
        ``ends[k + 1]``, and a row of ``losses``, what each of its N best loses.
        """
        self.known: dict[str, int] = {}
        #: All segmentations of stretches in which a text's second best or a later one differs.
        self.varied: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        self.scores, self.losses = array("d"), array("d")
        self.ids, self.ends = array("i"), array("q", [0])

    @classmethod
    def load(cls, path: str, n_best: int = N_BEST) -> PieceLattice:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        pieces = ["" if i in special else model.id_to_piece(i) for i in range(size)]
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(pieces, [model.get_score(i) for i in range(size)], bytes_, n_best)

    def search(self, stretch: str) -> list[tuple[float, tuple[int, ...]]]:
        """The N best segmentations of one stretch, best first."""
        size, get = len(stretch), self.index.get
        best = [0.0] + [float("-inf")] * size
        into: list[list[tuple[int, float, int | tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        last = [(0, 0.0, ())] * (size + 1)
        for i in range(size):
            score, alone = best[i], True
            for j in range(i + 1, size + 1):
                piece = get(stretch[i:j])
                if piece is None:
                    break
                if piece:
                    step = (i, piece[1], piece[0])
                    into[j].append(step)
                    if score + piece[1] > best[j]:
                        best[j], last[j] = score + piece[1], step
                    if j == i + 1:
                        alone = False
            if alone:
                ids = tuple([self.byte_ids[b] for b in stretch[i].encode("utf-8", "surrogatepass")])
                step = (i, self.byte_score * len(ids), ids)
                into[i + 1].append(step)
                if score + step[1] > best[i + 1]:
                    best[i + 1], last[i + 1] = score + step[1], step
        # An entry: what its best full path loses against the best of all, a number to
        # break ties, its place and its pieces from there to the end.
        heap: list[tuple] = [(0.0, 0, size, None)]
        found: list[tuple[float, tuple[int, ...]]] = []
        number = 0
        while heap and len(found) < self.n_best:
            loss, _, at, path = heapq.heappop(heap)
            more = len(found) + 1 < self.n_best
            while at:
                # The last step of the best way to a place loses nothing, so it is always next.
                for step in into[at] if more else ():
                    if step is not last[at]:
                        number += 1
                        start, own, ids = step
                        heapq.heappush(heap, (loss + best[at] - best[start] - own, number, start, (ids, path)))
                at, _, ids = last[at]
                path = (ids, path)
            pieces: list[int] = []
            while path:
                ids, path = path
                pieces.extend(ids) if type(ids) is tuple else pieces.append(ids)
            found.append((best[size] - loss, tuple(pieces)))
        return found

    def _number(self, stretch: str) -> int:
        """Where a stretch is remembered; it is segmented when first seen."""
        number = self.known.get(stretch)
        if number is None:
            number = self.known[stretch] = len(self.known)
            options = self.search(stretch)
            self.scores.append(options[0][0])
            self.ids.extend(options[0][1])
            self.ends.append(len(self.ids))
            self.losses.extend([options[0][0] - score for score, _ in options])
            self.losses.extend([math.inf] * (self.n_best - len(options)))
        return number

    def encode(self, text: str) -> tuple[np.ndarray, list[float], list[list[Change]]]:
        """The best segmentation of a text, the scores of its N best, falling, and how the others differ.

        A change (place, n_pieces, ids) puts ``ids`` where the best segmentation has the
        ``n_pieces`` pieces from ``place`` on. The last changes of a text come first.
        """
        if not text:
            return np.zeros(0, np.int32), [0.0], []
        if len(self.known) >= REMEMBERED:
            self.forget()
        text = " " + text
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.numbers[np.minimum(codes, len(self.numbers) - 1)]
        cuts = [0, *(np.flatnonzero(~self.joined[letters[:-1], letters[1:]]) + 1).tolist(), len(text)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        numbers = list(map(self.known.get, parts))
        for k in [k for k, number in enumerate(numbers) if number is None]:
            numbers[k] = self._number(parts[k])
        at = np.array(numbers)
        ends = np.frombuffer(self.ends, np.int64)
        counts = ends[at + 1] - ends[at]
        shift = np.repeat(ends[at] - np.cumsum(counts) + counts, counts)
        ids = np.frombuffer(self.ids, np.int32)[shift + np.arange(len(shift))]
        options = np.frombuffer(self.losses).reshape(-1, self.n_best)
        # The N best texts differ from the best only in the N - 1 stretches that lose least.
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        if self.n_best > 1:
            some = min(self.n_best - 1, len(at))
            for k in np.sort(np.argpartition(options[at, 1], some - 1)[:some])[::-1].tolist():
                own = [(x, ((k, n),) if n else ()) for n, x in enumerate(options[at[k]].tolist()) if x < math.inf]
                ways = heapq.nsmallest(self.n_best, ((a + x, changed + change) for a, changed in ways for x, change in own))
        total, others = float(np.frombuffer(self.scores)[at].sum()), []
        if len(ways) > 1:
            places = np.cumsum(counts) - counts
            for part in {parts[k] for _, changed in ways for k, _ in changed} - self.varied.keys():
                self.varied[part] = self.search(part)
            others = [[(int(places[k]), int(counts[k]), self.varied[parts[k]][n][1]) for k, n in changed] for _, changed in ways[1:]]
        return ids, [total - loss for loss, _ in ways], others

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded to ``ids``."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, model_path: str | None = None, n_best: int = N_BEST) -> DataFrame:
    """doc_id, ids, scores, others, round_trip and n_pieces for every row of ``docs`` (doc_id, text).

    ``ids`` are the pieces of the best segmentation and ``scores`` the totals of the
    ``n_best`` best. ``others`` holds the second best and those after it by where they
    differ from the best; ``segmentation`` gives their pieces. ``round_trip`` tells that
    decoding gives the text back. Null and empty texts have no pieces, and texts of any
    length are encoded whole. The model is a SentencePiece file; by default the
    32,000 pieces in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    shared = docs.sparkSession.sparkContext.broadcast(PieceLattice.load(path, n_best))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared.value
        for batch in batches:
            rows, chars, start = [], 0, 0
            for end, scalar in enumerate(batch.column(1), 1):
                text = scalar.as_py() or ""
                ids, scores, others = lattice.encode(text)
                rows.append((pa.array(ids), scores, others, lattice.decode(ids) == text))
                chars += len(text)
                if chars >= SLICE_CHARS or end == len(batch):
                    offsets = [0]
                    for ids, *_ in rows:
                        offsets.append(offsets[-1] + len(ids))
                    pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays([r[0] for r in rows]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, end - start), pieces, *(pa.array([r[k] for r in rows], kind) for k, kind in kinds.items())],
                        ["doc_id", "ids", "scores", "others", "round_trip"],
                    )
                    rows, chars, start = [], 0, end

    kinds = {1: pa.list_(pa.float64()), 2: CHANGES, 3: pa.bool_()}
    others = "array<array<struct<place: int, n_pieces: int, ids: array<int>>>>"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, scores array<double>, others {others}, round_trip boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema).withColumn("n_pieces", F.size("ids"))


def segmentation(rank: int) -> Column:
    """Pieces of the segmentation of that rank, 1 for the best, from columns of ``encode_texts``; null if there is none."""
    if rank == 1:
        return F.col("ids")
    return F.aggregate(
        F.get("others", F.lit(rank - 2)),
        F.col("ids"),
        lambda ids, c: F.concat(F.slice(ids, 1, c["place"]), c["ids"], F.slice(ids, c["place"] + c["n_pieces"] + 1, F.size(ids))),
    )
