"""Exact removal of repeated 100-byte strings by prefix doubling.

Every place in the texts is ranked by the string that starts there, for lengths of 25,
50 and 100 bytes: places are sorted by pairs of ranks at growing offsets, and a place
drops out as soon as its rank is its own. What still shares a rank at 100 bytes is a
repeat, except for its earliest place.

Sorting every place would move the corpus many times over. The first rank is therefore
taken at one anchor for all neighbouring strings: of the 25-byte strings within a
100-byte string, the one with the smallest hash. Equal strings have equal anchors, so
strings whose anchor is unique are settled at once. Strings around one anchor form a
block; equal blocks are settled together, and only blocks that share an anchor but
differ go on to the later rounds, place by place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.storage import stored
from pricebars.llm.text import SpanHashes, as_long, slices

LENGTH = 100
HALF, ANCHOR = LENGTH // 2, LENGTH // 4
#: Strings around one anchor: at most this many, so that a block's place and size fit one number.
PER_ANCHOR = LENGTH - ANCHOR + 1
_PACK = 128
#: Bytes of one text handled at once; longer texts are cut into overlapping sections.
SECTION = 1 << 23
_ORDINAL = np.uint64((1 << 24) - 1)


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first string and number of strings of every block."""
    hashes = SpanHashes(data)
    grams = hashes.fixed(ANCHOR)
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    # The place in the low bits makes keys unique: equal hashes go to the leftmost place.
    least, span = (grams & ~_ORDINAL) | np.arange(len(grams), dtype=np.uint64), 1
    while span < PER_ANCHOR:
        step = min(span, PER_ANCHOR - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    crossing = np.zeros(len(least) + 1, np.int32)
    ends = offsets[1:-1]
    np.add.at(crossing, np.clip(ends - LENGTH + 1, 0, len(least)), 1)
    np.add.at(crossing, np.minimum(ends, len(least)), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(change)
    starts, stops = bounds[:-1][inside[bounds[:-1]]], bounds[1:][inside[bounds[:-1]]]
    anchors = grams[(least[starts] & _ORDINAL).astype(np.int64)]
    return anchors, hashes.of(starts, stops + LENGTH - 1), starts, stops - starts


def _emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, content, doc_id, place); content is null where a repeat is certain already.

    Of equal blocks within a slice only the earliest needs comparing with the rest.
    """
    for texts in slices(batches):
        for at in range(0, max(len(texts.data) - LENGTH + 1, 1), SECTION) if len(texts) == 1 else (0,):
            whole = len(texts) > 1 or len(texts.data) <= SECTION
            data = texts.data if whole else texts.data[at : at + SECTION + LENGTH - 1]
            offsets = texts.offsets if whole else np.array([0, len(data)])
            anchors, contents, starts, sizes = _blocks(data, offsets)
            if not len(starts):
                continue
            row = np.searchsorted(offsets, starts, "right") - 1
            ids = texts.ids[row]
            place = (starts - offsets[row] + at) * _PACK + sizes
            order = np.lexsort((place, ids, contents, anchors))
            head = np.ones(len(order), bool)
            head[1:] = (contents[order][1:] != contents[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
            first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            repeat = np.zeros(len(order), bool)
            repeat[order] = (ids[order] != ids[first]) | (place[order] != place[first])
            spread = np.where(repeat, contents ^ (place.astype(np.uint64) << np.uint64(20)), anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(as_long(spread)), pa.array(as_long(contents), mask=repeat), pa.array(ids), pa.array(place)],
                ["anchor", "content", "doc_id", "place"],
            )


def _ranked_blocks(texts: DataFrame, kind: str) -> DataFrame:
    """The blocks that hold repeats (``repeat``) or may hold some (not ``repeat``)."""
    blocks = texts.mapInArrow(_emit_blocks, f"anchor long, content long, doc_id {kind}, place long")
    anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "place")
    ranked = (
        blocks.withColumn("least", F.min("content").over(anchor.orderBy("content", "doc_id", "place")))
        .withColumn("most", F.max("content").over(anchor))
        .withColumn("first_doc", F.first("doc_id").over(same))
        .withColumn("first_place", F.first("place").over(same))
    )
    earlier = F.col("content").isNull() | (F.col("first_doc") != F.col("doc_id")) | (F.col("first_place") != F.col("place"))
    return ranked.select("anchor", "doc_id", "place", earlier.alias("repeat"), (F.col("least") != F.col("most")).alias("mixed")).where("repeat or mixed")


def _emit_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed blocks: (anchor, doc_id, place, content)."""
    for batch in batches:
        for k in range(len(batch)):
            data = batch.column("text")[k].as_py().encode("utf-8", "surrogatepass")
            anchors, places = (batch.column(c)[k].values for c in ("anchors", "places"))
            starts = places.to_numpy() // _PACK
            ends = starts + places.to_numpy() % _PACK + LENGTH - 1
            content = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            ids = pa.repeat(batch.column("doc_id")[k], len(places))
            yield pa.RecordBatch.from_arrays([anchors, ids, places, pa.array(content, pa.binary())], ["anchor", "doc_id", "place", "content"])


def _ranked_places(texts: DataFrame, open_blocks: DataFrame, kind: str) -> DataFrame:
    """Rank the strings of open blocks at 50 and at 100 bytes; return the repeats.

    Blocks move once, by anchor; their strings are spread out only where they are sorted.
    """
    listed = open_blocks.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "place")).alias("blocks")
    ).select("doc_id", F.col("blocks.anchor").alias("anchors"), F.col("blocks.place").alias("places"))
    contents = texts.join(listed, "doc_id").select("doc_id", "text", "anchors", "places").mapInArrow(
        _emit_contents, f"anchor long, doc_id {kind}, place long, content binary"
    )
    low = F.expr(f"xxhash64(substring(content, k + 1, {HALF}))")
    high = F.expr(f"xxhash64(substring(content, k + {HALF + 1}, {HALF}))")
    places = (
        contents.repartition("anchor")
        .select("*", F.explode(F.expr(f"sequence(0, cast(place % {_PACK} as int) - 1)")).alias("k"))
        .select("anchor", "doc_id", F.expr(f"(place div {_PACK} + k) * {_PACK} + 1").alias("place"), low.alias("low"), high.alias("high"))
    )
    half = Window.partitionBy("anchor", "low").orderBy("high", "doc_id", "place")
    whole = Window.partitionBy("anchor", "low", "high").orderBy("doc_id", "place")
    ranked = places.withColumn("alone", F.lag("high").over(half).isNull() & F.lead("high").over(half).isNull()).where("not alone")
    ranked = ranked.withColumn("first_doc", F.first("doc_id").over(whole)).withColumn("first_place", F.first("place").over(whole))
    return ranked.where("first_doc <> doc_id or first_place <> place").select("doc_id", "place")


def removed_spans(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the bytes that strings at packed ``places`` cover, merged."""
    starts = places // _PACK
    ends = np.minimum(starts + places % _PACK + LENGTH - 1, size)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends


def _emit_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, listed in zip(batch.column("text"), batch.column("places")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            places = listed.values.to_numpy() if listed.is_valid else np.zeros(0, np.int64)
            starts, ends = removed_spans(places, len(data))
            digest, at = hashlib.sha256(), 0
            for a, b in zip(starts.tolist(), ends.tolist()):
                digest.update(data[at:a])
                at = b
            digest.update(data[at:])
            rows.append((len(data), int((ends - starts).sum()), len(starts), digest.hexdigest(), [starts.tolist(), ends.tolist()]))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means a smaller doc_id, or a smaller place in the same text; overlaps count,
    and strings are compared in the input. Returns one row per row of ``docs`` (doc_id,
    text): doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and spans
    (starts and ends of what was removed). Null and short texts lose nothing. Rows that
    repeat a doc_id with its text count as one document; a null doc_id is never matched.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    blocks = stored(_ranked_blocks(known, kind), "ranked-blocks")
    repeats = blocks.where("repeat").select("doc_id", "place")
    later = _ranked_places(texts, blocks.where("not repeat"), kind)
    listed = repeats.unionByName(later).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return texts.join(listed, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        _emit_kept,
        f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>",
    )
