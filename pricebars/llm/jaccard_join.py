"""Similarity join of documents on five-word shingles with a token-group matrix.

Two documents link when their shingle sets have a Jaccard similarity of 0.75 or more.
All sets are sorted in one order, shingles known to be frequent last. Linked sets then
share a shingle among the first quarter of either, so only these count as tokens.

Documents are partitioned into groups of similar ones: those that share most tokens with
the same smallest document, cut into groups of bounded size. The matrix holds which
tokens occur in each group. A document's tokens in a group bound how much it can share
with any member; only groups that reach the needed overlap are opened. Before any text
moves, a quarter of each shingle set, chosen by hash, bounds the overlap once more; what is
left is compared in full. Documents that links connect already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.components import connected
from pricebars.llm.storage import stored
from pricebars.llm.text import Texts, as_long, mixed, slices, words

WORDS = 5
#: The similarity 75/100, in whole numbers.
PART, WHOLE = 75, 100
#: At most this many shingles are sent to all tasks as frequent ones.
FREQUENT = 500_000
#: Documents in a group at most.
GROUP_SIZE = 64
_TOP = np.uint64(1 << 62)
#: One shingle in so many is part of a set's sketch.
SKETCHED = 4


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, below 2**62.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    found = words(texts, lower=True)
    grams, _ = found.grams(WORDS)
    grams = grams & (_TOP - np.uint64(1))
    sets = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(grams[a : b - WORDS + 1]))
        elif b > a:
            total = np.uint64(b - a)
            for code in found.codes[a:b]:
                total = mixed(np.array([total ^ code]))[0]
            sets.append(np.array([total & (_TOP - np.uint64(1))]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Codes of the quarter of a set that is chosen by hash, two bytes for each shingle."""
    return ((shingles[shingles % np.uint64(SKETCHED) == 0] >> np.uint64(8)) & np.uint64(0xFFFF)).astype(np.uint16)


def _possible(own: np.ndarray, size: int, others: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of several sets can be similar enough to one, going by their sketches.

    Within the sketched quarters, no more shingles are common than have a common code;
    beyond them, no more than the smaller set has left.
    """
    known = np.zeros(1 << 16, bool)
    known[own] = True
    common = np.concatenate([[0], np.cumsum(known[others])])
    rest = np.minimum(size - len(own), sizes - np.diff(starts))
    most = common[starts[1:]] - common[starts[:-1]] + rest
    return (PART + WHOLE) * most >= PART * (size + sizes)


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that repeat within slices of the corpus most, at most FREQUENT of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part)
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(found[n > 1])), pa.array(n[n > 1])], ["shingle", "n"])

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts, "shingle-counts")
    levels = counts.groupBy(F.ceil(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for level in levels:
        total += level["count"]
        if total > FREQUENT:
            break
        least = level.level
    if least is None:
        return np.zeros(0, np.uint64)
    rows = counts.where(F.ceil(F.log2("n")) >= least).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy()).astype(np.uint64)


def _tokens(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The tokens of a set: its first quarter, frequent shingles last."""
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        shingles = np.sort(np.where(frequent[at] == shingles, shingles | _TOP, shingles))
    return shingles[: len(shingles) - -(-PART * len(shingles) // WHOLE) + 1]


def _posted(texts: DataFrame, frequent: np.ndarray, kind: str) -> DataFrame:
    """Rows (token, doc_id, place, size, twin) of shared tokens, and one without place but with a sketch per document.

    Of equal sets within a slice only the smallest document has tokens; it is the twin
    of the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seen: dict[bytes, object] = {}
            sets = shingle_sets(part)
            order = np.argsort(part.ids, kind="stable")
            twins: list[object] = [None] * len(sets)
            tokens = [np.zeros(0, np.uint64)] * len(sets)
            for k in order.tolist():
                if len(sets[k]):
                    twin = seen.setdefault(sets[k].tobytes(), part.ids[k])
                    if twin != part.ids[k]:
                        twins[k] = twin
                    else:
                        tokens[k] = _tokens(sets[k], shared.value)
            sizes, counts = np.array([len(s) for s in sets]), np.array([len(t) for t in tokens])
            names = ["token", "doc_id", "place", "size", "twin", "sketch"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(as_long(mixed(part.ids.astype(np.int64).view(np.uint64)))), pa.array(part.ids),
                    pa.nulls(len(sets), pa.int32()), pa.array(sizes, pa.int32()), pa.array(twins, pa.int64()),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                ],
                names,
            )
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(as_long(np.concatenate(tokens))), pa.array(np.repeat(part.ids, counts)), pa.array(place, pa.int32()),
                    pa.array(np.repeat(sizes, counts), pa.int32()), pa.nulls(len(place), pa.int64()), pa.nulls(len(place), pa.binary()),
                ],
                names,
            )

    rows = texts.mapInArrow(post, f"token long, doc_id {kind}, place int, size int, twin long, sketch binary")
    same = Window.partitionBy("token").orderBy("doc_id")
    first = F.first("doc_id").over(same)
    shared_token = (first != F.col("doc_id")) | (F.coalesce(F.lead("doc_id").over(same), first) != first)
    return rows.withColumn("leader", first).withColumn("shared", shared_token).where("place is null or shared").drop("shared")


def _possible_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y, size_x, size_y in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "size_x", "size_y"))):
                codes = np.frombuffer(y, np.uint16)
                good.append(bool(_possible(np.frombuffer(x, np.uint16), size_x, codes, np.array([0, len(codes)]), np.array([size_y]))[0]))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    one, two = (sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(s), F.col("size").alias(f"size_{s}")) for c, s in ("ax", "by"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y", "size_x", "size_y").mapInArrow(compare, f"a {kind}, b {kind}")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, good = slices([batch.select(["a", "text_a"])]), slices([batch.select(["b", "text_b"])]), []
            one, two = (s for part in left for s in shingle_sets(part)), (s for part in right for s in shingle_sets(part))
            for x, y in zip(one, two):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(len(x) > 0 and WHOLE * both >= PART * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    one, two = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _needed(x: Column, y: Column) -> Column:
    """The least overlap at which sets of these sizes are similar enough."""
    return F.ceil(PART * (x + y) / (PART + WHOLE))


def _opened_groups(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, group) where the matrix leaves room for a link to another component.

    ``groups`` has doc_id, component_id and group.
    """
    posts = posts.join(groups, "doc_id")
    # Tokens of a single component open nothing.
    spans = posts.groupBy("token").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low <> high")
    posts = stored(posts.join(spans.select("token"), "token"), "open-tokens")
    sizes = posts.groupBy("group").agg(
        F.min("size").alias("least"), F.max("size").alias("most"),
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
    )
    # Up to this token, all that any member holds are tokens of it.
    ends = posts.groupBy("group", "doc_id").agg(F.max("token").alias("end")).groupBy("group").agg(F.min("end").alias("end"))
    matrix = posts.select("token", "group").distinct().join(sizes.join(ends, "group"), "group")
    queries = posts.select("token", "doc_id", "place", "size", "component_id", F.col("group").alias("own"))
    similar = (WHOLE * F.col("most") >= PART * F.col("size")) & (PART * F.col("least") <= WHOLE * F.col("size"))
    other = (F.col("own") <= F.col("group")) & ((F.col("low") != F.col("component_id")) | (F.col("high") != F.col("component_id")))
    # Tokens not found before the last one found are in no member, as far as members' tokens
    # reach; all others can be shared.
    known = F.col("token") <= F.col("end")
    missed = F.coalesce(F.max(F.when(known, F.col("place"))) + 1 - F.count(F.when(known, 1)), F.lit(0))
    least = F.greatest("least", F.ceil(PART * F.col("size") / WHOLE))
    return (
        queries.join(matrix, "token").where(similar & other)
        .groupBy("doc_id", "group")
        .agg(missed.alias("missed"), F.first("size").alias("size"), F.first("least").alias("least"))
        .where(F.col("size") - F.col("missed") >= _needed(F.col("size"), least))
        .select("doc_id", "group")
    )


def _visits(opened: DataFrame, groups: DataFrame, carried: DataFrame) -> DataFrame:
    """The members of all opened groups, then the documents to compare them with, one after the other.

    ``carried`` has what the comparison needs of each doc_id.
    """
    used = groups.join(opened.select("group").distinct(), "group")
    rows = used.select("group", F.lit(0).alias("asks"), "doc_id", "component_id").union(
        opened.join(groups.select("doc_id", "component_id"), "doc_id").select("group", F.lit(1).alias("asks"), "doc_id", "component_id")
    )
    rows = rows.join(carried, "doc_id").select(*carried.columns, "group", "asks", "component_id")
    return rows.repartition("group").sortWithinPartitions("group", "asks", "doc_id")


def _possible_visits(opened: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of ``opened`` (doc_id, group) where sketches leave room for a link to another component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = members = None
        for batch in batches:
            good = np.zeros(len(batch), bool)
            columns = [batch.column(c).to_pylist() for c in ("group", "asks", "component_id", "size", "sketch")]
            for at, (key, asks, component, size, codes) in enumerate(zip(*columns)):
                if key != group:
                    group, members, merged = key, [], None
                codes = np.frombuffer(codes, np.uint16)
                if not asks:
                    members.append((component, size, codes))
                    continue
                if merged is None:
                    components, sizes = np.array([m[0] for m in members]), np.array([m[1] for m in members])
                    starts = np.cumsum([0, *(len(m[2]) for m in members)])
                    merged = np.concatenate([m[2] for m in members])
                good[at] = (_possible(codes, size, merged, starts, sizes) & (components != component)).any()
            yield batch.select(["doc_id", "group"]).filter(pa.array(good))

    kind = sketches.schema["doc_id"].dataType.simpleString()
    return _visits(opened, groups, sketches.select("doc_id", "size", "sketch")).mapInArrow(compare, f"doc_id {kind}, group long")


def _linked_in_groups(opened: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between components, from comparing documents with the groups they opened.

    Every pair of components that a group can link gets a chain of links, not all pairs.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = _visits(opened, groups, texts.select("doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parent = None, {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for batch in batches:
            found, at = [], 0
            keys, asks, components = (batch.column(c).to_pylist() for c in ("group", "asks", "component_id"))
            for part in slices([batch.select(["doc_id", "text"])]):
                for doc_id, own in zip(part.ids.tolist(), shingle_sets(part)):
                    if keys[at] != group:
                        group, parent, members, merged = keys[at], {}, [], None
                    if not asks[at]:
                        members.append((doc_id, components[at], own))
                    elif len(own):
                        if merged is None:
                            merged = np.concatenate([m[2] for m in members])
                            sizes = np.array([len(m[2]) for m in members])
                            starts = np.cumsum(sizes) - sizes
                        near = own[np.minimum(np.searchsorted(own, merged), len(own) - 1)] == merged
                        both = np.add.reduceat(near.astype(np.int64), starts)
                        for k in np.flatnonzero(WHOLE * both >= PART * (sizes + len(own) - both)).tolist():
                            mine, other = root(components[at]), root(members[k][1])
                            if mine != other:
                                parent[mine] = other
                                found.append((doc_id, members[k][0]))
                    at += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, batch.column("doc_id").type) for c in zip(*found)], ["a", "b"])

    return rows.mapInArrow(compare, f"a {kind}, b {kind}")


def link_similar(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links, the document's own if it
    has none. Null and empty texts have no shingles and no links. A repeated doc_id gives
    repeated rows; rows with a null doc_id are not judged: both results are null.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    posted = stored(_posted(texts, frequent_shingles(texts), kind), "shingle-posts")
    rows = posted.where("place is null").select("doc_id", F.col("size").cast("long").alias("n_shingles"), "twin")
    posts = posted.where("place is not null")
    live = posts.select("doc_id").distinct()
    compared = stored(texts.join(live, "doc_id").dropDuplicates(["doc_id"]), "compared-texts")
    # First groups: each document with the leader of most of its tokens.
    near = posts.where("leader <> doc_id").groupBy("doc_id", "leader").count()
    near = stored(near.groupBy("doc_id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")), "leaders")
    sketches = posted.where("place is null").select("doc_id", "size", "sketch").dropDuplicates(["doc_id"])
    pairs = stored(_possible_pairs(near.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), sketches), "possible-pairs")
    links = stored(_linked(pairs, compared), "first-links")
    twins = rows.where("twin is not null").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    joined = live.join(near, "doc_id", "left").withColumn("leader", F.coalesce("leader", "doc_id"))
    joined = joined.join(connected(links), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    sizes = rows.groupBy("doc_id").agg(F.max("n_shingles").alias("size"))
    order = F.row_number().over(Window.partitionBy("leader").orderBy("component_id", "size", "doc_id"))
    group = F.struct("leader", F.floor((order - 1) / GROUP_SIZE).alias("part"))
    groups = stored(joined.join(sizes, "doc_id").select("doc_id", "component_id", F.xxhash64(group).alias("group")), "groups")
    opened = stored(_opened_groups(posts, groups), "opened-groups")
    opened = stored(_possible_visits(opened, groups, sketches), "possible-visits")
    others = stored(_linked_in_groups(opened, groups, compared), "other-links")
    components = connected(links.union(others).union(twins))
    return (
        rows.join(components, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .unionByName(docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")))
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those linked to a smaller doc_id."""
    later = link_similar(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
