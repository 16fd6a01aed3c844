"""Merkle manifests of datasets: a digest per document, a root over all, and proofs.

The documents of one group (such as a language) are the leaves of a tree, in the
order of their ids. While a tree has several nodes, every two consecutive ones
become the digest of their digests; a node left over at the end of a level is
hashed alone. The roots of all groups, ordered by group, form one more tree, whose
root stands for the dataset.

Trees are built by incremental witnesses. Leaves are dealt to aligned blocks and
appended one after the other. An appended leaf starts with an empty witness; each
time a subtree is completed, its sibling's digest is attached to the witnesses of
the leaves below. The roots of the blocks are then appended like leaves to the next
stage, so a group of any size is spread over many tasks, and no task holds more
than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.storage import stored

#: Levels of a block: 2**10 leaves are appended in one go.
BLOCK_LEVELS = 10

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEP = "array<struct<before: binary, after: binary>>"
_GROWN = f"tree string, place long, witness {STEP}, top binary"
_WITNESS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))


def record_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The SHA-256, in hex, of a row's fields: each as its length in UTF-8 bytes, a colon
    and its text, so that no two different rows give the same input; a null gives ``-``."""
    texts = [F.col(f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hex(binary: Column) -> Column:
    return F.lower(F.hex(binary))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to by the siblings of its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def siblings_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the leaf up to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _joined(*nodes: bytes) -> bytes:
    return hashlib.sha256("".join(node.hex() for node in nodes).encode()).digest()


class OpenBlock:
    """A block to which leaves are appended; all its witnesses grow along.

    ``subtrees`` holds the complete subtrees that still wait for a sibling, as
    [level, digest, witnesses of its leaves], from left to right.
    """

    def __init__(self) -> None:
        self.subtrees: list[list] = []

    def append(self, digest: bytes) -> list:
        witness: list = []
        self.subtrees.append([0, digest, [witness]])
        while self._siblings():
            self._join()
        return witness

    def _siblings(self) -> bool:
        return len(self.subtrees) > 1 and self.subtrees[-1][0] == self.subtrees[-2][0]

    def _join(self) -> None:
        level, right, right_witnesses = self.subtrees.pop()
        _, left, witnesses = self.subtrees.pop()
        for witness in witnesses:
            witness.append((b"", right))
        for witness in right_witnesses:
            witness.append((left, b""))
        self.subtrees.append([level + 1, _joined(left, right), witnesses + right_witnesses])

    def close(self, levels: int) -> bytes:
        """Raise what is left to ``levels`` and return the block's root."""
        while len(self.subtrees) > 1 or self.subtrees[0][0] < levels:
            if self._siblings():
                self._join()
                continue
            last = self.subtrees[-1]
            last[:2] = last[0] + 1, _joined(last[1])
            for witness in last[2]:
                witness.append((b"", b""))
        return self.subtrees[0][1]


def _appended(block_levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (tree, _), nodes in groupby(rows, key=lambda row: (row[0], row[1] >> block_levels)):
            block, places, witnesses = OpenBlock(), [], []
            for _, place, size, digest in nodes:
                places.append(place)
                witnesses.append(block.append(digest))
            root = block.close(min(block_levels, (size - 1).bit_length()))
            n = len(places)
            columns = [pa.array([tree] * n, pa.string()), pa.array(places, pa.int64()), pa.array(witnesses, _WITNESS), pa.array([root] * n, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "witness", "top"])

    return run


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a leaf's number from 0 in its ``tree``, and ``size``, the tree's leaves.

    Ranges of the sorted leaves are numbered where they lie, and shifted by the
    counts of the ranges before them.
    """
    columns = ["tree", *order]
    ranges = leaves.repartitionByRange(*columns).sortWithinPartitions(*columns)
    kept = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_row", 33).alias("_part")
    counts = kept.groupBy(F.col("tree").alias("_tree"), part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    placed = kept.withColumn("_at", F.shiftright("_row", 33)).join(
        shifts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_at") == F.col("_part"))
    )
    return placed.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_at", "_tree", "_part", "_shift")


def _grown(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Add each leaf's ``witness`` and its tree's root, ``top``, to numbered leaves with a ``digest``."""
    nodes = leaves.select("tree", "place", "size", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    grown = None
    while grown is None or most > 1:
        block = F.shiftright("place", block_levels)
        dealt = nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
        stage = stored(dealt.mapInArrow(_appended(block_levels), _GROWN), "witnesses")
        if grown is None:
            grown = stage.withColumn("_block", block)
        else:
            above = stage.select(F.col("tree").alias("_tree"), F.col("place").alias("_above"), F.col("witness").alias("_more"), F.col("top").alias("_top"), block.alias("_next"))
            met = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_block") == F.col("_above"))
            grown = grown.join(above, met).select("tree", "place", F.concat("witness", "_more").alias("witness"), F.col("_top").alias("top"), F.col("_next").alias("_block"))
        sizes = nodes.where(F.col("place") % 2**block_levels == 0).select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "size")
        first = stage.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))
        nodes = first.select("tree", block.alias("place"), F.ceil(F.col("size") / 2**block_levels).alias("size"), F.col("top").alias("digest"))
        most = -(-most // 2**block_levels)
    return grown.drop("_block")


def build_manifest(docs: DataFrame, group: str = "lang", fields: tuple[str, ...] = FIELDS, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A row per document: doc_id, ``group``, ``leaf``, ``witness``, ``subroot`` and ``root``.

    ``witness`` lists the siblings from the leaf up to the dataset's root (see
    ``folded``); digests are in hex, those of siblings binary. Nulls in any field have
    a digest of their own, and a null group is a group, the first. Documents of equal
    doc_id are ordered by their digests, so repeated rows are separate leaves. Texts
    of any length are hashed where they are read and never moved. Other columns are
    ignored. An empty table gives an empty manifest.
    """
    digest = F.unhex(record_digest(fields))
    leaves = _numbered(docs.select(F.col(group).alias("tree"), "doc_id", digest.alias("digest")), ["doc_id", "digest"])
    leaves = stored(leaves, "numbered")
    grown = _grown(leaves, block_levels)
    trees = stored(grown.where(F.col("place") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest")), "subroots")
    members = stored(_numbered(trees, ["member"]), "members")
    upper = _grown(members, block_levels).select(F.col("place").alias("_member"), F.col("witness").alias("_more"), F.col("top").alias("_root"))
    roots = members.join(upper, F.col("place") == F.col("_member")).select(F.col("member").alias("_tree"), F.col("digest").alias("_subroot"), "_more", "_root")
    at = grown.select(F.col("tree").alias("_of"), F.col("place").alias("_at"), "witness")
    whole = leaves.join(at, F.col("tree").eqNullSafe(F.col("_of")) & (F.col("place") == F.col("_at"))).join(roots, F.col("tree").eqNullSafe(F.col("_tree")))
    return whole.select(
        "doc_id", F.col("tree").alias(group), _hex(F.col("digest")).alias("leaf"), F.concat("witness", "_more").alias("witness"),
        _hex(F.col("_subroot")).alias("subroot"), _hex(F.col("_root")).alias("root"),
    )


def _turn(rows: DataFrame, digest: str) -> DataFrame:
    """Number the rows of each doc_id by their digests."""
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))


def verify_documents(docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Fold the documents' present digests up to the root and compare it with the manifest's.

    Adds ``folded_root`` and ``verified`` to the manifest. Only digests are joined, not
    texts. A document that is gone gives null and false; one that the manifest lacks is
    left out. Documents that share a doc_id are compared in the order of their digests.
    """
    now = _turn(docs.select("doc_id", record_digest(fields).alias("_leaf")), "_leaf").withColumnRenamed("doc_id", "_doc")
    pairs = _turn(manifest, "leaf").join(now.withColumnRenamed("_copy", "_other"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_copy") == F.col("_other")), "left")
    root = folded(F.col("_leaf"), F.col("witness"))
    return pairs.withColumn("folded_root", root).select(*manifest.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
