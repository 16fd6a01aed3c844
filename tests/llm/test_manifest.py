"""Merkle manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from pricebars.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place long, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and every leaf's siblings from the bottom up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            for leaf in below[i]:
                siblings[leaf] += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], siblings


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    sizes = {None: 1, "de": 2, "en": 41, "fr": 7, "Ä": 16, "": 3}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rng.shuffle(langs)
    texts = ["", None, "naïve 💜", "x" * 100_000, "plain"]
    return [(i * 3 - 9, rng.choice(["s", None]), lang, rng.choice([None, i]), texts[i % 5], "t", 1, "d") for i, lang in enumerate(langs)]


def leaf_of(row: tuple) -> str:
    values = [None if v is None else str(v) for v in row[:5]]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_witnesses_lead_to_the_root(spark, block_levels):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle_manifest.build_manifest(docs, block_levels=block_levels)
    proof = merkle_manifest.siblings_digest(manifest.witness).alias("proof")
    found = {r.doc_id: r for r in manifest.select("*", proof).collect()}
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [[r for r in rows if r[2] == lang] for lang in langs]
    trees = [plain_tree([leaf_of(r) for r in group]) for group in groups]
    root, upper = plain_tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for group, (subroot, siblings), above in zip(groups, trees, upper):
        for row, own in zip(group, siblings):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root, got.proof) == (leaf_of(row), subroot, root, digest(*own, *above))


def test_changed_documents_fail_the_check(spark):
    rows = made_up_documents()
    manifest = merkle_manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), block_levels=2)
    changed = [(*r[:4], "changed", *r[5:]) if r[0] % 2 else r for r in rows if r[0] != 0]
    checked = merkle_manifest.verify_documents(spark.createDataFrame(changed, SCHEMA), manifest).collect()
    assert {r.doc_id: r.verified for r in checked} == {r[0]: r[0] % 2 == 0 and r[0] != 0 for r in rows}
    assert [r.folded_root for r in checked if r.doc_id == 0] == [None]


def test_repeated_rows_and_no_rows(spark):
    rows = made_up_documents()[:5]
    docs = spark.createDataFrame([*rows, *rows, (None, *rows[0][1:])], SCHEMA)
    checked = merkle_manifest.verify_documents(docs, merkle_manifest.build_manifest(docs)).collect()
    assert len(checked) == 11 and all(r.verified for r in checked)
    assert merkle_manifest.build_manifest(docs.limit(0)).count() == 0
