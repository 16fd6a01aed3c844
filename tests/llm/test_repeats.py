"""Repeated strings, similar documents and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from pricebars.llm import jaccard_join, passage_chains, suffix_dedup
from tests.llm.texts import SCHEMA, made_up_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def unique_texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_up_rows() if r[0] is not None}


def test_removed_strings_equal_brute_force(docs):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in sorted(unique_texts().items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(data) - len(kept), spans), doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest(), doc_id
    assert got[None].n_removed == 0


def test_long_texts_are_cut_into_sections(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SECTION", 1000)
    text = "".join(prose(9, 700))
    rows = [a for b in suffix_dedup._emit_blocks(iter(spark.createDataFrame([(1, text)], "doc_id long, text string").toArrow().to_batches())) for a in b.to_pylist()]
    strings = sorted(r["place"] // 128 + k for r in rows for k in range(r["place"] % 128))
    assert strings == list(range(len(text) - 99))


def brute_components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y)]
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_brute_force(docs):
    got = {r.doc_id: r.component_id for r in jaccard_join.link_similar(docs).collect()}
    assert got.pop(None) is None
    assert got == brute_components(unique_texts())


def test_many_near_copies_stay_one_component(spark):
    base, texts = prose(20, 120), {}
    for i in range(150):
        words = base.copy()
        for k in (i * 7 % 120, i * 13 % 120):
            words[k] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_similar(docs).collect()}
    assert got == brute_components(texts)


def test_groups_open_for_members_whose_tokens_end_early(spark):
    # Document 3 has 75 shingles, all of them among the 100 of document 1, whose own tokens end at the first.
    posts = spark.createDataFrame([(26, 3, 0, 75), (44, 3, 18, 75), (26, 1, 25, 100), (44, 2, 20, 100)], "token long, doc_id long, place int, size int")
    groups = spark.createDataFrame([(1, 1, 9), (2, 2, 9), (3, 3, 5)], "doc_id long, component_id long, group long")
    assert (3, 9) in {tuple(r) for r in jaccard_join._opened_groups(posts, groups).collect()}


def test_similar_documents_go_and_columns_stay(docs):
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    label = brute_components(unique_texts())
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i in label if label[i] == i} | {None}


def test_shared_passages_are_cut_from_later_documents(docs):
    got = {r.doc_id: r for r in passage_chains.remove_repeated_passages(docs).collect()}
    assert got[5].passages == [] and got[6].sources == [5]
    (a, b), = got[6].passages
    assert abs(a - 30) <= 2 and abs(b - 100) <= 2
    assert got[3].text == "" and got[14].passages == [] and got[7].text is None
    assert WORD.findall(got[6].text) == WORD.findall(unique_texts()[6])[:a] + WORD.findall(unique_texts()[6])[b:]


@pytest.mark.parametrize("n_others", [1, 12])
def test_passage_goes_though_earlier_documents_hold_its_parts(spark, n_others):
    # Made-up texts: the halves of a passage stand in others before and after the first that has it whole.
    passage = [f"word{k}" for k in range(90)]
    texts = [passage[:45], passage[45:]] * n_others + [passage] + [passage[:45], passage[45:]] * n_others + [passage]
    rows = [(k, " ".join([f"own{k}", *text, f"end{k}"])) for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in passage_chains.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last, whole = len(texts) - 1, 2 * n_others
    assert (got[last].passages, got[last].sources) == ([[1, 91]], [whole])
    assert all(got[k].passages == [] for k in range(last))


@pytest.mark.parametrize("n_others", [1, 12, 30])
def test_changed_passage_goes_though_many_documents_hold_its_parts(spark, n_others):
    # Made-up texts: as above, but the last one has the passage with some words changed.
    passage = [f"word{k}" for k in range(90)]
    changed = [f"new{k}" if k in (22, 43, 66) else w for k, w in enumerate(passage)]
    texts = [passage[:45], passage[45:]] * n_others + [passage] + [passage[:45], passage[45:]] * n_others + [changed]
    rows = [(k, " ".join([f"own{k}", *text, f"end{k}"])) for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in passage_chains.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last, whole = len(texts) - 1, 2 * n_others
    assert (got[last].passages, got[last].sources) == ([[1, 91]], [whole])
    assert all(got[k].passages == [] for k in range(last))


def test_pipeline_cuts_changed_passages_whose_parts_are_frequent(spark):
    # Made-up texts: many documents hold one half of a passage, one holds it whole, the last one with changes.
    passage = [f"word{k}" for k in range(90)]
    changed = [f"new{k}" if k in (22, 43, 66) else w for k, w in enumerate(passage)]
    texts = [passage[:45], passage[45:]] * 12 + [passage] + [passage[:45], passage[45:]] * 12 + [changed]
    rows = [(k, " ".join([f"own{k}", *text, f"end{k}"]), "en", "made up", 0) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    last = len(texts) - 1
    assert (got[last].text.split(), got[last].n_chars) == ([f"own{last}", f"end{last}"], len(got[last].text))
    assert all(got[k].text == rows[k][1] for k in range(last))


def test_repeated_word_goes_though_many_documents_repeat_it_less_often(spark):
    # Made-up texts: one document between many others repeats a word often enough to be the last one's source.
    counts = [30] * 12 + [47] + [30] * 12 + [60]
    rows = [(k, " ".join([f"own{k}", *["again"] * n, f"end{k}"])) for k, n in enumerate(counts)]
    got = {r.doc_id: r for r in passage_chains.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last = len(counts) - 1
    assert (got[last].passages, got[last].sources) == ([[1, 54]], [12])
    assert all(got[k].passages == [] for k in range(last))


def test_common_words_equal_the_table_of_all_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(0, 30)).tolist() for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before = row
            row = [0]
            for k, y in enumerate(b):
                row.append(before[k] + 1 if x == y else max(row[k], before[k + 1]))
        assert passage_chains._common(a, b) == row[-1]


def test_chains_follow_order_and_gaps():
    assert passage_chains.chain([(0, 0), (10, 10), (20, 20), (25, 2)])[0] == [(0, 0), (10, 10), (20, 20)]
    assert len(passage_chains.chain([(0, 0), (10, 900)])) == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert jaccard_join.link_similar(none).count() == 0
    assert passage_chains.with_passages_removed(none).count() == 0


def test_sketches_leave_room_for_every_link():
    rng = np.random.default_rng(5)
    similar = 0
    for _ in range(400):
        n, new = int(rng.integers(1, 400)), rng.random() * 0.4
        x = np.unique(rng.integers(0, 2**62, n, np.uint64))
        y = np.unique(np.concatenate([x[rng.random(len(x)) > new / 2], rng.integers(0, 2**62, int(n * new / 2), np.uint64)]))
        both = len(np.intersect1d(x, y))
        codes = jaccard_join.sketch(y)
        possible = jaccard_join._possible(jaccard_join.sketch(x), len(x), codes, np.array([0, len(codes)]), np.array([len(y)]))[0]
        if len(y) and 100 * both >= 75 * (len(x) + len(y) - both):
            similar += 1
            assert possible
    assert similar > 100
    far = [jaccard_join.sketch(np.unique(rng.integers(0, 2**62, 400, np.uint64))) for _ in range(2)]
    assert not jaccard_join._possible(far[0], 400, far[1], np.array([0, len(far[1])]), np.array([400]))[0]
