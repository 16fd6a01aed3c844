"""Archives, page text, pieces, leaks, toxicity, licences and quality rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm import decontamination, license_digests, main_text, piece_lattice, quality_rules, toxicity, warc
from tests.llm.texts import SCHEMA, made_up_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def test_archives_round_trip_and_repeat_exactly(spark, scratch_dir):
    page = "<p>" + "long page " * 20 + "</p>"
    pages = [(3, "http://a/b c", page), (1, None, page), (2, "u", "short"), (5, "u", "short"), (4, "u", None), (9, "u\r\nX: y", page + "é")]
    folders = [os.path.join(scratch_dir, name) for name in ("one", "two")]
    manifests = []
    for folder, parts in zip(folders, (1, 4)):
        os.mkdir(folder)
        table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(parts)
        manifest = warc.write_archives(table, folder)
        manifests.append(sorted((r.name, r.sha256) for r in manifest.collect()))
        got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(manifest, folder).collect()}
        data = {i: (html or "").encode() for i, _, html in pages}
        assert got == {
            i: (len(b), hashlib.sha256(b).hexdigest(), *(("revisit", 1) if i == 3 else ("response", None))) for i, b in data.items()
        }
        assert sorted(os.listdir(folder)) == [name for name, _ in manifests[-1]]
    assert manifests[0] == manifests[1]


def test_archives_roll_at_their_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "ROLL_BYTES", 1)
    archives = warc._Archives(scratch_dir)
    for k in range(3):
        archives.add(0, warc._page_record(k, "u", "x", {}))
    archives.close()
    assert [r[0] for r in archives.rows] == [f"pages-000000-{k:05d}.warc.gz" for k in range(3)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<nav><a href=x>Menu</a></nav>", ""),
        (
            '<body><header>Site</header><ul class="menu"><li><a>Home</a></ul><article><h1>Title</h1><p>First <b>bold</b>\n part.'
            '<p>Second&nbsp;part.<script>if (a < b) "</p>"</script></article><aside>Side</aside><div id="comments"><p>Long reader'
            " comment, longer than the whole article itself is.</p></div><footer>&copy; us</footer></body>",
            "Title First bold part. Second part.",
        ),
        ("<div>" * 3000 + "deep", "deep"), ("<p>open <a href='x'", "open <a href='x'"),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("outer", ["article", "div"])
def test_main_text_has_all_sections_and_lists(outer):
    paragraph = "<p>" + "plain words of a made-up page " * 10 + "</p>"
    section = f"<section>{paragraph * 5}</section>"
    items = "<ul>" + "<li>" + "</li><li>".join(["a long item of a made-up list " * 8] * 20) + "</li></ul>"
    menu = "<ul class='site-nav'><li><a href='/'>Home</a></li></ul>"
    text = main_text.main_text(f"<body>{menu}<{outer}><h1>Heading</h1>{section}{section}</{outer}></body>")
    assert text.startswith("Heading plain") and text.count("plain") == 100
    text = main_text.main_text(f"<body>{menu}<{outer}>{paragraph}{items}{paragraph}</{outer}></body>")
    assert (text.count("plain"), text.count("item"), "Home" in text) == (20, 160, False)


@pytest.mark.parametrize("beside", [
    "<div id='comments'>{}</div>", "<div class='cookie-notice'>{}</div>", "<section class='reader comments'><article class='comment'>{}</article></section>",
])
@pytest.mark.parametrize("inner", ["div", "article"])
def test_comments_and_notices_are_never_the_content(beside, inner):
    # Made-up page: what stands beside the text is much longer.
    long = "<p>" + "somebody else said this " * 60 + "</p>"
    page = f"<body><{inner}><h1>Title</h1><p>A short text of its own.</p></{inner}>{beside.format(long)}</body>"
    assert main_text.main_text(page) == "Title A short text of its own."
    inside = f"<article><p>A short text of its own.</p><article class='comment'>{long}</article></article>"
    assert main_text.main_text(inside) == "A short text of its own."


@pytest.mark.parametrize("name", ["content has-sidebar", "layout no-sidebar", "sidebar"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_after_asides_keep_their_article(name, inner):
    page = f"<div class='{name}'><{inner}><p>{'words ' * 50}</p></{inner}><div class='comments'><p>No.</p></div></div>"
    assert main_text.main_text(page) == ("words " * 50).strip()


def test_best_segmentations_equal_brute_force():
    pieces = ["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aba", *(f"<0x{b:02X}>" for b in range(256))]
    scores = [-9.0, -5.0, -6.0, -3.5, -4.0, -4.5, -2.25, -7.0] + [0.0] * 256
    lattice = piece_lattice.PieceLattice(pieces, scores, list(range(8, 264)), n_best=4)

    def every(text: str) -> list[float]:
        if not text:
            return [0.0]
        return [s + x for p, s in zip(pieces[:8], scores) if text.startswith(p.replace("▁", " ")) for x in every(text[len(p) :])]

    for text in ("abab", "aba ab", "b"):
        ids, best, _ = lattice.encode(text)
        assert best == pytest.approx(sorted(every(" " + text), reverse=True)[:4])
        assert sum(scores[i] for i in ids) == pytest.approx(best[0])


def test_segmentations_of_any_vocabulary_equal_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        known = {"".join(rng.choices("ab c", k=rng.randint(1, 4))): -float(rng.randint(1, 40)) for _ in range(12)}
        pieces = [p.replace(" ", "▁") for p in known] + [f"<0x{b:02X}>" for b in range(256)]
        lattice = piece_lattice.PieceLattice(pieces, [*known.values(), *[0.0] * 256], list(range(len(known), len(pieces))), n_best=3)

        def every(text: str) -> list[float]:
            if not text:
                return [0.0]
            steps = {p: s for p, s in known.items() if text.startswith(p)}
            steps.setdefault(text[0], lattice.byte_score * len(text[0].encode()))
            return sorted((s + x for p, s in steps.items() for x in every(text[len(p) :])), reverse=True)[:3]

        text = "".join(rng.choices("ab cé", k=rng.randint(1, 9)))
        ids, best, others = lattice.encode(text)
        assert best == every(" " + text) and lattice.decode(ids) == text
        ways = [ids.tolist()]
        for changes in others:
            ways.append(ids.tolist())
            for place, n_pieces, new in changes:
                ways[-1][place : place + n_pieces] = new
        worth = dict(enumerate(known.values()))
        assert len(set(map(tuple, ways))) == len(best)
        assert [sum(worth.get(i, lattice.byte_score) for i in way) for way in ways] == best
        assert all(lattice.decode(np.array(way)) == text for way in ways)


def test_pieces_round_trip(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    rows = piece_lattice.encode_texts(docs).collect()
    assert len(rows) == docs.count() and all(r.round_trip for r in rows)
    second = piece_lattice.encode_texts(docs).select("doc_id", "ids", "scores", piece_lattice.segmentation(2).alias("second")).collect()
    lattice = piece_lattice.PieceLattice.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.MODEL))
    assert all((r.second is None) == (len(r.scores) < 2) for r in second) and any(r.second for r in second)
    assert all(r.second != r.ids and lattice.decode(np.array(r.second)) == lattice.decode(np.array(r.ids)) for r in second if r.second)


def test_reordered_benchmark_items_are_found(spark):
    item = prose(30, 40)
    rows = [
        (1, " ".join(prose(31, 50) + item + prose(32, 50))), (2, " ".join(item[20:] + prose(33, 80) + item[:20]).upper()),
        (3, " ".join(item[:15] + prose(34, 60))), (4, None), (5, ""),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, tiles string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[2, 7].tiles == [[0, 100, 20], [20, 0, 20]]
    assert {r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()} == {3, 4, 5}


def test_toxic_words_and_their_misspellings(spark):
    # Made-up words stand for insults.
    rows = [(i, " ".join(prose(100 + i, 60) + ["grumblefoot" if i % 2 else "quiet"] + prose(500 + i, 40)), i % 2) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(998, None), (999, "such a grumblfoot")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    unseen = [r for r in rows if scores[r[0]].held_out]
    assert np.mean([scores[r[0]].predicted == r[2] for r in unseen]) > 0.95
    assert scores[999].score > scores[998].score and scores[998].predicted == 0
    assert toxicity.train([], np.zeros(0, bool)).scores(["x"])[0] < 0.5


def test_licence_texts_in_other_spelling(spark):
    known = license_digests.known_licenses(spark)
    isc = known.where("license = 'ISC'").head().text
    docs = spark.createDataFrame(
        [(1, "Copyright (c) 2001 Somebody\n\n" + isc.upper().replace(",", "")), (2, "Text.\n* Released under the MIT Licence\nMore."),
         (3, "This licence is unknown."), (4, None), (5, "")], "doc_id long, text string")
    found = {(r.doc_id, r.license, r.whole_text) for r in license_digests.scan_licenses(docs, known).collect()}
    assert found == {(1, "ISC", True), (2, "MIT", False)}


@pytest.mark.parametrize("title", ["MIT License", "The MIT License (MIT)"])
@pytest.mark.parametrize("n_holders", [1, 150])
def test_usual_licence_files(spark, title, n_holders):
    known = license_digests.known_licenses(spark)
    mit = known.where("license = 'MIT'").orderBy(F.length("text").desc()).head().text
    holders = "\n".join(f"Copyright (c) {1900 + k} Made-up Holder {k}" for k in range(n_holders))
    docs = spark.createDataFrame([(1, f"{title}\n\n{holders}\n\n{mit}")], "doc_id long, text string")
    assert ("MIT", True) in {(r.license, r.whole_text) for r in license_digests.scan_licenses(docs, known).collect()}


def test_whole_licences_and_texts_without_usual_words(spark):
    own = spark.createDataFrame([("own", "Do as you please with these files."), ("short", "license")], "license string, text string")
    known = license_digests.known_licenses(spark).unionByName(own)
    texts = [r for r in known.collect() if r.license in ("Apache-2.0", "BSD-3-Clause", "MPL-2.0", "GPL-3.0", "own") and (len(r.text) > 999 or r.license == "own")]
    docs = spark.createDataFrame([(i, "\n\n" + r.text.upper().replace(",", " ")) for i, r in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_digests.scan_licenses(docs, known).where("whole_text").collect()}
    assert len(texts) == 5 and {(i, r.license) for i, r in enumerate(texts)} <= found


def test_archives_are_read_by_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 1)
    manifest = warc.write_archives(spark.createDataFrame([(i, "u", "x" * 200) for i in range(40)], "page_id long, url string, html string"), scratch_dir)
    records = warc.read_archives(manifest, scratch_dir)
    assert manifest.count() == 40 and records.select(F.spark_partition_id()).distinct().count() > 10


def test_far_page_ids_leave_other_shards_as_they_are(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 2_000)
    pages, shards = [(i, "u", f"{i:04d}" * 50) for i in range(100)], []
    for name, far in (("near", []), ("far", [(2**62, "u", "far"), (-(2**62), "u", ""), (None, "u", "no id")])):
        os.mkdir(os.path.join(scratch_dir, name))
        table = spark.createDataFrame(pages + far, "page_id long, url string, html string")
        starts = warc._shard_starts(table)
        shards.append([x for x in starts if 0 < x < 100])
        manifest = warc.write_archives(table, os.path.join(scratch_dir, name))
        assert warc.read_archives(manifest, os.path.join(scratch_dir, name)).count() == len(pages + far)
        assert manifest.agg(F.max("records")).head()[0] <= 13
    assert shards[0] == shards[1] and len(shards[0]) >= 9


def test_text_statistics_equal_brute_force(docs):
    got = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.text_statistics(docs).collect())
    want = []
    for doc_id, text, *_ in made_up_rows():
        w, text = WORD.findall(text or ""), text or ""
        counts, hit = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            hit |= {k, k + 1, k + 2} if counts[tuple(w[k : k + 3])] > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want.append((doc_id or -1, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)))
    assert got == sorted(want)


def test_rules_separate_what_thresholds_can():
    rng = np.random.default_rng(1)
    x = {"symbols_per_word": rng.random(900), "chars_per_word": rng.random(900)}
    bad = (x["symbols_per_word"] > 0.8) | (x["chars_per_word"] < 0.1)
    rules = quality_rules.learn_rules(x, bad)
    caught = np.any([np.all([t.holds(x) for t in rule], 0) for rule in rules], 0)
    assert (caught == bad).mean() > 0.97
    assert quality_rules.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []
