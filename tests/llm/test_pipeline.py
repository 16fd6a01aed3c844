"""The corpus pipeline over small documents made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, made_up_rows, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = corpus_pipeline.STAGES if "TOKENIZER_DIR" in os.environ else corpus_pipeline.STAGES[:-1]


def planted() -> tuple[dict[int, str | None], str]:
    """Texts by doc_id, and a benchmark item that one of them holds."""
    # Made-up words stand for insults; the first 240 documents teach the model.
    texts = {i: " ".join(prose(100 + i, 60) + ["grumblefoot" if i % 2 else "quiet"] + prose(500 + i, 40)) for i in range(240)}
    first, passage, item = prose(900, 200), prose(901, 70), prose(902, 40)
    near = first.copy()
    near[100] = "changed"
    texts |= {
        1000: " ".join(first), 1001: " ".join(near), 1002: " ".join(first),
        1003: " ".join(prose(903, 80) + passage + prose(904, 80)), 1004: " ".join(prose(905, 90) + passage + prose(906, 60)),
        1005: " ".join(passage), 1006: " ".join(prose(907, 50) + item[20:] + prose(908, 50) + item[:20]),
        1007: None, 1008: "",
    }
    return texts, " ".join(item)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts, item = planted()
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_is_for(spark, tables_dir):
    texts, _ = planted()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables_dir), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic, similar, repeated, leaking = (a - b for a, b in zip(kept, kept[1:]))
    odd = {i for i in range(240) if i % 2}
    assert len(toxic & odd) >= 0.95 * len(odd) and len(toxic - odd) <= 6
    assert (similar, repeated, leaking) == ({1001, 1002}, {1005}, {1006})
    left = {r.doc_id: r for r in docs.collect()}
    assert left[1003].text == texts[1003]
    assert left[1004].text.split() == prose(905, 90) + prose(906, 60) and left[1004].n_chars == len(left[1004].text)
    assert left[1007].text is None and left[1008].text == ""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_whole_run_encodes_what_is_left(spark, tables_dir):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables_dir).collect()}
    assert all(r.round_trip for r in rows.values())
    assert {1000, 1003, 1004, 1007, 1008} <= rows.keys() and not {1001, 1002, 1005, 1006} & rows.keys()
    assert rows[1007].n_pieces == rows[1008].n_pieces == 0 < rows[1004].n_pieces < rows[1003].n_pieces


@pytest.mark.parametrize("name, stage", STAGES, ids=[s[0] for s in STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, tables_dir, name, stage):
    """Nulls, repeated rows, long texts and further columns that operators use names of."""
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    result = stage(spark, docs, tables_dir)
    rows = result.collect()
    if name in ("toxicity", "benchmark_decontamination", "sentencepiece"):
        assert None in {r.doc_id for r in rows}
    assert {7, 8, 9} <= {r.doc_id for r in rows}
    if name != "sentencepiece":
        assert result.columns == docs.columns
    assert stage(spark, docs.limit(0), tables_dir).count() == 0
