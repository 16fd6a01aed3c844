"""Runnable jobs over whole tables: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.llm import decontamination, jaccard_join, license_digests, main_text, passage_chains, piece_lattice, quality_rules, suffix_dedup, toxicity, warc
from pricebars.llm.storage import make_folder, new_folder, read_table


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report every record as read back from them."""
    folder = make_folder(spark, new_folder(spark, "archives"))
    manifest = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(manifest, folder)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that documents hold, in whatever order of their parts."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with SentencePiece pieces and check that decoding restores it."""
    return piece_lattice.encode_texts(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity by a model trained on four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the known licences and licence notices in all documents."""
    return license_digests.scan_licenses(read_table(spark, tables_dir, "documents"), license_digests.known_licenses(spark))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, rules)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the 100-byte strings that stand earlier in the corpus."""
    return suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are linked by similar sets of five-word shingles."""
    return jaccard_join.link_similar(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the fuzzy passages of every document that an earlier document holds, and cut them out."""
    return passage_chains.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
