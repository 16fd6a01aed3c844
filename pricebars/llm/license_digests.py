"""Licence scan by canonical digests.

A licence text keeps its wording, but not its case, punctuation, title, copyright lines
or spelling. Texts are therefore brought to one canonical form before their digests are
looked up among those of known licences, as a plain hash join of entire texts.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal: the left becomes the right.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "fulfil": "fulfill", "initialise": "initialize",
    "judgement": "judgment", "labour": "labor", "merchantability": "merchantability", "modernise": "modernize",
    "organisation": "organization", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
    "noninfringement": "non infringement", "per cent": "percent", "copyright owner": "copyright holder",
    "https": "http",
}


#: A first line that only names the licence of the text below it.
_TITLE = (
    r"(?i)^[^\p{L}\p{N}]*(?![^\n]*\b(?:under|this|is|by|see)\b)"
    r"(?:[^\n]{0,60}\blicen[cs]e\b[^\n]{0,30}|(?:the )?(?:0bsd|zero[- ]clause bsd)[^\p{L}\n]*)\n(?=[^\p{L}]*\p{L})"
)


def canonical(text: Column) -> Column:
    """A text in the form that licences are compared in; null stays null."""
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|<|\[)[^\n]*$", " ")
    text = F.regexp_replace(text, _TITLE, " ")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    text = F.concat(F.lit(" "), F.trim(text), F.lit(" "))
    for old, new in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(text)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Licence names and texts that come with the library: common licences and usual notices.

    Add rows (license, text) for others.
    """
    raw = resources.files(__package__).joinpath("licenses.txt").read_text()
    rows = [part.split("\n", 1) for part in raw.split("=== ")[1:]]
    files = sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name)
    whole = [(f.name.removesuffix(".txt"), f.read_text()) for f in files]
    return spark.createDataFrame([(name.strip(), text) for name, text in [*rows, *whole]], "license string, text string")


def _telling_words(texts: DataFrame) -> str:
    """A pattern for one word of each canonical text: passages without any of them equal none.

    The longest word is taken that no equivalent spelling could have given.
    """
    changed = sorted({word for spelling in EQUIVALENT.values() for word in spelling.split()})
    words = F.filter(F.split("text", " "), lambda w: ~w.isin(changed))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("size"), w.alias("word"))))
    found = {r.word for r in texts.select(longest["word"].alias("word")).distinct().collect()}
    return "" if None in found else "(?iu)" + "|".join(sorted(found))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document and licence found in it: doc_id, license, whole_text, n_places.

    Looked up are the whole text and each of its passages: lines, and blocks between
    empty lines. ``whole_text`` tells that the document is the licence itself. Null and
    empty texts hold no licence. Only passages as long as a known text, and with a telling
    word of one, get a digest; no other can be equal.
    """
    texts = known.select("license", canonical(F.col("text")).alias("text")).where("text <> ''").distinct()
    digests = texts.select("license", F.sha2("text", 256).alias("digest"), F.length("text").alias("size"))
    sizes = [r.size for r in digests.select(F.col("size").alias("size")).distinct().collect()]
    text = F.col("text")
    passages = F.array_distinct(F.concat(
        F.transform(F.split(text, r"\n"), lambda p: F.struct(p.alias("text"), F.lit(False).alias("whole"))),
        F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.struct(p.alias("text"), F.lit(False).alias("whole"))),
        F.array(F.struct(text.alias("text"), F.lit(True).alias("whole"))),
    ))
    telling = _telling_words(texts)
    likely = F.filter(passages, lambda p: p["text"].rlike(telling))
    parts = docs.select("doc_id", F.explode(likely).alias("part")).select(
        "doc_id", F.col("part.whole").alias("whole"), canonical(F.col("part.text")).alias("text")
    ).where(F.length("text").isin(sizes))
    parts = parts.select("doc_id", "whole", F.sha2("text", 256).alias("digest"), F.length("text").alias("size"))
    return (
        parts.join(digests, ["digest", "size"])
        .groupBy("doc_id", "license")
        .agg(F.max("whole").alias("whole_text"), F.count(F.lit(1)).alias("n_places"))
    )
