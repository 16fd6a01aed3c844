"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest reachable doc_id) of every linked document.

    ``links`` has columns a and b. Labels spread along links and then jump to the label
    of their label, so long chains settle in few rounds; it ends when nothing changes.
    """
    links = links.where("a <> b")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, "a").select("a", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        above = labels.select(F.col("a").alias("label"), F.col("label").alias("above"))
        moved = stored(
            spread.join(above, "label", "left").select("a", F.least("label", F.coalesce("above", "label")).alias("label"), "old"), "labels"
        )
        labels = moved.select("a", "label")
        if moved.where("label <> old").isEmpty():
            return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("component_id"))
