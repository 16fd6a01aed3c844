"""Export to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    connections: int | None = None,
) -> DataFrame:
    """Truncate ``table`` (keeping its definition) and bulk insert every row of ``df``.

    ``connections`` caps the number of concurrent writers (one per partition).
    The copy is not atomic: if an insert fails midway the target may be partly
    filled, and the job fails. Returns the target table read back.
    """
    rows = df.coalesce(connections) if connections else df
    (
        rows.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )
    return df.sparkSession.read.jdbc(url, table, properties=properties)
