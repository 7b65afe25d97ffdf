"""Taking rows out of a table by verdicts that were reached without carrying its texts along."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.session import checkpoint_root

#: Rows of two numbers that may be broadcast: about 32 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """Hints at a broadcast if a stored table of one or two numbers a row has few rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder; takes much less room than a checkpoint."""
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``row_text``, a hash of the text; with the id it tells rows apart even if ids repeat."""
    return docs.withColumn("row_text", F.xxhash64(text))


def drop_rows(docs: DataFrame, rejected: DataFrame, id_column: str = "doc_id",
              text: str = "text") -> DataFrame:
    """``docs`` without the rows whose id and ``row_text`` are in ``rejected``.

    The rejected keys are counted first: few are broadcast, many are joined by a shuffle.
    """
    keys = rejected.select(F.col(id_column).alias("rejected_id"), F.col("row_text").alias("rejected_text"))
    keys = broadcast_if_few(keys.distinct().checkpoint())
    return docs.join(keys, F.col(id_column).eqNullSafe(F.col("rejected_id"))
                     & (F.xxhash64(text) == F.col("rejected_text")), "left_anti")
