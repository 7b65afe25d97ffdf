"""Writing tables: appends, whole replacement and partition replacement.

Parquet has no DELETE or MERGE, so restating a window means rewriting the
partitions it touches. Each writer first materialises its input under the
shared checkpoint folder, so that a plan which reads its own target never
reads files that the write is replacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that system knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder has been written at ``path``."""
    fs, place = file_system(spark, path)
    return fs.exists(place)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written Parquet table, or an empty frame of ``schema`` if absent."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Bulk-append rows to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  reads_target: bool = False) -> None:
    """Replace a whole table.

    With ``reads_target`` the input is first checkpointed to the shared
    folder, so a plan that reads ``path`` never reads files being replaced.
    """
    stable = df.checkpoint(eager=True) if reads_target else df
    writer = _balanced(stable, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       reads_target: bool = False) -> None:
    """Overwrite only the partitions that ``df`` holds rows for.

    Dynamic partition overwrite: partitions that get no rows are left as
    they are. With ``reads_target`` the input is checkpointed first.
    """
    stable = df.checkpoint(eager=True) if reads_target else df
    (_balanced(stable, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def _balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows of a partition value into few files without one task per value.

    ``REBALANCE`` lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so a large day does not become one
    oversized task and a small day does not become hundreds of tiny files.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a cleaned report as headed CSV."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def partition_values(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a low-cardinality partition column (days of a batch)."""
    return [str(r[0]) for r in df.select(column).distinct().where(F.col(column).isNotNull())
            .collect()]
