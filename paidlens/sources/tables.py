"""Reading the input tables and raw export files.

Every input is read with a declared schema or from Parquet, so a column is
bound by name and type, never inferred from the first lines of a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables a full run reads, by name.
INPUT_TABLES = (
    "perf_report", "slot_report", "keyword_report", "geo_report", "ad_elements",
    "geo_codes", "fx_rates", "first_visits", "journey_touches", "user_profiles",
    "user_ltv",
)


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one warehouse table stored as Parquet.

    Column pruning and filters written later on the DataFrame reach the scan.
    """
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.folder, name)


def all_text_schema(columns: list[str]) -> T.StructType:
    """A schema that reads every field of an export line as text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an ordinary headed CSV (code tables, cleaned reports)."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
