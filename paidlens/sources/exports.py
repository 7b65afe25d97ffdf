"""Reading the platforms' raw CSV exports, large ones in parallel.

A file is a stack of blocks: titles or a preamble, a header, data and totals. All of it is read as
records of text; which of them count is for the feeds to say. What kind of report a file holds and
when it was pulled isn't in its text, so a table of files says it.

A field may hold line breaks inside quotes, so where a record begins depends on all quotes before it.
Each split of a file counts its own quotes and records; those sums, one row per split, tell every split
how to read its first lines and at which number to go on counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidlens.operators.lookups import broadcast_small
from paidlens.sources.tables import all_text_schema

#: An empty field is NULL and a quoted pair an empty text, which Spark tells apart only if NULL is written otherwise.
CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE"}


#: So many tasks list the folders of files; by default Spark starts one for each folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "64"


def read_records(text: DataFrame, file_name: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``record`` of each CSV record in lines of text, numbered from 1 in its file.

    Most records are one line, which is passed on as it is; only lines of records with line breaks are put together.
    """
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), F.col(file_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"), "value")
    split = Window.partitionBy("path", "file_name", "split").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes).withColumn("odd", (F.sum("quotes").over(split) - F.col("quotes")) % 2)

    # a line begins a record if the quotes before it, those of earlier splits included, are even
    splits = lines.groupBy("path", "split").agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even"),
                                                F.count_if(F.col("odd") == 1).alias("uneven"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("uneven"))
    splits = splits.select("path", "split", "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(broadcast_small(splits), ["path", "split"]).withColumn(
        "line_no", F.col("before") + F.sum((F.col("odd") == F.col("inside")).cast("long")).over(split))
    whole = (F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)
    pieces = F.sort_array(F.collect_list(F.struct("split", "at", "value")))
    joined = numbered.where(~whole).groupBy("path", "file_name", "line_no").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("record"))
    return numbered.where(whole).select("file_name", "line_no", F.col("value").alias("record")).union(joined.drop("path"))


def read_exports(spark: SparkSession, files: DataFrame, folder: str, columns: list[str], in_folders: bool = False) -> DataFrame:
    """The records of raw export files as lines of text fields, as the feeds take them.

    ``files`` names the files in ``folder`` to read: ``file_name``, ``report`` and ``pulled_at``. Short records are
    filled with NULL. A file that is named twice counts once. With ``in_folders``, each file lies in a folder
    ``file_name=...`` that has its name, as Spark writes them; then not even a list of all names is needed.
    """
    files = files.select("file_name", "report", "pulled_at").distinct().dropDuplicates(["file_name"])
    reader = spark.read.option("lineSep", "\n")
    if in_folders:
        usual = spark.conf.get(LISTING_TASKS[0])
        spark.conf.set(*LISTING_TASKS)
        try:
            text = reader.schema("value string, file_name string").text(folder)
        finally:
            spark.conf.set(LISTING_TASKS[0], usual)
        records = read_records(text, "file_name")
    else:
        names = [row["file_name"] for row in files.select("file_name").toLocalIterator()]
        if not names:
            schema = all_text_schema(columns)
            return files.limit(0).select("file_name", F.lit(0).cast("long").alias("line_no"), "report", "pulled_at",
                                         *[F.lit(None).cast("string").alias(c) for c in schema.fieldNames()])
        records = read_records(reader.text(sorted(f"{folder}/{name}" for name in names)), "_metadata.file_name")
    fields = F.from_csv("record", F.lit(", ".join(f"`{c}` string" for c in columns)), CSV_OPTIONS)
    # as generated rows, since filters on plain columns would parse the record again for every field that they look at
    return (records.select("file_name", "line_no", F.inline(F.array(fields))).join(broadcast_small(files), "file_name")
            .select("file_name", "line_no", "report", "pulled_at", *columns))
