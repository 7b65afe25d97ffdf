"""Stored tables whose days are replaced in one step.

A stored table is a folder of Parquet files that never change, and of numbered versions. A version
names the files of each day. A change writes its files first and then the next version, which puts
it in force: a run that is stopped before leaves the table as it was, and readers never see half
a change. Every change can carry the name of its batch; a batch that was already taken in is skipped.

Files of earlier versions stay, so reports can still read the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.sources.sinks import file_system


def table_schema(columns: str) -> T.StructType:
    """A schema from ``name type, name type``; needs no session."""
    schema = T.StructType()
    for column in columns.split(", "):
        schema.add(*column.split(" "))
    return schema


@dataclass
class Version:
    """What a table holds: the changes that each day's files come from, and the batches taken in."""

    number: int = 0
    days: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


class StoredTable:
    """A table with one partition per value of ``day``, a date column of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str = "day"):
        self.spark, self.path, self.schema, self.day = spark, path, schema, day
        self._seen = 0  # a version that is known to exist

    def _folder(self, day: object) -> str:
        return f"{self.day}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"

    def changed_days(self, since: Version) -> list[str | None]:
        """The days that hold other rows than in an earlier version."""
        now = self.version().days
        changed = (folder.split("=", 1)[1] for folder in sorted({*now, *since.days}) if now.get(folder) != since.days.get(folder))
        return [None if day == "__HIVE_DEFAULT_PARTITION__" else day for day in changed]

    def versions(self) -> list[int]:
        """The numbers of all versions, ascending."""
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        if not fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(folder))
        return sorted(int(name) for name in names if name.isdigit())

    def _latest(self) -> int:
        """The number of the version in force, looked for from the last one seen: versions have no gaps and stay."""
        if not self._seen:
            self._seen = max(self.versions(), default=0)
        else:
            fs, _ = file_system(self.spark, self.path)
            while fs.exists(file_system(self.spark, f"{self.path}/versions/{self._seen + 1:08d}")[1]):
                self._seen += 1
        return self._seen

    def version(self, number: int | None = None) -> Version:
        """A version by its number; by default the one in force."""
        if number is None:
            number = self._latest()
        if not number:
            return Version()
        fs, file = file_system(self.spark, f"{self.path}/versions/{number:08d}")
        stream = fs.open(file)
        try:
            return Version(**json.loads(bytes(stream.readAllBytes()).decode()))
        finally:
            stream.close()

    def read(self, days: Iterable[object] | None = None, version: int | None = None) -> DataFrame:
        """The table, or only some of its days, whose other files are not even listed."""
        held = self.version(version).days
        wanted = held if days is None else [self._folder(day) for day in days]
        paths = [f"{self.path}/data/change={change}/{folder}" for folder in wanted for change in held.get(folder, [])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
                .select(*self.schema.fieldNames()))

    def changes(self) -> DataFrame:
        """All rows ever written, each with the ``change`` that wrote it, as versions name them."""
        if not self.versions():
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField("change", T.StringType())]))
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data")

    def replace(self, rows: DataFrame, days: Iterable[object] | None = None, batch: str | None = None,
                dealt: bool = False) -> bool:
        """Put ``rows`` in the place of ``days``; by default, of the days that they have.

        A listed day without rows ends up empty; a row of a day that isn't listed fails the change. ``rows`` may be read from this table.
        ``dealt`` rows lie in few tasks per day already and are written from there.
        Returns whether anything was done: a batch that is known is skipped.
        """
        return self._change(rows, batch, None if days is None else {self._folder(day) for day in days}, keep=False, dealt=dealt)

    def replace_since(self, rows: DataFrame, first_day: date, batch: str | None = None) -> bool:
        """Put ``rows`` in the place of all days from ``first_day`` on."""
        later = {day for day in self.version().days if day >= self._folder(first_day)}
        return self._change(rows.where(F.col(self.day) >= F.lit(first_day)), batch, later, keep=False, only=False)

    def append(self, rows: DataFrame, batch: str) -> bool:
        """Add the rows of a batch, once, however often it is repeated."""
        return self._change(rows, batch, set(), keep=True)

    def _change(self, rows: DataFrame, batch: str | None, emptied: set[str] | None, keep: bool,
                only: bool = True, dealt: bool = False) -> bool:
        now = self.version()
        if batch is not None and batch in now.batches:
            return False
        change = f"c{uuid.uuid4().hex}"
        target = f"{self.path}/data/change={change}"
        rows = rows.select(*self.schema.fieldNames())
        (rows if dealt else rows.hint("rebalance", self.day)).write.partitionBy(self.day).parquet(target)
        fs, folder = file_system(self.spark, target)
        written = {status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()}
        if only and not keep and emptied is not None and not written <= emptied:
            raise ValueError(f"rows lie outside the days to replace: {sorted(written - emptied)[:5]}")
        days = {day: changes for day, changes in now.days.items() if day not in (emptied or ())}
        for day in written:
            days[day] = [*(days.get(day, []) if keep else []), change]
        self._publish(Version(now.number + 1, days, now.batches + ([] if batch is None else [batch])))
        return True

    def _publish(self, version: Version) -> None:
        """Put a version in force; fails if another run has published one of this number meanwhile."""
        fs, draft = file_system(self.spark, f"{self.path}/versions/.draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(vars(version)).encode()))
        finally:
            stream.close()
        _, final = file_system(self.spark, f"{self.path}/versions/{version.number:08d}")
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise RuntimeError(f"another run changed {self.path} at the same time; run this one again")
