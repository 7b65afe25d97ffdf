"""The lasting tables that jobs maintain and reports read.

Facts and attribution are loaded once and then kept up to date, so a report reads stored days
instead of working through all exports and visits again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.plans import attribution, facts, feeds, runs
from paidlens.session import warehouse_root
from paidlens.sources.sinks import file_system
from paidlens.sources.store import StoredTable
from paidlens.sources.tables import Tables

#: No online payment is older, so a history from this day on is complete.
FIRST_PAYMENT_DAY = dt.date(1970, 1, 1)
HISTORY = "history"
#: Exports may arrive so many days after later ones.
LATE_DAYS = 7


def folder_for(t: Tables) -> str:
    """A folder below the warehouse for tables made from these inputs as they are now."""
    fs, inputs = file_system(t.spark, t.folder)
    state = sorted((file.getPath().getName(), file.getLen(), file.getModificationTime()) for file in fs.listStatus(inputs))
    return f"{warehouse_root(t.spark)}/tables-{hashlib.sha256(repr((t.folder, state)).encode()).hexdigest()[:16]}"


class Warehouse:
    """Stored tables below ``folder``, made from the input tables ``t``.

    Name a folder to keep tables while the inputs grow. By default each state of the inputs has its own.
    """

    def __init__(self, t: Tables, folder: str | None = None):
        self.t, self.spark, self.folder = t, t.spark, folder or folder_for(t)
        self.slots = StoredTable(self.spark, f"{self.folder}/slot", facts.SLOT_STORED_SCHEMA)
        self.quality = StoredTable(self.spark, f"{self.folder}/quality", facts.QUALITY_STORED_SCHEMA)
        self.spend = facts.spend_table(self.spark, f"{self.folder}/spend")

    def load_spend(self, report: DataFrame | None = None) -> None:
        """Take spend export lines into the fact: those of ``report``, by default all."""
        facts.merge_spend_batch(self.spark, self.spend.path, feeds.spend_rows(
            self.t.perf_report if report is None else report), self.t.fx_rates)

    def load_slots(self, report: DataFrame | None = None) -> None:
        facts.merge_newer_days(self.slots, facts.slot_fact_rows(
            feeds.slot_lines(self.t.slot_report if report is None else report), self.t.fx_rates))

    def load_quality(self, report: DataFrame | None = None) -> None:
        facts.merge_newer_days(self.quality, facts.quality_fact_rows(
            feeds.keyword_lines(self.t.keyword_report if report is None else report)))

    def spend_fact(self) -> DataFrame:
        """The spend fact; all exports are loaded first if none are."""
        if not self.spend.versions():
            self.load_spend()
        return self.spend.read().select(*facts.SPEND_FACT_COLUMNS)

    def slot_fact(self) -> DataFrame:
        if not self.slots.versions():
            self.load_slots()
        return self.slots.read().select(*facts.SLOT_FACT_COLUMNS)

    def quality_fact(self) -> DataFrame:
        if not self.quality.versions():
            self.load_quality()
        return self.quality.read().select(*facts.QUALITY_FACT_COLUMNS)

    def update(self, *tables: StoredTable) -> None:
        """Load what was pulled since the last load, and the week before it for exports that came late."""
        loads = {self.spend.path: (self.t.perf_report, self.load_spend), self.slots.path: (self.t.slot_report, self.load_slots),
                 self.quality.path: (self.t.keyword_report, self.load_quality)}
        for table in tables:
            report, load = loads[table.path]
            last = table.read().agg(F.max("pulled_at")).first()[0] if table.versions() else None
            if last is not None:
                since = last - dt.timedelta(days=LATE_DAYS)
                report = report.where(F.col("pulled_at") >= F.lit(since).cast("timestamp_ntz"))
            load(report)

    # Attribution ------------------------------------------------------------------

    def first_visit_rows(self, as_of: dt.date, first_day: dt.date | None = None) -> DataFrame:
        return attribution.attribute_first_visit(
            self.t.first_visits, feeds.element_dimension(self.t.ad_elements), as_of, first_day)

    def journey_rows(self, paid_after: dt.datetime, paid_before: dt.datetime) -> DataFrame:
        t = self.t
        return attribution.attribute_journey(
            t.journey_touches, t.user_profiles, t.user_ltv, feeds.element_dimension(t.ad_elements),
            feeds.app_elements(t.ad_elements), paid_after, paid_before)

    def run_first_visits(self, as_of: dt.date) -> DataFrame:
        """Attribute and store the first visits of the nine payment days before ``as_of``; returns them."""
        return runs.store_first_visit_run(self.spark, f"{self.folder}/attribution-v1", self.first_visit_rows(as_of), as_of)

    def run_journeys(self, as_of: dt.date) -> DataFrame:
        """Attribute and store the journeys of payments in the ten days before ``as_of``; returns them."""
        after, before = attribution.v2_window(as_of)
        return runs.store_journey_run(self.spark, f"{self.folder}/attribution-v2", self.journey_rows(after, before), after, before)

    def stored_first_visits(self, as_of: dt.date) -> StoredTable:
        """First-visit attribution as it is stored; a new store first gets that of all payments before ``as_of``."""
        rows = self.first_visit_rows(as_of, FIRST_PAYMENT_DAY)
        table = runs.payment_table(self.spark, f"{self.folder}/attribution-v1", rows)
        if HISTORY not in table.version().batches:
            runs.store_history(table, rows, HISTORY)
            runs.list_unnamed(table)
        return table

    def stored_journeys(self, as_of: dt.date) -> StoredTable:
        """Journey attribution as it is stored; a new store first gets that of all payments before ``as_of``."""
        rows = self.journey_rows(attribution.midnight(FIRST_PAYMENT_DAY), attribution.midnight(as_of))
        table = runs.payment_table(self.spark, f"{self.folder}/attribution-v2", rows)
        if HISTORY not in table.version().batches:
            runs.store_history(table, rows, HISTORY)
        return table

    def first_visits(self, as_of: dt.date) -> StoredTable:
        """Stored first-visit attribution after the run of ``as_of``."""
        table = self.stored_first_visits(as_of)
        self.run_first_visits(as_of)
        return table

    def journeys(self, as_of: dt.date) -> StoredTable:
        """Stored journey attribution after the run of ``as_of``."""
        table = self.stored_journeys(as_of)
        self.run_journeys(as_of)
        return table

    def replace_summary(self, name: str, summary: DataFrame, first_day: dt.date) -> DataFrame:
        """Replace the days of a stored daily summary from ``first_day`` on; returns those days."""
        table = StoredTable(self.spark, f"{self.folder}/{name}", summary.schema)
        table.replace_since(summary, first_day)
        return table.read().where(F.col("day") >= F.lit(first_day))
