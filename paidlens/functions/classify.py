"""Column expressions that classify rows: engines, devices, platforms, slots.

In every rule list the first matching rule wins. Text tests that say "any
case" compare lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paidlens.functions.parsing import col


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test; NULL text gives NULL."""
    return F.lower(col(c)).contains(text.lower())


def starts_with_ci(c: str | Column, text: str) -> Column:
    return F.lower(col(c)).startswith(text.lower())


def _true(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


# Bing device labels and the Google labels they map to.
BING_TO_GOOGLE_DEVICE = {
    "Computer": "Computers",
    "Tablet": "Tablets with full browsers",
    "Smartphone": "Mobile devices with full browsers",
}


def standardize_device(c: str | Column) -> Column:
    """Bing device labels to Google's; any other value (exact match) is ``Other``."""
    c = col(c)
    (first_bing, first_google), *rest = BING_TO_GOOGLE_DEVICE.items()
    out = F.when(c == first_bing, first_google)
    for bing, google in rest:
        out = out.when(c == bing, google)
    return out.otherwise("Other")


def device_bucket(c: str | Column) -> Column:
    """``Mobile`` when the device label contains "mobile" in any case, else ``Computers``."""
    return F.when(_true(contains_ci(c, "mobile")), "Mobile").otherwise("Computers")


def platform_bucket(c: str | Column) -> Column:
    """``Mobile`` when the sign-up platform contains "app" or "mobile" in any case."""
    return (F.when(_true(contains_ci(c, "app")), "Mobile")
            .when(_true(contains_ci(c, "mobile")), "Mobile")
            .otherwise("Computers"))


def slot_bucket(c: str | Column) -> Column:
    """``Top`` when the placement contains "Top" (case-sensitive), else ``Other``."""
    return F.when(_true(col(c).contains("Top")), "Top").otherwise("Other")


def engine_from_visit(category: str | Column, url: str | Column) -> Column:
    """Search engine of a first visit, from its category, then its landing URL."""
    return (F.when(_true(contains_ci(category, "google")), "google")
            .when(_true(contains_ci(category, "bing")), "bing")
            .when(_true(contains_ci(category, "mobile app")), "google")
            .when(_true(contains_ci(category, "quora")), "quora")
            .when(_true(contains_ci(url, "utm_source=google")), "google")
            .when(_true(contains_ci(url, "utm_source=bing")), "bing"))


def engine_from_source(source: str | Column) -> Column:
    """Search engine of a journey touch from its source; unknown sources pass through."""
    return (F.when(_true(contains_ci(source, "google")), "google")
            .when(_true(contains_ci(source, "bing")), "bing")
            .when(_true(contains_ci(source, "quora")), "quora")
            .when(_true(contains_ci(source, "uac")), "google")
            .otherwise(col(source)))


def business_flag(c: str | Column) -> Column:
    """1 when the profile type is exactly ``business``, else 0 (NULL included)."""
    return F.when(_true(col(c) == "business"), 1).otherwise(0).cast("int")


def event_day(ts: str | Column) -> Column:
    """The calendar day of a timestamp."""
    return col(ts).cast("date")


def week_start(day: str | Column) -> Column:
    """Monday on or before the day."""
    return F.date_trunc("week", col(day)).cast("date")
