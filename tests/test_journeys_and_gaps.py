"""Channel journeys and export gaps on a few hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paidlens.plans.coverage import export_gaps
from paidlens.plans.journeys import conversion_paths, removal_effect_attribution


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 12, day)


@pytest.fixture
def journeys(spark):
    touches = [(1, at(1), "Google Ads"), (1, at(2), "uac"), (1, at(2), "uac"), (1, at(3), "email"), (1, at(9), "bing"),
               (2, at(2), "email"), (2, at(2), "GOOGLE"), (3, at(1), "email"), (4, at(5), "bing"), (5, at(1), "google")]
    profiles = [(1, at(5)), (2, at(3)), (3, None), (4, at(4)), (6, at(1))]
    return (spark.createDataFrame(touches, "user_id long, touch_ts timestamp_ntz, source string"),
            spark.createDataFrame(profiles, "user_id long, transfer_date timestamp_ntz"))


def test_conversion_paths_merge_neighbours_and_stop_at_payment(spark, journeys):
    ltv = spark.createDataFrame([(1, "ltv_12m", Decimal(1), Decimal(1), Decimal("7.50")), (2, "other", Decimal(1), Decimal(1), Decimal(9))],
                                "id_user long, model string, ltr_12m decimal(20,2), costs_12m decimal(20,2), ltv_12m decimal(20,2)")
    rows = {tuple(r) for r in conversion_paths(*journeys, ltv).collect()}
    assert rows == {("email > google", 1, 1.0, Decimal("0.00")), ("google > email", 1, 4.0, Decimal("7.50"))}


def chance_of_payment(walks, without=None, rounds=2000):
    """The same chain by plain iteration."""
    steps = [(a, b) for walk in walks for a, b in zip(["start", *walk], walk)]
    chance = {a: 0.0 for a, _ in steps} | {"paid": 1.0, "lost": 0.0}
    for _ in range(rounds):
        for a in {a for a, _ in steps}:
            after = [0.0 if b == without else chance[b] for x, b in steps if x == a]
            chance[a] = sum(after) / len(after)
    return chance["start"]


def test_removal_effects_equal_iteration(spark, journeys):
    walks = [["google", "email", "paid"], ["email", "google", "paid"], ["email", "lost"], ["google", "lost"]]
    whole = chance_of_payment(walks)
    effects = {c: 1 - chance_of_payment(walks, c) / whole for c in ("google", "email")}
    rows = {r["channel"]: r for r in removal_effect_attribution(*journeys).collect()}
    assert rows.keys() == effects.keys() and all(r["users"] == 3 for r in rows.values())
    for channel, effect in effects.items():
        assert rows[channel]["removal_effect"] == pytest.approx(effect)
        assert rows[channel]["credit"] == pytest.approx(2 * effect / sum(effects.values()))


def test_removal_effects_without_payments(spark, journeys):
    touches, profiles = journeys
    assert {tuple(r)[2:] for r in removal_effect_attribution(touches, profiles.limit(0)).collect()} == {(None, None)}
    assert removal_effect_attribution(touches.limit(0), profiles).count() == 0


def test_export_gaps_lie_between_delivered_days(spark):
    days = {("google", "a"): [1, 2, 2, 6, 9], ("google", "b"): [4, 6], ("bing", "a"): [1, 3], ("bing", None): [2]}
    rows = [(report, account, f"2024-12-{day:02}") for (report, account), found in days.items() for day in found]
    found = export_gaps(spark.createDataFrame([*rows, ("google", "a", "Total")], "report string, account string, day string")).collect()
    assert {(r["report"], r["account"], r["first_day"].day, r["last_day"].day, r["days"], r["whole_report"]) for r in found} == {
        ("google", "a", 3, 5, 3, False), ("google", "a", 7, 8, 2, True), ("google", "b", 5, 5, 1, True), ("bing", "a", 2, 2, 1, True)}
