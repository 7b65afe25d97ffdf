"""Attribution: tie paying users to the campaigns and ad groups that brought them.

* First-visit attribution names the ad of each new paid-search user's first
  visit, parsed from the visit's category and landing URL.
* Journey attribution credits every paid-search touch of a user's journey,
  with the touch's credit weights, the user's profile and lifetime value.

Name lookups are joins to one-row-per-key dimensions (``least_per_key``),
broadcast when their estimated size allows it. The choice of lookup depends
on which IDs are present, not on whether the lookup finds a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidlens.functions.classify import (
    business_flag,
    contains_ci,
    engine_from_source,
    engine_from_visit,
    starts_with_ci,
)
from paidlens.functions.parsing import (
    digits_to_long,
    id_pair,
    pair_left,
    pair_right,
    url_value,
)
from paidlens.operators.filters import (
    filter_paid_search,
    filter_paid_touches,
    midnight,
    payment_between,
    payment_days,
)
from paidlens.operators.lookups import (
    adgroup_lookup,
    app_campaign_lookup,
    creative_lookup,
    first_true,
    join_ids,
    prefixed,
)
from paidlens.operators.restatement import ltv_model_rows


def _null_long() -> Column:
    return F.lit(None).cast("long")


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def visit_ids(category: str | Column, url: str | Column) -> dict[str, Column]:
    """Engine, creative, campaign and ad-group IDs of a first visit.

    The category's ``digits___digits`` run wins over URL parameters; a
    category starting with "Mobile App" means an app campaign (ID 0). Quora
    visits carry no IDs. A chosen part that is empty, not all digits or too
    large is NULL, and later rules are not tried.
    """
    cat = F.col(category) if isinstance(category, str) else category
    url = F.col(url) if isinstance(url, str) else url
    quora = _is_true(contains_ci(cat, "quora"))
    pair = id_pair(cat)
    creative = url_value(url, "creative=", cut_fragment=False)
    ids = {}
    for name, side, key in (("campaign_id", pair_left, "campaignid="),
                            ("adgroup_id", pair_right, "adgroupid=")):
        from_url = url_value(url, key, cut_fragment=False)
        ids[name] = first_true(
            (quora, _null_long()),
            (pair.isNotNull(), digits_to_long(side(pair))),
            (F.length(from_url) > 0, digits_to_long(F.split_part(from_url, F.lit("#"),
                                                                 F.lit(1)))),
            (starts_with_ci(cat, "mobile app"), F.lit(0).cast("long")),
        )
    return {
        "engine": engine_from_visit(cat, url),
        "creative_id": F.when(~quora, digits_to_long(creative)),
        "campaign_id": ids["campaign_id"],
        "adgroup_id": ids["adgroup_id"],
    }


def parse_first_visits(visits: DataFrame) -> DataFrame:
    """Every first visit with its engine and IDs; one row per input row."""
    ids = visit_ids("attr_category_level_3", "url_first_visit")
    return visits.select("id_user", *[v.alias(k) for k, v in ids.items()])


# App-campaign naming rules: the market of a user's country, the account
# name per market, and the campaign name per market and sign-up platform.
APP_MARKET_BY_COUNTRY = {
    "AUS": "AU", "GBR": "UK", "BRA": "BR", "USA": "US", "CAN": "US",
    "JPN": "All", "HKG": "All", "NZL": "All", "SGP": "All",
}
APP_DEFAULT_MARKET = "EU"
APP_ACCOUNT_BY_MARKET = {
    "AU": "AU | Consumer | Universal App Campaign | English",
    "UK": "UK | Consumer | Universal App Campaigns | English",
    "BR": "BR | Consumer | Universal App Campaign | Portuguese",
    "US": "US | Consumer | Universal App Campaigns | English",
    "All": "All | Consumer | Universal App Campaign | English",
    "EU": "EU | Consumer | Universal App Campaign | English",
}
APP_CAMPAIGN_BY_MARKET_PLATFORM = {
    ("AU", "iOS App"): "AU | Consumer | iOS Universal App Campaign | English",
    ("AU", "Android App"): "AU | Consumer | Android Universal App Campaign | English",
    ("UK", "iOS App"): "UK | Consumer | iOS Universal App Campaign | English",
    ("UK", "Android App"): "UK | Consumer | Android Universal App Campaign | English",
    ("BR", "iOS App"): "BR | Consumer | iOS Universal App Campaign | Portuguese",
    ("BR", "Android App"): "BR | Consumer | Android Universal App Campaign | Portuguese",
    ("US", "iOS App"): "US | Consumer | iOS Universal App Campaign | English",
    ("US", "Android App"): "US | Consumer | Android Universal App Campaign | English",
    ("All", "iOS App"): "All | Consumer | iOS Universal App Campaign | English",
    ("All", "Android App"): "All | Consumer | Android Universal App Campaign | English",
    ("EU", "iOS App"): "EU | Consumer | iOS Universal App Campaign | English",
    ("EU", "Android App"): "EU | Consumer | Android Universal App Campaign | English",
}


class AppRules:
    """App-campaign naming rules as a small parameter table."""

    def __init__(self, market_by_country=None, default_market=APP_DEFAULT_MARKET,
                 account_by_market=None, campaign_by_market_platform=None):
        self.market_by_country = market_by_country or APP_MARKET_BY_COUNTRY
        self.default_market = default_market
        self.account_by_market = account_by_market or APP_ACCOUNT_BY_MARKET
        self.campaign_by_market_platform = (campaign_by_market_platform
                                            or APP_CAMPAIGN_BY_MARKET_PLATFORM)

    def market(self, country: Column) -> Column:
        """Market of a country; any other non-NULL country is the default market."""
        out = None
        for code, market in self.market_by_country.items():
            out = F.when(country == code, market) if out is None else out.when(
                country == code, market)
        return out.when(country.isNotNull(), self.default_market)

    @staticmethod
    def _lookup(mapping: dict, key: Column) -> Column:
        out = None
        for k, v in mapping.items():
            out = F.when(key == k, v) if out is None else out.when(key == k, v)
        return out

    def account(self, market: Column) -> Column:
        return self._lookup(self.account_by_market, market)

    def campaign(self, market: Column, platform: Column) -> Column:
        out = None
        for (m, p), v in self.campaign_by_market_platform.items():
            cond = (market == m) & (platform == p)
            out = F.when(cond, v) if out is None else out.when(cond, v)
        return out


V1_COLUMNS = ["user_id", "date_user_created", "first_successful_payment_transferred",
              "url_first_visit", "engine", "creative_id", "campaign_id", "adgroup_id",
              "account_name", "campaign_name", "adgroup_name", "creation_platform",
              "cntry_first_address"]


def name_first_visits(parsed: DataFrame, elements: DataFrame,
                      rules: AppRules | None = None) -> DataFrame:
    """Resolve account, campaign and ad-group names of parsed first visits.

    Per name, the first rule whose condition holds is final, even when its
    lookup misses: app rules for campaign 0; the ad-group lookup when the
    campaign ID (for Bing ad-group names: the ad-group ID) is present; the
    creative lookup when the creative ID is present; else NULL.
    """
    rules = rules or AppRules()
    by_adgroup = prefixed(adgroup_lookup(elements), "_ag_", [])
    by_creative = prefixed(creative_lookup(elements), "_cr_", []).withColumnRenamed("_cr_ad_id", "_cr_creative_id")
    joined = join_ids(parsed, by_adgroup, "_ag_", ["engine", "campaign_id", "adgroup_id"])
    joined = join_ids(joined, by_creative, "_cr_", ["engine", "creative_id"])
    engine = F.col("engine")
    searched = engine.isin("google", "bing")
    cid, agid, crid = F.col("campaign_id"), F.col("adgroup_id"), F.col("creative_id")
    market = rules.market(F.col("cntry_first_address"))
    app = cid == 0
    account = first_true(
        (app & market.isNotNull(), rules.account(market)),
        (cid.isNotNull() & searched, F.col("_ag_account_name")),
        (crid.isNotNull() & searched, F.col("_cr_account_name")),
    )
    campaign = first_true(
        (app, rules.campaign(market, F.col("creation_platform"))),
        (cid.isNotNull() & searched, F.col("_ag_campaign_name")),
        (crid.isNotNull() & searched, F.col("_cr_campaign_name")),
    )
    adgroup_pair_present = ((engine == "google") & cid.isNotNull()) | (
        (engine == "bing") & agid.isNotNull())
    adgroup = first_true(
        (app, F.lit("")),
        (adgroup_pair_present, F.col("_ag_adgroup_name")),
        (crid.isNotNull() & searched, F.col("_cr_adgroup_name")),
    )
    return joined.withColumns({"account_name": account, "campaign_name": campaign,
                               "adgroup_name": adgroup})


def attribute_first_visit(visits: DataFrame, elements: DataFrame, as_of: dt.date,
                          first_day: dt.date | None = None,
                          rules: AppRules | None = None) -> DataFrame:
    """First-visit attribution for users who first paid on a day in
    ``[first_day, as_of - 1]`` (default: the last nine days); one row per
    input row.
    """
    first_day = first_day or as_of - dt.timedelta(days=9)
    last_day = as_of - dt.timedelta(days=1)
    paid = filter_paid_search(visits).where(
        payment_days("first_successful_payment_transferred", first_day, last_day))
    ids = visit_ids("attr_category_level_3", "url_first_visit")
    parsed = paid.select(F.col("id_user").alias("user_id"), "date_user_created",
                         "first_successful_payment_transferred", "url_first_visit",
                         "creation_platform", "cntry_first_address",
                         *[v.alias(k) for k, v in ids.items()])
    return name_first_visits(parsed, elements, rules).select(*V1_COLUMNS)


TOUCH_COLUMNS = ["user_id", "source", "content", "engine", "campaign_id", "adgroup_id",
                 "first_paid_touch", "even_weights", "first_team_touch"]


def touch_ids(source: Column, tag: Column) -> dict[str, Column]:
    """Engine, campaign and ad-group IDs of a journey touch.

    App (``uac``) sources carry the bare campaign ID as their tag; other tags
    embed ``campaign___adgroup``. A bare ``___`` carries nothing. A tag
    naming quora carries no IDs.
    """
    quora = _is_true(contains_ci(tag, "quora"))
    app = _is_true(contains_ci(source, "uac"))
    pair = id_pair(tag)
    usable = pair.isNotNull() & (pair != "___")
    campaign = first_true(
        (quora, _null_long()),
        (app, digits_to_long(tag)),
        (usable, digits_to_long(pair_left(pair))),
    )
    adgroup = first_true(
        (quora, _null_long()),
        (usable, digits_to_long(pair_right(pair))),
    )
    return {"engine": engine_from_source(source), "campaign_id": campaign,
            "adgroup_id": adgroup}


def parse_touches(touches: DataFrame) -> DataFrame:
    """Paid-search touches with engine and IDs; identical rows merge."""
    paid = filter_paid_touches(touches)
    ids = touch_ids(F.col("source"), F.col("campaign"))
    return paid.select("user_id", "source", "content", ids["engine"].alias("engine"),
                       ids["campaign_id"].alias("campaign_id"),
                       ids["adgroup_id"].alias("adgroup_id"), "first_paid_touch",
                       "even_weights", "first_team_touch").distinct()


V2_COLUMNS = ["user_id", "first_successful_payment_transferred", "engine", "campaign_id",
              "adgroup_id", "account_name", "campaign_name", "adgroup_name",
              "creation_platform", "profile_country", "ltr_12m", "costs_12m", "ltv_12m",
              "first_paid_touch", "even_weights", "first_team_touch", "business", "content"]


def attribute_journey(touches: DataFrame, profiles: DataFrame, user_ltv: DataFrame,
                      elements: DataFrame, app_elements: DataFrame,
                      paid_after: dt.datetime, paid_before: dt.datetime) -> DataFrame:
    """Journey attribution for users whose first payment lies strictly between
    ``paid_after`` and ``paid_before``.

    Touches join the user's profile (inner) and 12-month LTV (left); names
    come from the app-campaign dimension for app sources and from the
    ad-group dimension for google and bing. Identical output rows merge.
    """
    paid = filter_paid_touches(touches)
    ids = touch_ids(F.col("source"), F.col("campaign"))
    parsed = paid.select("user_id", "source", "content", *[v.alias(k) for k, v in ids.items()],
                         "first_paid_touch", "even_weights", "first_team_touch")
    payers = profiles.where(payment_between("transfer_date", paid_after, paid_before)).select(
        "user_id", F.col("transfer_date").alias("first_successful_payment_transferred"),
        "creation_platform", "profile_country", business_flag("profile_type").alias("business"))
    ltv = ltv_model_rows(user_ltv).withColumnRenamed("id_user", "user_id")
    by_adgroup = prefixed(adgroup_lookup(elements), "_ag_", [])
    by_app = prefixed(app_campaign_lookup(app_elements), "_app_", [])
    joined = parsed.join(payers, "user_id").join(ltv, "user_id", "left")
    joined = join_ids(joined, by_adgroup, "_ag_", ["engine", "campaign_id", "adgroup_id"])
    joined = join_ids(joined, by_app, "_app_", ["campaign_id"])
    engine = F.col("engine")
    quora = _is_true(engine == "quora")
    app = _is_true(contains_ci("source", "uac"))
    searched = engine.isin("google", "bing")
    names = {
        "account_name": first_true((quora, _null_text()), (app, F.col("_app_account")),
                                   (searched, F.col("_ag_account_name"))),
        "campaign_name": first_true((quora, _null_text()), (app, F.col("_app_campaign")),
                                    (searched, F.col("_ag_campaign_name"))),
        "adgroup_name": first_true((quora, _null_text()), (app, _null_text()),
                                   (searched, F.col("_ag_adgroup_name"))),
    }
    return joined.withColumns(names).select(*V2_COLUMNS).distinct()


def v2_window(as_of: dt.date, days: int = 10) -> tuple[dt.datetime, dt.datetime]:
    """Payment window of a journey run at ``as_of``: after T-10 00:00, before T 00:00."""
    return midnight(as_of - dt.timedelta(days=days)), midnight(as_of)
