"""Spend followed from the feeds to the wide table, and from refresh to refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adledger import queries
from adledger.functions.calendar import extract_date
from adledger.plans import marts, spend_trail, staging
from tests import builders


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, 5)


def test_every_difference_is_explained(spark):
    meta = builders.meta(spark, {"spend_usd": 10.0, "currency": "CAD"}, {"spend_usd": 5.0, "campaign_id": None}, {"spend_usd": None}, {"date": None, "spend_usd": 2.0})
    google = builders.google(spark, {"cost_micros": 3_004_000}, {"cost_micros": 1_000_000, "impressions": 5}, {"id": 7, "metrics_null": True})
    plans = builders.metadata(spark, {}, {}, {"campaign_id": None})
    fact = marts.fct_ad_performance_daily(staging.stg_meta_ads(meta, builders.fx(spark)), staging.stg_google_ads(google))
    wide = marts.mart_campaign_performance(fact, plans.withColumns({"campaign_name": F.lit("C"), "has_budget": F.lit(True)}))
    found = {(r[0], r[1]): tuple(r[2:]) for r in spend_trail.spend_reconciliation(meta, google, fact, wide, plans).collect()}
    assert found == {
        (day(1), "meta"): (3, 15.0, 0.0, -2.7, 12.3, 7.3, 19.6, 5.0),
        (None, "meta"): (1, 2.0, 0.0, 0.0, 2.0, 2.0, 4.0, 0.0),
        (day(1), "google"): (3, 4.0, 1.0, 0.0, 3.0, 0.0, 3.0, 3.0),
    }


def test_changes_equal_those_between_rebuilt_facts(spark):
    meta = builders.meta(
        spark,
        {"timestamp_pst": at(3), "spend_usd": 10.0},
        {"timestamp_pst": at(4), "spend_usd": 0.0},
        {"timestamp_pst": at(5), "spend_usd": 4.0, "campaign_id": None},
        {"timestamp_pst": at(5), "spend_usd": -4.0},
        {"timestamp_pst": at(6), "spend_usd": None, "campaign_id": 8},
        {"timestamp_pst": at(6), "date": None},
        {"timestamp_pst": at(7), "date": day(6), "spend_usd": 1.0},
    )
    google = builders.google(
        spark,
        {"timestamp_utc": at(3), "impressions": 5},
        {"timestamp_utc": at(4), "impressions": 9, "cost_micros": 500_000},
        {"timestamp_utc": at(5), "impressions": 7, "cost_micros": 9_000_000},
        {"timestamp_utc": at(6), "id": 5},
        {"timestamp_utc": at(7), "impressions": 10, "metrics_null": True},
    )
    fx = builders.fx(spark)

    def fact(n: int) -> dict:
        social, search = (df.where(extract_date(c) <= F.lit(day(n))) for df, c in ((meta, "timestamp_pst"), (google, "timestamp_utc")))
        rows = marts.fct_ad_performance_daily(staging.stg_meta_ads(social, fx), staging.stg_google_ads(search)).where("date_day IS NOT NULL").collect()
        days: dict = {}
        for r in rows:
            days.setdefault((r.date_day, r.platform), {})[r.campaign_id] = r.spend_usd or 0.0
        return days

    expected, before = set(), fact(2)
    for n in range(3, 9):
        after = fact(n)
        for key, old in before.items():
            changed = sum(old.get(c, 0.0) != spend for c, spend in after[key].items())
            if changed:
                expected.add((day(n), *key, changed, sum(old.values()), sum(after[key].values())))
        before = after
    found = [tuple(r) for r in spend_trail.published_spend_changes(meta, google, fx).collect()]
    assert len(found) == len(expected) == 3 and set(found) == expected


def test_last_change_leaves_the_total_of_the_full_fact(spark, sf0001):
    found = queries.published_spend_changes(spark, sf0001).groupBy("date_day", "platform").agg(F.max_by("spend_after_usd", "refresh_day").alias("last"))
    totals = queries.fct_ad_performance_daily(spark, sf0001).groupBy("date_day", "platform").agg(F.sum("spend_usd").alias("total"))
    joined = found.join(totals, ["date_day", "platform"])
    assert joined.count() == found.count() > 0
    assert joined.where(F.abs(F.col("last") - F.col("total")) > 0.001).isEmpty()
