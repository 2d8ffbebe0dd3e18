"""The media-mix fit against a general least-squares solver, and marts stored by campaign."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from adledger.plans import answers, effects, pipeline
from adledger.sources.sinks import overwrite_table
from tests import builders

MONDAY = dt.date(2026, 3, 2)


def test_media_mix_equals_a_general_fit(spark):
    pick = random.Random(1)
    spend, visits = [], []
    for week in range(12):
        start = MONDAY + dt.timedelta(7 * week)
        spend += [(start, start, p, r, round(pick.uniform(0, 90), 2)) for p in ("meta", "google") for r in ("East", "National", "Central") if pick.random() < 0.7]
        visits += [(start + dt.timedelta(d), "East", pick.randint(0, 50)) for d in range(6 if week == 4 else 7)]
        visits += [(start + dt.timedelta(d), "West", 5) for d in range(7) if week < 2]
    mart = spark.createDataFrame(spend, "date_day date, week_start date, platform string, region string, spend_usd double")
    facts = spark.createDataFrame([*visits, (MONDAY, "East", None)], "date_day date, region string, attributed_visits long")
    found = {(r.region, r.platform): r for r in effects.media_mix_by_region(mart, facts, builders.dma_map(spark)).collect()}

    weeks = [MONDAY + dt.timedelta(7 * w) for w in range(12)]
    carried = {p: [sum(s * 0.5 ** ((w - d).days // 7) for d, _, q, r, s in spend if q == p and r != "Central" and d <= w) for w in weeks] for p in ("meta", "google")}
    y = [sum(v for d, r, v in visits if r == "East" and w <= d < w + dt.timedelta(7)) for w in weeks]
    x = np.delete(np.column_stack([np.ones(12), carried["meta"], carried["google"]]), 4, axis=0)
    y = np.delete(np.array(y, float), 4)
    fit = np.linalg.lstsq(x, y)[0]
    r_squared = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for i, p in enumerate(("meta", "google"), 1):
        r = found["East", p]
        assert (r.weeks, r.visits_per_1000_usd, r.visits_share, r.r_squared) == pytest.approx((11, 1000 * fit[i], fit[i] * x[:, i].sum() / y.sum(), r_squared))
        assert (found["West", p].weeks, found["West", p].visits_per_1000_usd, found["West", p].r_squared) == (2, None, None)


def test_other_sessions_find_the_layers_and_marts_by_campaign_need_no_shuffle(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/warehouse"
    feeds = {"meta_ads_daily": builders.meta(spark, {}, {"campaign_id": None}), "google_ads_daily": builders.google(spark, {"id": 1}), "store_visits": builders.visits(spark, {}), "campaign_metadata": builders.metadata(spark, {})}
    for name, df in feeds.items():
        overwrite_table(df, f"{landing}/{name}")
    pipeline.daily_refresh(spark, landing, root)
    pipeline.store_by_campaign(spark, root, "by_campaign_test", buckets=4)
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, dim = (other.table(f"by_campaign_test.{t}") for t in pipeline.BY_CAMPAIGN)
        published = pipeline.published_marts(spark, root)
        for answer in (answers.q4_budget_overspend_flags, answers.budget_burn):
            plan = answer(fact, dim)._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"hashpartitioning\(campaign_id#\d+L?, \d+\)", plan)
            assert answer(fact, dim).collect() == answer(published["fct_ad_performance_daily"], published["dim_campaign"]).collect()
        for rate in (1.0, 0.5):
            overwrite_table(builders.fx(spark, {"USD": rate}), pipeline.Layout(root).lookup("fx_rates"))
            pipeline.daily_refresh(spark, landing, root)
            names = pipeline.store_layers(spark, root, "test_")
            assert len(names) == len(set(names)) == 19
            assert other.table("test_staging.stg_meta_ads").where("campaign_id = 1").first().spend_usd == rate
            assert other.table("test_marts.q4_budget_overspend_flags").first().total_spend_usd == 1 + rate
            assert other.table("test_marts.mart_campaign_performance").count() == other.table("test_raw.meta_ads_daily").count() + 1
    finally:
        for database in ("by_campaign_test", "test_raw", "test_staging", "test_marts"):
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
