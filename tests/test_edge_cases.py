"""Hand-computed cases for the cleaning rules, the answers and the checks."""

from __future__ import annotations

import datetime as dt

import re

import pytest

from adledger.plans import answers, marts, staging
from adledger.plans.model import Warehouse
from tests import builders as b


def warehouse(spark, meta=None, google=None, metadata=None, visits=None, fx=None, dma=None) -> Warehouse:
    tables = {
        "meta_ads_daily": meta if meta is not None else b.meta(spark, {"campaign_id": 1}).limit(0),
        "google_ads_daily": google if google is not None else b.google(spark, {}).limit(0),
        "campaign_metadata": metadata if metadata is not None else b.metadata(spark, {}).limit(0),
        "store_visits": visits if visits is not None else b.visits(spark, {}).limit(0),
        "fx_rates": fx if fx is not None else b.fx(spark),
        "dma_region_map": dma if dma is not None else b.dma_map(spark),
    }
    return Warehouse(spark, "", tables)


def test_currency_conversion_matches_exact_codes_only(spark):
    raw = b.meta(
        spark,
        {"ad_id": "1", "spend_usd": 100.0, "currency": "cad"},
        {"ad_id": "2", "spend_usd": 100.0, "currency": "GBP"},
        {"ad_id": "3", "spend_usd": 100.0, "currency": None},
        {"ad_id": "4", "spend_usd": 100.0, "currency": "EUR"},
        {"ad_id": "5", "spend_usd": 100.0, "currency": " CAD"},
        {"ad_id": "6", "spend_usd": None, "currency": "CAD"},
    )
    got = {r["ad_id"]: (r["reported_currency"], r["spend_usd"]) for r in staging.stg_meta_ads(raw, b.fx(spark)).collect()}
    assert got == {
        "1": ("CAD", 73.0),
        "2": ("GBP", 127.0),
        "3": ("USD", 100.0),
        "4": ("EUR", 100.0),
        "5": (" CAD", 100.0),
        "6": ("CAD", None),
    }


def test_spend_is_rounded_per_row_before_the_daily_sum(spark):
    raw = b.meta(spark, {"ad_id": "1", "spend_usd": 0.5, "currency": "CAD"}, {"ad_id": "2", "spend_usd": 0.5, "currency": "CAD"})
    w = warehouse(spark, meta=raw)
    assert [r["spend_usd"] for r in w.stg_meta_ads.collect()] == [0.37, 0.37]
    assert w.fct_ad_performance_daily.first()["spend_usd"] == pytest.approx(0.74)


def test_conversion_value_is_not_converted_and_meta_nulls_are_zero_filled(spark):
    raw = b.meta(spark, {"currency": "GBP", "conversion_value_usd": 10.0, "conversions": None})
    row = staging.stg_meta_ads(raw, b.fx(spark)).first()
    assert (row["conversion_value_usd"], row["conversions"]) == (10.0, 0.0)


def test_google_null_conversions_stay_null_and_micros_round_half_up(spark):
    raw = b.google(
        spark,
        {"id": 1, "cost_micros": 1_234_999, "conversions": None},
        {"id": 2, "cost_micros": 1_235_000},
        {"id": 3, "metrics_null": True},
    )
    got = {r["campaign_id"]: (r["spend_usd"], r["conversions"]) for r in staging.stg_google_ads(raw).collect()}
    assert got == {1: (1.23, None), 2: (1.24, 1.0), 3: (None, None)}


def test_google_duplicates_keep_most_impressions_then_highest_spend(spark):
    raw = b.google(
        spark,
        {"impressions": 100, "cost_micros": 9_000_000},
        {"impressions": 120, "cost_micros": 1_000_000},
        {"impressions": 120, "cost_micros": 2_000_000},
        {"impressions": None, "cost_micros": 50_000_000},
    )
    rows = staging.stg_google_ads(raw).collect()
    assert [(r["impressions"], r["spend_usd"]) for r in rows] == [(120, 2.0)]


def test_google_duplicate_groups_with_null_keys_collapse_together(spark):
    raw = b.google(spark, {"id": None, "date": None, "name": "x"}, {"id": None, "date": None, "name": "a"})
    rows = staging.stg_google_ads(raw).collect()
    assert len(rows) == 1 and rows[0]["campaign_name_raw"] == "a"


def test_latest_name_wins_across_platforms_and_ties_take_smallest(spark):
    meta = b.meta(
        spark,
        {"campaign_id": 7, "date": dt.date(2026, 3, 1), "campaign_name": "Old"},
        {"campaign_id": 8, "date": dt.date(2026, 3, 5), "campaign_name": "B"},
        {"campaign_id": 8, "date": dt.date(2026, 3, 5), "campaign_name": "A"},
        {"campaign_id": 8, "date": None, "campaign_name": "0 undated"},
    )
    google = b.google(spark, {"id": 7, "date": dt.date(2026, 3, 2), "name": "New"})
    md = b.metadata(spark, {"campaign_id": 7}, {"campaign_id": 8}, {"campaign_id": 9})
    w = warehouse(spark, meta=meta, google=google, metadata=md)
    names = {r["campaign_id"]: r["campaign_name"] for r in w.dim_campaign.collect()}
    assert names == {7: "New", 8: "A", 9: None}
    wide = {r["campaign_name"] for r in w.mart_campaign_performance.where("campaign_id = 7").collect()}
    assert wide == {"New"}


def test_surrogate_key_and_calendar_buckets(spark):
    raw = b.meta(
        spark,
        {"campaign_id": 1033, "date": dt.date(2026, 6, 8)},
        {"campaign_id": 1033, "date": dt.date(2026, 6, 14)},
        {"campaign_id": 1033, "date": dt.date(2026, 6, 15)},
        {"campaign_id": None, "date": dt.date(2026, 6, 15)},
    )
    w = warehouse(spark, meta=raw)
    keys = {(r["date_day"], r["campaign_id"]): r["ad_performance_sk"] for r in w.fct_ad_performance_daily.collect()}
    assert keys[(dt.date(2026, 6, 8), 1033)] == "97bf8810d57c1788c9e39e555bd9672f"
    assert keys[(dt.date(2026, 6, 15), None)] is None
    weeks = {r["date_day"]: (r["week_start"], r["month_start"]) for r in w.mart_campaign_performance.collect()}
    assert weeks[dt.date(2026, 6, 14)] == (dt.date(2026, 6, 8), dt.date(2026, 6, 1))
    assert weeks[dt.date(2026, 6, 15)] == (dt.date(2026, 6, 15), dt.date(2026, 6, 1))


def test_blended_cpa_divides_sums_and_guards_zero(spark):
    meta = b.meta(
        spark,
        {"campaign_id": 1, "ad_id": "1", "spend_usd": 100.0, "conversions": 1.0},
        {"campaign_id": 1, "ad_id": "2", "spend_usd": 100.0, "conversions": 9.0},
        {"campaign_id": 2, "ad_id": "3", "spend_usd": 50.0, "conversions": 0.0},
    )
    md = b.metadata(spark, {"campaign_id": 1, "brand": "X"}, {"campaign_id": 2, "brand": "Y"})
    w = warehouse(spark, meta=meta, metadata=md)
    got = {r["brand"]: (r["total_spend_usd"], r["blended_cpa_usd"]) for r in answers.q1_blended_cpa_by_brand_month(w.mart_campaign_performance).collect()}
    assert got == {"X": (200.0, 20.0), "Y": (50.0, None)}


def _daily_spend(spark, campaigns, start, end, spend=10.0):
    rows = [{"campaign_id": c, "date": d, "ad_id": str(c), "spend_usd": spend} for c in campaigns for d in b.days(start, end)]
    return b.meta(spark, *rows)


@pytest.mark.parametrize("campaigns,expected_first", [(4, dt.date(2026, 5, 25)), (3, dt.date(2026, 5, 18))])
def test_complete_weeks_sum_day_counts_over_campaigns(spark, campaigns, expected_first):
    meta = _daily_spend(spark, range(1, campaigns + 1), dt.date(2026, 5, 11), dt.date(2026, 6, 16))
    w = warehouse(spark, meta=meta, metadata=b.metadata(spark, *[{"campaign_id": c} for c in range(1, campaigns + 1)]))
    weekly = answers.campaign_week_spend(w.mart_campaign_performance)
    weeks = sorted(r["week_start"] for r in answers.latest_weeks(answers.complete_weeks_summed(weekly)).collect())
    assert weeks[0] == expected_first
    daily = answers.campaign_day_spend(w.mart_campaign_performance)
    calendar = sorted(r["week_start"] for r in answers.latest_weeks(answers.complete_weeks_calendar(daily)).collect())
    assert calendar[0] == dt.date(2026, 5, 18)


def test_growth_uses_previous_full_week_however_old(spark):
    rows = []
    for start, n, total in ((dt.date(2026, 5, 4), 7, 700.0), (dt.date(2026, 5, 11), 6, 60.0), (dt.date(2026, 5, 18), 7, 1050.0)):
        rows += [{"campaign_id": 1, "date": start + dt.timedelta(days=i), "ad_id": "1", "spend_usd": total / n} for i in range(n)]
    w = warehouse(spark, meta=b.meta(spark, *rows), metadata=b.metadata(spark, {"campaign_id": 1}))
    out = answers.q2_top10_wow_spend_growth(w.mart_campaign_performance).collect()
    assert [(r["week_start"], r["prev_week_spend_usd"], r["this_week_spend_usd"], r["wow_growth_pct"]) for r in out] == [
        (dt.date(2026, 5, 18), 700.0, 1050.0, 50.0)
    ]
    assert answers.q2_top10_wow_adjacent_weeks(w.mart_campaign_performance).count() == 0


def test_zero_baseline_gives_no_growth_row(spark):
    rows = [{"campaign_id": 1, "date": d, "ad_id": "1", "spend_usd": 0.0} for d in b.days(dt.date(2026, 5, 4), dt.date(2026, 5, 10))]
    rows += [{"campaign_id": 1, "date": d, "ad_id": "1", "spend_usd": 5.0} for d in b.days(dt.date(2026, 5, 11), dt.date(2026, 5, 17))]
    w = warehouse(spark, meta=b.meta(spark, *rows), metadata=b.metadata(spark, {"campaign_id": 1}))
    assert answers.q2_top10_wow_spend_growth(w.mart_campaign_performance).count() == 0


def test_national_spend_counts_in_every_region(spark):
    day = dt.date(2026, 3, 2)
    meta = b.meta(
        spark,
        {"campaign_id": 1, "spend_usd": 100.0, "date": day},
        {"campaign_id": 2, "spend_usd": 10.0, "date": day},
        {"campaign_id": 3, "spend_usd": 5.0, "date": day},
    )
    md = b.metadata(spark, {"campaign_id": 1, "region": "National"}, {"campaign_id": 2, "region": "East"}, {"campaign_id": 3, "region": "Central"})
    vis = b.visits(spark, {"dma_code": 501, "attributed_visits": 11, "date": day}, {"dma_code": 803, "attributed_visits": 0, "date": day})
    w = warehouse(spark, meta=meta, metadata=md, visits=vis)
    out = answers.q3_spend_vs_store_visits(w.mart_campaign_performance, w.fct_store_visits_daily, w.dma_region_map).collect()
    assert [(r["region"], r["weekly_spend_usd"], r["weekly_visits"], r["spend_per_visit_usd"]) for r in out] == [
        ("East", 110.0, 11, 10.0),
        ("West", 100.0, 0, None),
    ]


def test_budget_status_boundaries(spark):
    meta = b.meta(
        spark,
        {"campaign_id": 1, "spend_usd": 100.0},
        {"campaign_id": 2, "spend_usd": 100.01},
        {"campaign_id": 4, "spend_usd": 5.0},
        {"campaign_id": 5, "spend_usd": 5.0},
    )
    md = b.metadata(
        spark,
        {"campaign_id": 1, "budget_usd": 100.0},
        {"campaign_id": 2, "budget_usd": 100.0},
        {"campaign_id": 3, "budget_usd": 100.0},
        {"campaign_id": 4, "budget_usd": None},
        {"campaign_id": 5, "budget_usd": 0.0},
    )
    w = warehouse(spark, meta=meta, metadata=md)
    out = answers.q4_budget_overspend_flags(w.fct_ad_performance_daily, w.dim_campaign).collect()
    got = {r["campaign_id"]: (r["budget_status"], r["spend_over_budget_usd"], r["pct_of_budget"]) for r in out}
    assert got == {
        1: ("WITHIN_BUDGET", 0.0, 100.0),
        2: ("OVER_BUDGET", 0.01, 100.0),
        3: ("WITHIN_BUDGET", -100.0, 0.0),
        4: ("NO_BUDGET_ON_RECORD", None, None),
        5: ("OVER_BUDGET", 5.0, None),
    }
    assert [r["budget_status"] for r in out] == ["OVER_BUDGET", "OVER_BUDGET", "WITHIN_BUDGET", "WITHIN_BUDGET", "NO_BUDGET_ON_RECORD"]


def _violations(df):
    row = df.first()
    return row["violations"], row["passed"]


def test_first_per_group_spreads_a_hot_group_before_the_shuffle(spark):
    df = b.google(spark, *[{"id": 1, "impressions": i % 50, "cost_micros": i} for i in range(500)])
    plan = staging.stg_google_ads(df)._jdf.queryExecution().executedPlan().toString()
    # The partial aggregate sits below the shuffle: each task sends one row per group.
    assert plan.index("Exchange") < plan.index("partial_min(")
    assert staging.stg_google_ads(df).count() == 1


def test_fan_out_uses_no_cartesian_product(spark):
    mart = marts.mart_campaign_performance(
        warehouse(spark, meta=b.meta(spark, {}), metadata=b.metadata(spark, {})).fct_ad_performance_daily,
        warehouse(spark, metadata=b.metadata(spark, {})).dim_campaign,
    )
    plan = answers.region_week_spend(mart, b.dma_map(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_no_python_udf_in_answer_plans(spark, sf0001):
    from adledger import queries

    for fn in (queries.q1_blended_cpa_by_brand_month, queries.q3_spend_vs_store_visits, queries.q4_budget_overspend_flags):
        plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rate_card_is_broadcast_and_scans_are_pruned(spark, sf0001):
    from adledger import queries

    plan = queries.stg_meta_ads(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    q1 = queries.q1_blended_cpa_by_brand_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", q1)
    assert schemas and not any("adset_id" in s or "placement" in s for s in schemas)
