"""Runnable queries: one function per warehouse model, answer and report.

Each takes a Spark session and the folder holding the raw feeds and lookups
(one Parquet table per name) and returns a DataFrame. Most are lazy; the
growth answers, the gate and budget pacing run jobs while they are built. Jobs that write tables are in ``adledger.plans.pipeline`` and
``adledger.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans import answers, diagnostics, effects, marts, pipeline, spend_trail, staging
from adledger.plans.model import Warehouse
from adledger.session import materialize, new_work_dir
from adledger.sources.readers import read_table
from adledger.streaming import incremental


def _w(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


# staging and marts
def stg_meta_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social-platform rows with spend converted to USD at the static planning rates."""
    return _w(spark, tables_dir).stg_meta_ads


def stg_google_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rows, one per campaign and day, with micros converted to dollars."""
    return _w(spark, tables_dir).stg_google_ads


def stg_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits per day and market; the attribution window stays an attribute."""
    return _w(spark, tables_dir).stg_store_visits


def stg_campaign_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign planning rows as given; a missing budget stays NULL."""
    return _w(spark, tables_dir).stg_campaign_metadata


def convert_currency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social-platform rows converted at the day's rate instead of the static one."""
    return _w(spark, tables_dir).meta_daily_fx


def dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planning row with its campaign's latest name and a budget flag."""
    return _w(spark, tables_dir).dim_campaign


def fct_ad_performance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad fact: social rows summed to the grain, search rows appended as staged."""
    return _w(spark, tables_dir).fct_ad_performance_daily


def fct_ad_performance_daily_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ad fact with social spend converted at the day's rate instead of the static one."""
    return _w(spark, tables_dir).fct_ad_performance_daily_fx


def meta_latest_version_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ad fact from only the latest restatement of each social grain, beside the spend of all versions."""
    w = _w(spark, tables_dir)
    latest = staging.stg_meta_ads(staging.latest_versions(w.meta_ads_daily), w.fx_rates)
    return marts.fact_with_all_versions(marts.fct_ad_performance_daily(latest, w.stg_google_ads), w.fct_ad_performance_daily)


def visits_by_window_normalized(spark: SparkSession, tables_dir: str, window_days: int = 28) -> DataFrame:
    """Weekly store visits per region with every market rescaled to one attribution window."""
    shares = read_table(spark, tables_dir, "visit_window_shares")
    return answers.visits_by_window_normalized(_w(spark, tables_dir).fct_store_visits_daily, shares, window_days)


def fct_store_visits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits with the crosswalk region; unmapped or NULL markets keep a NULL region."""
    return _w(spark, tables_dir).fct_store_visits_daily


def mart_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide analyst table: every fact row with campaign attributes and calendar buckets."""
    return _w(spark, tables_dir).mart_campaign_performance


# business answers
def q1_blended_cpa_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, conversions and blended cost per conversion per brand and month."""
    return answers.q1_blended_cpa_by_brand_month(_w(spark, tables_dir).mart_campaign_performance)


def q2_top10_wow_spend_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten week-over-week spend growth within the four latest complete weeks."""
    return answers.q2_top10_wow_spend_growth(_w(spark, tables_dir).mart_campaign_performance)


def q2_top10_wow_calendar_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the top-ten growth answer, but a complete week needs seven distinct reporting days."""
    return answers.q2_top10_wow_calendar_weeks(_w(spark, tables_dir).mart_campaign_performance)


def q2_top10_wow_adjacent_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the top-ten growth answer, but the previous week must be the calendar week before."""
    return answers.q2_top10_wow_adjacent_weeks(_w(spark, tables_dir).mart_campaign_performance)


def q3_spend_vs_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly ad spend against attributed store visits per region, with spend per visit."""
    w = _w(spark, tables_dir)
    return answers.q3_spend_vs_store_visits(w.mart_campaign_performance, w.fct_store_visits_daily, w.dma_region_map)


def q4_budget_overspend_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend of each planned campaign against its budget."""
    w = _w(spark, tables_dir)
    return answers.q4_budget_overspend_flags(w.fct_ad_performance_daily, w.dim_campaign)


def budget_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of campaigns, spend and budget per budget status."""
    w = _w(spark, tables_dir)
    return answers.budget_status_summary(w.fct_ad_performance_daily, w.dim_campaign)


def budget_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget burn per budgeted campaign and the first day cumulative spend exceeded the budget."""
    w = _w(spark, tables_dir)
    return answers.budget_burn(w.fct_ad_performance_daily, w.dim_campaign)


def spend_outside_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend booked before a campaign's planned start or after its planned end."""
    w = _w(spark, tables_dir)
    return answers.spend_outside_flight(w.fct_ad_performance_daily, w.dim_campaign)


def spend_visit_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample Pearson correlation of weekly spend and visits per region."""
    w = _w(spark, tables_dir)
    return answers.spend_visit_correlation(w.mart_campaign_performance, w.fct_store_visits_daily, w.dma_region_map)


def region_week_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per measured region; National campaigns count in every region."""
    w = _w(spark, tables_dir)
    return answers.region_week_spend(w.mart_campaign_performance, w.dma_region_map)


def region_week_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits per region, Monday week and attribution window."""
    w = _w(spark, tables_dir)
    out = answers.region_week_visits_by_window(w.fct_store_visits_daily)
    return out.select("region", "week_start", "attribution_window_days", "visits", "market_days", "markets")


def spend_vs_visits_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional weekly spend against visits split by attribution window."""
    w = _w(spark, tables_dir)
    return answers.spend_vs_visits_by_window(w.mart_campaign_performance, w.fct_store_visits_daily, w.dma_region_map)


def blended_cpa_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended cost per conversion per month over all brands and both platforms."""
    return answers.blended_cpa_by_month(_w(spark, tables_dir).mart_campaign_performance)


def campaign_week_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per campaign and the number of reporting days it covers."""
    out = answers.campaign_week_spend(_w(spark, tables_dir).mart_campaign_performance)
    return out.select("campaign_id", "campaign_name", "week_start", "spend_usd", "days", "full")


def campaign_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week growth for every full campaign-week, with the gap to the previous full week."""
    return answers.campaign_week_growth(_w(spark, tables_dir).mart_campaign_performance)


def complete_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's completeness under the summed-days rule and the calendar rule, newest first."""
    return answers.complete_weeks(_w(spark, tables_dir).mart_campaign_performance)


# dashboards and KPIs
def kpis_by_product_line_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per product line and month over the wide table."""
    return answers.kpis_by_product_line_month(_w(spark, tables_dir).mart_campaign_performance)


def kpis_by_platform_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per platform and month over the daily fact."""
    return answers.kpis_by_platform_month(_w(spark, tables_dir).fct_ad_performance_daily)


def kpis_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend, delivery and efficiency ratios per campaign across both platforms."""
    return answers.kpis_by_campaign(_w(spark, tables_dir).fct_ad_performance_daily)


def spend_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend and active days per campaign over both platforms."""
    return answers.spend_by_campaign(_w(spark, tables_dir).mart_campaign_performance)


def spend_by_campaign_platform(spark: SparkSession, tables_dir: str, platform: str | None = None) -> DataFrame:
    """Spend and active days per campaign and platform, optionally for one platform."""
    return answers.spend_by_campaign_platform(_w(spark, tables_dir).mart_campaign_performance, platform)


def daily_spend_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend, delivery and active campaigns per platform."""
    return answers.daily_spend_by_platform(_w(spark, tables_dir).fct_ad_performance_daily)


def platform_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per platform and the social platform's share of the total."""
    return answers.platform_share_by_week(_w(spark, tables_dir).fct_ad_performance_daily)


def top_campaigns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` highest-spending campaigns of each month, ties to the lower id."""
    return answers.top_campaigns_by_month(_w(spark, tables_dir).fct_ad_performance_daily)


def placement_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery and efficiency of social ads per placement and objective."""
    return answers.placement_performance(_w(spark, tables_dir).stg_meta_ads)


def channel_type_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery and efficiency of search campaigns per channel type."""
    return answers.channel_type_performance(_w(spark, tables_dir).stg_google_ads)


# feed diagnostics
def orphan_fact_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with ad spend but no planning row, per platform."""
    w = _w(spark, tables_dir)
    return diagnostics.orphan_fact_campaigns(w.fct_ad_performance_daily, w.dim_campaign)


def campaigns_without_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned campaigns with no ad row on either platform."""
    w = _w(spark, tables_dir)
    return diagnostics.campaigns_without_ads(w.campaign_metadata, w.meta_ads_daily, w.google_ads_daily)


def google_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-days the search export delivered more than once, and how the copies differ."""
    return diagnostics.google_duplicate_groups(_w(spark, tables_dir).google_ads_daily)


def meta_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social rows delivered more than once with identical values in every column."""
    return diagnostics.meta_exact_duplicates(_w(spark, tables_dir).meta_ads_daily)


def meta_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social grains reported in more than one version, with total and latest spend."""
    return diagnostics.meta_restatements(_w(spark, tables_dir).meta_ads_daily)


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social spend per raw currency code, and whether the code finds a static rate."""
    w = _w(spark, tables_dir)
    return diagnostics.currency_mix(w.meta_ads_daily, w.fx_rates)


def campaign_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a renamed campaign carried on each platform, and the days it was used."""
    w = _w(spark, tables_dir)
    return diagnostics.campaign_name_history(w.meta_ads_daily, w.stg_google_ads)


def latest_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose most recent day carries several names, and the name the dimension picks."""
    w = _w(spark, tables_dir)
    return diagnostics.latest_name_conflicts(w.meta_ads_daily, w.stg_google_ads)


def unmapped_dmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets in the visits feed that the crosswalk does not know, and the visits they carry."""
    w = _w(spark, tables_dir)
    return diagnostics.unmapped_dmas(w.store_visits, w.dma_region_map)


def visit_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, the reporting days missing between its first and last day and the longest gap."""
    return diagnostics.visit_day_gaps(_w(spark, tables_dir).store_visits)


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, NULL and distinct-value counts for every column of the four feeds, nested fields included."""
    w = _w(spark, tables_dir)
    return diagnostics.feed_null_profile(w.meta_ads_daily, w.google_ads_daily, w.store_visits, w.campaign_metadata)


def landing_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between reporting day and extract, per platform, with the cumulative share of rows."""
    w = _w(spark, tables_dir)
    return diagnostics.landing_lag_profile(w.meta_ads_daily, w.google_ads_daily)


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered spend against the wide table's, per month and platform, with each difference explained."""
    w = _w(spark, tables_dir)
    fact = materialize(w.fct_ad_performance_daily)
    wide = marts.mart_campaign_performance(fact, w.dim_campaign)
    return spend_trail.spend_reconciliation(w.meta_ads_daily, w.google_ads_daily, fact, wide, w.stg_campaign_metadata)


def published_spend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published days whose spend a later daily refresh changed, with totals before and after."""
    w = _w(spark, tables_dir)
    return spend_trail.published_spend_changes(w.meta_ads_daily, w.google_ads_daily, w.fx_rates)


# --------------------------------------------------------------------------
# Jobs that write a warehouse. Each run gets a fresh root under the session's
# checkpoint folder; the feeds and lookups are read from ``tables_dir``.
# --------------------------------------------------------------------------


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the four extracts into raw tables and report the rows written."""
    return pipeline.load_raw(spark, tables_dir, new_work_dir(spark, "warehouse"))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw layer, then rebuild the four marts and report the rows written."""
    root = new_work_dir(spark, "warehouse")
    pipeline.load_raw(spark, tables_dir, root).collect()
    return pipeline.build_marts(spark, root, pipeline.new_version(), lookups=tables_dir)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain daily route (load, build, publish; no checks) on a warehouse seeded with the lookups."""
    root = new_work_dir(spark, "warehouse")
    pipeline.seed_lookups(spark, tables_dir, root).collect()
    return pipeline.daily_refresh(spark, tables_dir, root)


def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated route; returns the stored check report whether or not the gate let the build through."""
    root = new_work_dir(spark, "warehouse")
    pipeline.seed_lookups(spark, tables_dir, root).collect()
    try:
        return pipeline.gated_refresh(spark, tables_dir, root)
    except pipeline.GatedRefreshFailed as failed:
        return spark.read.parquet(failed.report_path)


def full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deployment; returns the objects created even when the closing checks fail."""
    root = new_work_dir(spark, "warehouse")
    try:
        return pipeline.full_build(spark, tables_dir, tables_dir, root)
    except pipeline.BuildFailed as failed:
        return failed.objects


def _run_lookbacks(spark: SparkSession, w: Warehouse, as_of: dt.date, lookback: int) -> str:
    """Store the fact as daily lookback runs up to ``as_of`` leave it; returns its folder.

    A first run rebuilds the history up to three days before ``as_of``; the
    daily runs of the last three days then refresh their lookback windows.
    """
    target = new_work_dir(spark, "fct_ad_performance_daily")
    for offset in range(3, -1, -1):
        day = as_of - dt.timedelta(days=offset)
        incremental.refresh_lookback(spark, w.meta_ads_daily, w.google_ads_daily, w.fx_rates, target, day, lookback, full_history=offset == 3)
    return target


def refresh_lookback(spark: SparkSession, tables_dir: str, as_of=incremental.DEFAULT_AS_OF, lookback: int = 3) -> DataFrame:
    """The fact after daily lookback runs up to ``as_of``."""
    return incremental.read_fact(spark, _run_lookbacks(spark, _w(spark, tables_dir), as_of, lookback))


def backfill_stale_days(spark: SparkSession, tables_dir: str, as_of=incremental.DEFAULT_AS_OF, lookback: int = 3) -> DataFrame:
    """Days that rows landing after the lookback left stale in the fact, repaired together, before and after."""
    w = _w(spark, tables_dir)
    target = _run_lookbacks(spark, w, as_of, lookback)
    return incremental.backfill_stale_days(spark, w.meta_ads_daily, w.google_ads_daily, w.fx_rates, target, as_of)


def fact_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every daily fact row as ad rows landed late or were restated."""
    w = _w(spark, tables_dir)
    return spend_trail.fact_version_history(w.meta_ads_daily, w.google_ads_daily, w.fx_rates)


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every fact row in a refresh that sets bad rows aside and publishes the rest."""
    root = new_work_dir(spark, "warehouse")
    pipeline.seed_lookups(spark, tables_dir, root).collect()
    return pipeline.quarantine_refresh(spark, tables_dir, root)


def budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget pacing of every budgeted campaign as of the latest reporting day."""
    w = _w(spark, tables_dir)
    days = w.meta_ads_daily.select("date").unionByName(w.google_ads_daily.select("date"))
    return answers.budget_pacing(w.fct_ad_performance_daily, w.dim_campaign, days.agg(F.max("date")).first()[0])


# effects of advertising
def media_mix_by_region(spark: SparkSession, tables_dir: str, decay: float = 0.5) -> DataFrame:
    """Store visits that each platform's spend brings per region, with carry-over from earlier weeks."""
    w = _w(spark, tables_dir)
    return effects.media_mix_by_region(w.mart_campaign_performance, w.fct_store_visits_daily, w.dma_region_map, decay)


def regional_visit_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits during each regional campaign's flight against the time before, relative to the other region."""
    w = _w(spark, tables_dir)
    return effects.regional_visit_lift(w.campaign_metadata, w.fct_ad_performance_daily, w.fct_store_visits_daily)


def ad_wear_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's click-through rate in its latest week of delivery against its first."""
    return effects.ad_wear_out(_w(spark, tables_dir).stg_meta_ads)
