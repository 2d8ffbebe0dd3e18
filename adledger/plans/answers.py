"""Business answers and dashboard tables over the marts.

Every measure is summed first and divided afterwards: ratios are ratios of
sums, never averages of ratios. Money is summed as exact decimals and
returned as doubles; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adledger.functions.calendar import month_start, week_start
from adledger.functions.money import MONEY, exact_quantity, round_half_away, round_ratio, round_money, safe_divide
from adledger.operators.joins import fan_out_regions
from adledger.operators.relational import classify, join_on_grain, ratio_of_sums, restrict_to_periods
from adledger.operators.windows import previous_in_sequence
from adledger.session import materialize

MEASURED_REGIONS = ("National", "East", "West")


def _money_sum(c: str = "spend_usd") -> Column:
    return F.sum(F.col(c).cast(MONEY))


def _as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(T.DoubleType())


# --------------------------------------------------------------------------
# Cost per conversion
# --------------------------------------------------------------------------


def _blended_cpa(mart: DataFrame, keys: list[str]) -> DataFrame:
    sums = mart.groupBy(*keys).agg(_money_sum().alias("_spend"), F.sum(exact_quantity("conversions")).alias("_conv"))
    return sums.select(
        *keys,
        round_money("_spend").alias("total_spend_usd"),
        round_money("_conv").alias("total_conversions"),
        round_ratio("_spend", "_conv", 2).alias("blended_cpa_usd"),
    )


def q1_blended_cpa_by_brand_month(mart: DataFrame) -> DataFrame:
    """Spend, conversions and blended cost per conversion per brand and month.

    The cost per conversion divides the unrounded sums; a month without
    conversions has none. A NULL brand is its own group.
    """
    return _blended_cpa(mart, ["brand", "month_start"]).orderBy(
        F.col("brand").asc_nulls_last(), F.col("month_start").asc_nulls_last()
    )


def blended_cpa_by_month(mart: DataFrame) -> DataFrame:
    """Blended cost per conversion per month over all brands and both platforms."""
    return _blended_cpa(mart, ["month_start"]).orderBy(F.col("month_start").asc_nulls_last())


# --------------------------------------------------------------------------
# Week-over-week growth
# --------------------------------------------------------------------------


def campaign_day_spend(mart: DataFrame) -> DataFrame:
    """Exact spend per campaign, name, week and reporting day (both platforms together)."""
    keys = ["campaign_id", "campaign_name", "week_start"]
    return mart.groupBy(*keys, "date_day").agg(_money_sum().alias("_spend"))


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """Weekly spend per campaign and the number of reporting days it covers."""
    keys = ["campaign_id", "campaign_name", "week_start"]
    weekly = daily.groupBy(*keys).agg(F.sum("_spend").alias("_spend"), F.count("date_day").alias("days"))
    return weekly.select(
        *keys,
        _as_double("_spend").alias("spend_usd"),
        F.col("days"),
        (F.col("days") >= 7).alias("full"),
        F.col("_spend"),
    )


def campaign_week_spend(mart: DataFrame) -> DataFrame:
    """Weekly spend per campaign and the number of reporting days it covers.

    Rows are first summed to the campaign-day (both platforms together), so the
    distinct-day count is a plain count at the week level.
    """
    return weekly_from_daily(campaign_day_spend(mart))


def calendar_days_per_week(daily: DataFrame) -> DataFrame:
    """Distinct reporting days per week over all campaigns."""
    days = daily.where(F.col("date_day").isNotNull()).select("week_start", "date_day").distinct()
    return days.groupBy("week_start").agg(F.count("*").alias("calendar_days"))


def complete_weeks_summed(weekly: DataFrame) -> DataFrame:
    """Weeks whose campaign day counts, summed over campaigns, reach seven."""
    per_week = weekly.where(F.col("week_start").isNotNull()).groupBy("week_start").agg(F.sum("days").alias("summed_days"))
    return per_week.where(F.col("summed_days") >= 7).select("week_start")


def complete_weeks_calendar(daily: DataFrame) -> DataFrame:
    """Weeks in which all seven calendar days carry at least one fact row."""
    return calendar_days_per_week(daily).where(F.col("calendar_days") == 7).select("week_start")


def latest_weeks(weeks: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` most recent weeks (a top-n, planned as a single small sort)."""
    return weeks.orderBy(F.col("week_start").desc()).limit(n)


def _full_weeks_with_previous(weekly: DataFrame) -> DataFrame:
    """Full campaign-weeks with the spend and start of the campaign's previous full week.

    The window runs over one row per campaign and week.
    """
    return previous_in_sequence(weekly.where(F.col("full")), ["campaign_id"], "week_start", "_spend", "_prev", "_prev_week")


def top_wow_growth(weekly: DataFrame, weeks: DataFrame, adjacent_only: bool = False, k: int = 10) -> DataFrame:
    """Top ``k`` campaign-weeks by week-over-week spend growth within ``weeks``.

    The previous week is the campaign's previous full week however old, or,
    with ``adjacent_only``, only the full week exactly seven days earlier. The
    previous spend must be above zero. Ties on the rounded growth go to the
    lower campaign id, then the earlier week.
    """
    full = _full_weeks_with_previous(weekly)
    prev = F.col("_prev")
    if adjacent_only:
        prev = F.when(F.date_diff(F.col("week_start"), F.col("_prev_week")) == 7, prev)
    candidates = restrict_to_periods(full.withColumn("_prev", prev), weeks, "week_start").where(F.col("_prev") > 0)
    growth = round_ratio((F.col("_spend") - F.col("_prev")) * 100, F.col("_prev"), 1)
    ranked = candidates.withColumn("wow_growth_pct", growth)
    top = ranked.orderBy(
        F.col("wow_growth_pct").desc(), F.col("campaign_id").asc_nulls_last(), F.col("week_start").asc()
    ).limit(k)
    return top.select(
        "campaign_id",
        "campaign_name",
        "week_start",
        round_money("_prev").alias("prev_week_spend_usd"),
        round_money("_spend").alias("this_week_spend_usd"),
        "wow_growth_pct",
    )


def q2_top10_wow_spend_growth(mart: DataFrame, weeks: int = 4, k: int = 10) -> DataFrame:
    """Top ten week-over-week spend growth within the four latest complete weeks.

    A week is complete when its campaign day counts, summed over campaigns,
    reach seven.
    """
    weekly = materialize(campaign_week_spend(mart))
    return top_wow_growth(weekly, latest_weeks(complete_weeks_summed(weekly), weeks), k=k)


def q2_top10_wow_calendar_weeks(mart: DataFrame, weeks: int = 4, k: int = 10) -> DataFrame:
    """As the top-ten growth answer, but a complete week needs seven distinct reporting days."""
    daily = materialize(campaign_day_spend(mart))
    return top_wow_growth(weekly_from_daily(daily), latest_weeks(complete_weeks_calendar(daily), weeks), k=k)


def q2_top10_wow_adjacent_weeks(mart: DataFrame, weeks: int = 4, k: int = 10) -> DataFrame:
    """As the top-ten growth answer, but the previous week must be the calendar week before."""
    weekly = materialize(campaign_week_spend(mart))
    return top_wow_growth(weekly, latest_weeks(complete_weeks_summed(weekly), weeks), adjacent_only=True, k=k)


def campaign_week_growth(mart: DataFrame) -> DataFrame:
    """Week-over-week growth for every full campaign-week, with the gap to the previous full week."""
    full = _full_weeks_with_previous(campaign_week_spend(mart))
    growth = F.when(
        F.col("_prev") > 0,
        F.lit(100.0) * _as_double(F.col("_spend") - F.col("_prev")) / _as_double("_prev"),
    )
    return full.select(
        "campaign_id",
        "campaign_name",
        "week_start",
        "spend_usd",
        _as_double("_prev").alias("prev_spend_usd"),
        (F.date_diff(F.col("week_start"), F.col("_prev_week")) / 7).cast("int").alias("gap_weeks"),
        growth.alias("growth_pct"),
    )


def complete_weeks(mart: DataFrame) -> DataFrame:
    """Each week's completeness under the summed-days rule and the calendar rule, newest first."""
    daily = materialize(campaign_day_spend(mart))
    weekly = weekly_from_daily(daily).where(F.col("week_start").isNotNull())
    summed = weekly.groupBy("week_start").agg(F.sum("days").alias("summed_days"))
    weeks = summed.join(calendar_days_per_week(daily), "week_start", "left").fillna(0, ["calendar_days"])
    weeks = weeks.withColumn("complete_summed", F.col("summed_days") >= 7).withColumn(
        "complete_calendar", F.col("calendar_days") == 7
    )
    # One row per week: these windows see a calendar-bounded number of rows.
    by_summed = Window.partitionBy("complete_summed").orderBy(F.col("week_start").desc())
    by_calendar = Window.partitionBy("complete_calendar").orderBy(F.col("week_start").desc())
    return weeks.select(
        "week_start",
        F.col("summed_days").cast("bigint").alias("summed_days"),
        F.col("calendar_days").cast("bigint").alias("calendar_days"),
        "complete_summed",
        "complete_calendar",
        F.when(F.col("complete_summed"), F.row_number().over(by_summed)).cast("int").alias("summed_rank"),
        F.when(F.col("complete_calendar"), F.row_number().over(by_calendar)).cast("int").alias("calendar_rank"),
    ).orderBy(F.col("week_start").desc())


# --------------------------------------------------------------------------
# Regional spend against store visits
# --------------------------------------------------------------------------


def region_week_spend_exact(mart: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Exact weekly spend per measured region, with the National part kept apart.

    Spend is summed to (region, week) before the fan-out, so the join copies
    one row per National week, not one per fact row.
    """
    per_region = (
        mart.where(F.col("region").isin(*MEASURED_REGIONS))
        .groupBy("region", "week_start")
        .agg(_money_sum().alias("_spend"))
        .withColumn("_source", F.col("region"))
    )
    fanned = fan_out_regions(per_region, "region", dma_region_map)
    national = F.when(F.col("_source") == "National", F.col("_spend"))
    return fanned.groupBy("region", "week_start").agg(
        F.sum("_spend").alias("_spend"), F.sum(national).alias("_national")
    )


def region_week_spend(mart: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Weekly spend per measured region; National campaigns count in every region."""
    spend = region_week_spend_exact(mart, dma_region_map)
    share = safe_divide(F.coalesce(F.col("_national"), F.lit(0).cast(MONEY)), F.col("_spend"))
    return spend.select(
        "region", "week_start", round_money("_spend").alias("weekly_spend_usd"), share.alias("national_share")
    )


def region_week_visits_by_window(visits_fact: DataFrame) -> DataFrame:
    """Store visits per region, Monday week and attribution window."""
    rows = visits_fact.where(F.col("region").isNotNull() & F.col("date_day").isNotNull())
    return rows.groupBy("region", week_start("date_day").alias("week_start"), "attribution_window_days").agg(
        F.sum("attributed_visits").alias("visits"),
        F.count("*").alias("market_days"),
        F.countDistinct("dma_code").alias("markets"),
    )


def region_week_spend_and_visits(mart: DataFrame, visits_fact: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Exact regional weekly spend joined to weekly visits, all windows summed together.

    Only region-weeks present on both sides appear; missing days are not filled.
    """
    spend = region_week_spend_exact(mart, dma_region_map)
    visits = (
        visits_fact.where(F.col("region").isNotNull())
        .groupBy("region", week_start("date_day").alias("week_start"))
        .agg(F.sum("attributed_visits").alias("weekly_visits"))
    )
    return join_on_grain(spend, visits, ["region", "week_start"])


def q3_spend_vs_store_visits(mart: DataFrame, visits_fact: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Weekly ad spend against attributed store visits per region, with spend per visit.

    National campaigns count in full in every crosswalk region; attribution
    windows are summed together.
    """
    joined = region_week_spend_and_visits(mart, visits_fact, dma_region_map)
    return joined.select(
        "region",
        "week_start",
        round_money("_spend").alias("weekly_spend_usd"),
        "weekly_visits",
        round_ratio("_spend", "weekly_visits", 2).alias("spend_per_visit_usd"),
    ).orderBy("region", "week_start")


def spend_visit_correlation(mart: DataFrame, visits_fact: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Sample Pearson correlation of weekly spend and visits per region.

    Uses the unrounded weekly spend of the regional answer. NULL with fewer
    than two weeks or a constant series (the division is guarded, so a zero
    deviation gives NULL rather than an error).
    """
    rows = region_week_spend_and_visits(mart, visits_fact, dma_region_map).where(F.col("weekly_visits").isNotNull())
    x = _as_double("_spend")
    y = F.when(x.isNotNull(), F.col("weekly_visits").cast(T.DoubleType()))  # both series hold the same weeks
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return rows.groupBy("region").agg(F.count("*").alias("weeks"), r.alias("pearson_r"))


def spend_vs_visits_by_window(mart: DataFrame, visits_fact: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Regional weekly spend against visits split by attribution window."""
    spend = region_week_spend_exact(mart, dma_region_map)
    visits = (
        visits_fact.where(F.col("region").isNotNull() & F.col("attribution_window_days").isNotNull())
        .groupBy("region", week_start("date_day").alias("week_start"), "attribution_window_days")
        .agg(F.sum("attributed_visits").alias("weekly_visits"))
    )
    joined = spend.join(visits, ["region", "week_start"], "inner")
    return joined.select(
        "region",
        "week_start",
        "attribution_window_days",
        round_money("_spend").alias("weekly_spend_usd"),
        "weekly_visits",
        round_ratio("_spend", "weekly_visits", 2).alias("spend_per_visit_usd"),
    )


# --------------------------------------------------------------------------
# Budgets
# --------------------------------------------------------------------------


def campaign_spend_totals(fact: DataFrame) -> DataFrame:
    """All-time exact spend per campaign id over both platforms."""
    return (
        fact.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(_money_sum().alias("_total"))
    )


def budget_flags(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every dimension row with its exact all-time spend and budget status."""
    totals = campaign_spend_totals(fact).withColumnRenamed("campaign_id", "_cid")
    rows = dim.join(totals, F.col("campaign_id") == F.col("_cid"), "left").drop("_cid")
    total = F.coalesce(F.col("_total"), F.lit(0).cast(MONEY))
    budget = F.col("budget_usd").cast(MONEY)
    status = classify(
        [(F.col("budget_usd").isNull(), "NO_BUDGET_ON_RECORD"), (total > budget, "OVER_BUDGET")], "WITHIN_BUDGET"
    )
    return rows.withColumn("_total", total).withColumn("budget_status", status)


def _status_order() -> Column:
    """Over budget first, then within budget, then no budget on record."""
    status = F.col("budget_status")
    return F.when(status == "OVER_BUDGET", 0).when(status == "WITHIN_BUDGET", 1).otherwise(2)


def q4_budget_overspend_flags(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """All-time spend of each planned campaign against its budget.

    Flight dates do not limit the spend; the comparison is strict and
    unrounded. A zero budget gives no percentage but still a status.
    Campaigns without planning rows are absent.
    """
    flags = budget_flags(fact, dim)
    budget = F.col("budget_usd").cast(MONEY)
    out = flags.select(
        "campaign_id",
        "campaign_name",
        "product_line",
        "region",
        "budget_usd",
        round_money("_total").alias("total_spend_usd"),
        round_money(F.col("_total") - budget).alias("spend_over_budget_usd"),
        round_ratio(F.col("_total") * F.lit(100), F.col("budget_usd"), 1).alias("pct_of_budget"),
        "budget_status",
    )
    return out.orderBy(_status_order(), F.col("spend_over_budget_usd").desc_nulls_last(), F.col("campaign_id").asc_nulls_last())


def budget_status_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Number of campaigns, spend and budget per budget status."""
    flags = budget_flags(fact, dim)
    sums = flags.groupBy("budget_status").agg(
        F.count("*").alias("campaigns"),
        F.sum("_total").alias("_spend"),
        F.sum(F.col("budget_usd").cast(MONEY)).alias("_budget"),
    )
    return sums.select(
        "budget_status",
        "campaigns",
        round_money("_spend").alias("total_spend_usd"),
        F.when(F.col("budget_status") != "NO_BUDGET_ON_RECORD", round_money("_budget")).alias("total_budget_usd"),
    ).orderBy(_status_order())


def budget_burn(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Budget burn per budgeted campaign and the first day cumulative spend exceeded the budget.

    Spend is summed to the campaign-day first; the running total is a window
    per campaign over at most one row per calendar day. Planning rows that
    repeat an id with the same budget share one computation and are then
    repeated.
    """
    daily = (
        fact.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "date_day")
        .agg(_money_sum().alias("_day_spend"))
    )
    totals = daily.groupBy("campaign_id").agg(
        F.sum("_day_spend").alias("_total"), F.count("date_day").alias("active_days")
    )
    by_day = Window.partitionBy("campaign_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.where(F.col("date_day").isNotNull()).withColumn(
        "_cum", F.sum(F.coalesce(F.col("_day_spend"), F.lit(0).cast(MONEY))).over(by_day)
    )
    budgets = (
        dim.where(F.col("campaign_id").isNotNull() & (F.col("budget_usd") > 0))
        .groupBy("campaign_id", "budget_usd")
        .agg(F.count("*").alias("_copies"))
    )
    first_over = (
        running.join(budgets.select("campaign_id", "budget_usd"), "campaign_id")
        .where(F.col("_cum") > F.col("budget_usd").cast(MONEY))
        .groupBy("campaign_id", "budget_usd")
        .agg(F.min("date_day").alias("first_over_day"))
    )
    out = budgets.join(totals, "campaign_id", "left").join(first_over, ["campaign_id", "budget_usd"], "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast(MONEY))
    out = out.select(
        "campaign_id",
        "budget_usd",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        _as_double(total).alias("total_spend_usd"),
        (F.lit(100.0) * _as_double(total) / F.col("budget_usd")).alias("pct_of_budget"),
        "first_over_day",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    return out.drop("_copy")


def spend_outside_flight(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Spend booked before a campaign's planned start or after its planned end."""
    daily = (
        fact.where(F.col("campaign_id").isNotNull() & F.col("date_day").isNotNull())
        .groupBy("campaign_id", "date_day")
        .agg(_money_sum().alias("_day_spend"))
    )
    flights = (
        dim.where(
            F.col("campaign_id").isNotNull()
            & F.col("campaign_start_date").isNotNull()
            & F.col("campaign_end_date").isNotNull()
        )
        .groupBy("campaign_id", "campaign_start_date", "campaign_end_date")
        .agg(F.count("*").alias("_copies"))
    )
    rows = flights.join(daily, "campaign_id")
    zero = F.lit(0).cast(MONEY)
    before = F.col("date_day") < F.col("campaign_start_date")
    after = F.col("date_day") > F.col("campaign_end_date")
    spend = F.coalesce(F.col("_day_spend"), zero)
    per_flight = rows.groupBy("campaign_id", "campaign_start_date", "campaign_end_date", "_copies").agg(
        F.sum(F.when(before, spend).otherwise(zero)).alias("_before"),
        F.sum(F.when(after, spend).otherwise(zero)).alias("_after"),
        F.sum(F.when(~before & ~after, spend).otherwise(zero)).alias("_in"),
        F.count_if(before | after).alias("days_outside"),
    )
    out = per_flight.where(F.col("days_outside") > 0).select(
        "campaign_id",
        "campaign_start_date",
        "campaign_end_date",
        _as_double("_before").alias("spend_before_usd"),
        _as_double("_after").alias("spend_after_usd"),
        _as_double("_in").alias("spend_in_flight_usd"),
        "days_outside",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    return out.drop("_copy")


# --------------------------------------------------------------------------
# KPI and dashboard tables
# --------------------------------------------------------------------------


def _kpi_sums() -> list[Column]:
    return [
        _money_sum().alias("_spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum(F.col("conversion_value_usd").cast(MONEY)).alias("_value"),
    ]


def _kpi_columns() -> list[Column]:
    return [
        _as_double("_spend").alias("spend_usd"),
        F.col("impressions"),
        F.col("clicks"),
        F.col("conversions"),
        _as_double("_value").alias("conversion_value_usd"),
        ratio_of_sums("_spend", "conversions").alias("cpa_usd"),
        ratio_of_sums("clicks", "impressions").alias("ctr"),
        ratio_of_sums("_value", "_spend").alias("roas"),
    ]


def kpis_by(df: DataFrame, dims: list[str]) -> DataFrame:
    """Cost per conversion, click-through rate and return on ad spend for any cut."""
    return df.groupBy(*dims).agg(*_kpi_sums()).select(*dims, *_kpi_columns())


def kpis_by_product_line_month(mart: DataFrame) -> DataFrame:
    """KPIs per product line and month over the wide table."""
    return kpis_by(mart, ["product_line", "month_start"])


def kpis_by_platform_month(fact: DataFrame) -> DataFrame:
    """KPIs per platform and month over the daily fact."""
    return kpis_by(fact.withColumn("month_start", month_start("date_day")), ["platform", "month_start"])


def kpis_by_campaign(fact: DataFrame) -> DataFrame:
    """All-time spend, delivery and efficiency ratios per campaign across both platforms."""
    sums = fact.groupBy("campaign_id").agg(
        F.countDistinct("date_day").alias("days"), F.countDistinct("platform").alias("platforms"), *_kpi_sums()
    )
    return sums.select("campaign_id", "days", "platforms", *_kpi_columns())


def spend_by_campaign(mart: DataFrame) -> DataFrame:
    """Total spend and active days per campaign over both platforms."""
    return mart.groupBy("campaign_id", "campaign_name").agg(
        round_money(_money_sum()).alias("spend_usd"), F.countDistinct("date_day").alias("days")
    )


def spend_by_campaign_platform(mart: DataFrame, platform: str | None = None) -> DataFrame:
    """Spend and active days per campaign and platform, optionally for one platform."""
    rows = mart if platform is None else mart.where(F.col("platform") == F.lit(platform))
    return rows.groupBy("campaign_id", "campaign_name", "platform").agg(
        round_money(_money_sum()).alias("spend_usd"), F.countDistinct("date_day").alias("days")
    )


def daily_spend_by_platform(fact: DataFrame) -> DataFrame:
    """Daily spend, delivery and active campaigns per platform."""
    return fact.groupBy("date_day", "platform").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        _as_double(_money_sum()).alias("spend_usd"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )


def platform_share_by_week(fact: DataFrame) -> DataFrame:
    """Weekly spend per platform and the social platform's share of the total."""
    zero = F.lit(0).cast(MONEY)
    rows = fact.where(F.col("date_day").isNotNull()).withColumn("week_start", week_start("date_day"))
    spend = F.col("spend_usd").cast(MONEY)
    sums = rows.groupBy("week_start").agg(
        F.coalesce(F.sum(F.when(F.col("platform") == "meta", spend)), zero).alias("_meta"),
        F.coalesce(F.sum(F.when(F.col("platform") == "google", spend)), zero).alias("_google"),
    )
    total = F.col("_meta") + F.col("_google")
    return sums.select(
        "week_start",
        _as_double("_meta").alias("meta_spend_usd"),
        _as_double("_google").alias("google_spend_usd"),
        _as_double(total).alias("total_spend_usd"),
        safe_divide("_meta", total).alias("meta_share"),
    )


def top_campaigns_by_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-spending campaigns of each month, ties to the lower id.

    ``row_number() <= k`` lets Spark keep only the top rows per month in each
    task before the shuffle.
    """
    rows = fact.where(F.col("date_day").isNotNull() & F.col("campaign_id").isNotNull())
    sums = (
        rows.groupBy(month_start("date_day").alias("month_start"), "campaign_id")
        .agg(_money_sum().alias("_spend"))
        .where(F.col("_spend").isNotNull())
    )
    by_month = Window.partitionBy("month_start").orderBy(F.col("_spend").desc(), F.col("campaign_id").asc())
    ranked = sums.withColumn("rank", F.row_number().over(by_month)).where(F.col("rank") <= k)
    return ranked.select(
        "month_start", F.col("rank").cast("int").alias("rank"), "campaign_id", round_money("_spend").alias("spend_usd")
    )


def placement_performance(stg_meta: DataFrame) -> DataFrame:
    """Delivery and efficiency of social ads per placement and objective."""
    sums = stg_meta.groupBy("placement", "objective").agg(
        F.count("*").alias("ad_rows"),
        F.countDistinct("ad_id").alias("ads"),
        _money_sum().alias("_spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )
    return sums.select(
        "placement",
        "objective",
        "ad_rows",
        "ads",
        _as_double("_spend").alias("spend_usd"),
        "impressions",
        "clicks",
        "conversions",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("_spend", "conversions").alias("cpa_usd"),
    )


def channel_type_performance(stg_google: DataFrame) -> DataFrame:
    """Delivery and efficiency of search campaigns per channel type."""
    sums = stg_google.groupBy("channel_type").agg(
        F.count("*").alias("campaign_days"),
        F.countDistinct("campaign_id").alias("campaigns"),
        _money_sum().alias("_spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )
    return sums.select(
        "channel_type",
        "campaign_days",
        "campaigns",
        _as_double("_spend").alias("spend_usd"),
        "impressions",
        "clicks",
        "conversions",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("_spend", "conversions").alias("cpa_usd"),
    )


# --------------------------------------------------------------------------
# Budget pacing
# --------------------------------------------------------------------------

PACING_TOLERANCE = 0.1


def budget_pacing(fact: DataFrame, dim: DataFrame, as_of=None, tolerance: float = PACING_TOLERANCE) -> DataFrame:
    """Spend to date against the budget share implied by the elapsed part of each flight.

    For every planning row with a positive budget and a valid flight (start on
    or before end), as of ``as_of`` (default: the latest reporting day in the
    fact): ``elapsed_share`` is the part of the flight's days up to and
    including ``as_of``, ``expected_spend_usd`` the budget times that share,
    ``spend_to_date_usd`` the spend booked inside the flight up to ``as_of``,
    and ``pacing_index`` their ratio. A campaign is AHEAD or BEHIND when the
    index is more than ``tolerance`` away from 1, NOT_STARTED before its
    first flight day, otherwise ON_PACE. Planning rows repeating an id repeat.
    """
    if as_of is None:
        as_of = fact.agg(F.max("date_day")).first()[0]
    as_of_day = F.lit(as_of).cast("date")
    flights = (
        dim.where(
            F.col("campaign_id").isNotNull()
            & (F.col("budget_usd") > 0)
            & (F.col("campaign_start_date") <= F.col("campaign_end_date"))
        )
        .groupBy("campaign_id", "budget_usd", "campaign_start_date", "campaign_end_date")
        .agg(F.count("*").alias("_copies"))
    )
    daily = (
        fact.where(F.col("campaign_id").isNotNull() & (F.col("date_day") <= as_of_day))
        .groupBy("campaign_id", "date_day")
        .agg(_money_sum().alias("_day_spend"))
    )
    in_flight = (F.col("date_day") >= F.col("campaign_start_date")) & (F.col("date_day") <= F.col("campaign_end_date"))
    spent = (
        flights.join(daily, "campaign_id", "left")
        .groupBy("campaign_id", "budget_usd", "campaign_start_date", "campaign_end_date", "_copies")
        .agg(F.coalesce(F.sum(F.when(in_flight, F.col("_day_spend"))), F.lit(0).cast(MONEY)).alias("_spend"))
    )
    flight_days = F.date_diff(F.col("campaign_end_date"), F.col("campaign_start_date")) + 1
    elapsed = F.greatest(F.lit(0), F.least(F.date_diff(as_of_day, F.col("campaign_start_date")) + 1, flight_days))
    share = elapsed.cast(T.DoubleType()) / flight_days
    expected = F.col("budget_usd") * share
    index = F.try_divide(_as_double("_spend"), expected)
    status = (
        F.when(elapsed == 0, F.lit("NOT_STARTED"))
        .when(index > 1 + tolerance, F.lit("AHEAD"))
        .when(index < 1 - tolerance, F.lit("BEHIND"))
        .otherwise(F.lit("ON_PACE"))
    )
    out = spent.select(
        "campaign_id",
        "budget_usd",
        "campaign_start_date",
        "campaign_end_date",
        as_of_day.alias("as_of_day"),
        share.alias("elapsed_share"),
        round_money("_spend").alias("spend_to_date_usd"),
        round_half_away(expected, 2).alias("expected_spend_usd"),
        index.alias("pacing_index"),
        status.alias("pacing_status"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    return out.drop("_copy")


def visits_by_window_normalized(visits_fact: DataFrame, shares: DataFrame, window_days: int = 28) -> DataFrame:
    """Weekly visits per region as they would be in one attribution window.

    A market's visits are scaled by its share for ``window_days`` over its share
    for the row's own window. Rows without a window or with a missing or zero
    share can't be scaled and are counted apart.
    """
    known = shares.where(F.col("visit_share") != 0).dropDuplicates(["dma_code", "attribution_window_days"])
    own = known.withColumnRenamed("visit_share", "_own")
    target = known.where(F.col("attribution_window_days") == window_days).select("dma_code", F.col("visit_share").alias("_target"))
    rows = visits_fact.where(F.col("region").isNotNull()).join(own, ["dma_code", "attribution_window_days"], "left").join(target, "dma_code", "left")
    visits = F.coalesce("attributed_visits", F.lit(0))
    scaled = F.when(F.col("attribution_window_days") == window_days, visits.cast("double")).otherwise(visits * F.col("_target") / F.col("_own"))
    return rows.groupBy("region", week_start("date_day").alias("week_start")).agg(
        F.sum(visits).alias("reported_visits"),
        F.coalesce(F.sum(scaled), F.lit(0.0)).alias("normalized_visits"),
        F.coalesce(F.sum(F.when(scaled.isNull(), visits)), F.lit(0)).alias("unscaled_visits"),
    )
