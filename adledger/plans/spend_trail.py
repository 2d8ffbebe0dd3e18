"""Where spend goes between the feeds and the published tables, and how it changes between refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.calendar import month_start
from adledger.functions.money import MONEY, exact_money, micros_to_units, round_money
from adledger.operators.grouping import first_so_far
from adledger.plans.staging import SEARCH_COPY_ORDER, search_copies, stg_google_ads, stg_meta_ads


def spend_reconciliation(raw_meta: DataFrame, raw_google: DataFrame, fact: DataFrame, wide: DataFrame, dim: DataFrame) -> DataFrame:
    """Delivered spend against the wide table's, per month and platform, with each difference on its own.

    Delivered spend less dropped duplicates, plus the effect of conversion and
    rounding, plus what repeated planning rows add, is the spend of the wide table.
    ``unplanned_spend_usd`` is the fact's spend of campaigns that ``dim`` doesn't
    have. NULL amounts count as 0; days without a date form their own month.
    """
    amounts = ["delivered", "kept", "fact", "wide", "unplanned"]

    def part(df: DataFrame, day: str, platform: Column, rows: int = 0, **given: Column) -> DataFrame:
        values = [given.get(a, F.lit(0)).cast(MONEY).alias(a) for a in amounts]
        return df.select(month_start(day).alias("month_start"), platform.alias("platform"), F.lit(rows).alias("rows"), *values)

    social, search, own = exact_money("spend_usd"), F.lit("google"), F.col("platform")
    planned = dim.select(F.col("campaign_id").alias("_planned")).distinct()
    booked = fact.join(planned, fact["campaign_id"] == F.col("_planned"), "left")
    parts = [
        part(raw_meta, "date", F.lit("meta"), 1, delivered=social, kept=social),
        part(raw_google, "date", search, 1, delivered=micros_to_units("metrics.cost_micros")),
        part(stg_google_ads(raw_google, ["date_day", "campaign_id", "spend_exact"]), "date_day", search, kept=F.col("spend_exact")),
        part(booked, "date_day", own, fact=social, unplanned=F.when(F.col("_planned").isNull(), social)),
        part(wide, "date_day", own, wide=social),
    ]
    every = parts[0]
    for other in parts[1:]:
        every = every.unionByName(other)
    sums = every.groupBy("month_start", "platform").agg(F.sum("rows").alias("delivered_rows"), *(F.coalesce(F.sum(a), F.lit(0).cast(MONEY)).alias(a) for a in amounts))
    return sums.select(
        "month_start",
        "platform",
        "delivered_rows",
        round_money("delivered").alias("delivered_spend"),
        round_money(F.col("delivered") - F.col("kept")).alias("duplicate_spend"),
        round_money(F.col("fact") - F.col("kept")).alias("conversion_effect"),
        round_money("fact").alias("fact_spend_usd"),
        round_money(F.col("wide") - F.col("fact")).alias("repeated_spend_usd"),
        round_money("wide").alias("wide_spend_usd"),
        round_money("unplanned").alias("unplanned_spend_usd"),
    )


def published_spend_changes(raw_meta: DataFrame, raw_google: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Days whose spend a later daily refresh changed, with the platform's total before and after.

    Each refresh sees all rows extracted by its day. Social rows add up, so what
    lands is the change; of repeated search rows the best so far counts, and the
    change is its difference to the best of the refresh before. Windows run over
    one row per day of landing.
    """
    grain = ["platform", "date_day", "campaign_id"]
    social = stg_meta_ads(raw_meta, fx_rates, [*grain, "landed_day", "spend_usd"]).where(F.col("date_day").isNotNull())
    social = social.groupBy(*grain, "landed_day").agg(F.sum(exact_money("spend_usd")).alias("change"))
    best = first_so_far(search_copies(raw_google).where(F.col("date_day").isNotNull()), grain, SEARCH_COPY_ORDER, "landed_day", ["spend_usd"])
    spend = F.coalesce(exact_money("spend_usd"), F.lit(0).cast(MONEY))
    before = F.lag(spend, 1).over(Window.partitionBy(*grain).orderBy("landed_day"))
    search = best.select(*grain, "landed_day", (spend - F.coalesce(before, F.lit(0).cast(MONEY))).alias("change"))
    landed = social.unionByName(search).groupBy("platform", "date_day", "landed_day").agg(F.count_if(F.col("change") != 0).alias("campaigns_changed"), F.coalesce(F.sum("change"), F.lit(0).cast(MONEY)).alias("change"))
    refreshes = Window.partitionBy("platform", "date_day").orderBy("landed_day")
    totals = landed.withColumns({"after": F.sum("change").over(refreshes), "refresh": F.row_number().over(refreshes)})
    return totals.where("refresh > 1 AND campaigns_changed > 0").select(
        F.col("landed_day").alias("refresh_day"),
        "date_day",
        "platform",
        "campaigns_changed",
        round_money(F.col("after") - F.col("change")).alias("spend_before_usd"),
        round_money("after").alias("spend_after_usd"),
    )


def fact_version_history(raw_meta: DataFrame, raw_google: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every version of every daily fact row, with the days on which it was the current one.

    The fact of a past day has all rows extracted by then, so any old report can be
    computed again from the versions valid on its day. Social rows add up as they
    land; of repeated search rows the best so far counts. ``valid_to`` is NULL for
    the latest version. Windows run over one row per fact row and day of landing.
    """
    grain = ["date_day", "platform", "campaign_id"]
    exact = {"impressions": F.col("impressions"), "clicks": F.col("clicks")} | {c: exact_money(c) for c in ("spend_usd", "conversions", "conversion_value_usd")}
    landings = Window.partitionBy(*grain).orderBy("landed_day")
    social = stg_meta_ads(raw_meta, fx_rates, [*grain, "landed_day", *exact])
    social = social.groupBy(*grain, "landed_day").agg(*(F.sum(c).alias(name) for name, c in exact.items()))
    social = social.select(*grain, "landed_day", *(F.sum(name).over(landings).cast(MONEY if name not in ("impressions", "clicks") else "bigint").alias(name) for name in exact))
    search = first_so_far(search_copies(raw_google), grain, SEARCH_COPY_ORDER, "landed_day", list(exact))
    states = social.unionByName(search.select(*grain, "landed_day", *(c.alias(name) for name, c in exact.items())))
    measures = F.struct(*exact)
    versions = states.withColumn("_new", ~measures.eqNullSafe(F.lag(measures).over(landings))).where("_new")
    return versions.select(
        *grain,
        F.col("landed_day").alias("valid_from"),
        F.date_sub(F.lead("landed_day").over(landings), 1).alias("valid_to"),
        "impressions",
        "clicks",
        *(F.col(c).cast("double").alias(c) for c in ("spend_usd", "conversions", "conversion_value_usd")),
    )
