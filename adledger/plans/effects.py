"""What advertising brings: store visits by platform and by regional campaign, and ads that wear out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.calendar import week_start
from adledger.functions.money import MONEY, exact_money, safe_divide
from adledger.plans.answers import region_week_spend_exact

REGIONS = ("East", "West")
PLATFORMS = ("meta", "google")


def media_mix_by_region(mart: DataFrame, visits_fact: DataFrame, dma_region_map: DataFrame, decay: float = 0.5) -> DataFrame:
    """Store visits that each platform's spend brings per region, by a least-squares fit over full weeks.

    Spend works on: a week's carried spend is its own plus ``decay`` times that of
    the week before. Visits are fitted to a constant and the carried spend of both
    platforms, so that neither is credited with what the other brings. Regions
    without a unique fit get NULLs.
    """
    rows = visits_fact.where(F.col("region").isNotNull() & F.col("date_day").isNotNull())
    weeks = rows.groupBy("region", week_start("date_day").alias("week_start")).agg(F.coalesce(F.sum("attributed_visits"), F.lit(0)).alias("y"), F.countDistinct("date_day").alias("days"))
    weeks = weeks.where("days = 7").drop("days")
    spend = None
    for platform in PLATFORMS:
        own = region_week_spend_exact(mart.where(F.col("platform") == platform), dma_region_map)
        own = own.select(F.col("region").alias("_region"), F.col("week_start").alias("_week"), F.lit(platform).alias("platform"), F.col("_spend").cast("double").alias("spend"))
        spend = own if spend is None else spend.unionByName(own)
    # one row a region and week on either side, so the pairs are bounded by the calendar
    pairs = weeks.join(spend, (F.col("region") == F.col("_region")) & (F.col("_week") <= F.col("week_start")), "left")
    carried = F.col("spend") * F.pow(F.lit(decay), F.date_diff("week_start", "_week") / 7)
    fitted = pairs.groupBy("region", "week_start", "y").agg(*(F.coalesce(F.sum(F.when(F.col("platform") == p, carried)), F.lit(0.0)).alias(p) for p in PLATFORMS))
    moments = fitted.groupBy("region").agg(
        F.count("*").alias("weeks"),
        F.sum("y").alias("visits"),
        F.var_pop("y").alias("yy"),
        F.covar_pop("meta", "google").alias("mg"),
        *(m for p in PLATFORMS for m in (F.sum(p).alias(f"{p}_spend"), F.var_pop(p).alias(f"{p}_{p}"), F.covar_pop(p, "y").alias(f"{p}_y"))),
    )
    spread = F.col("meta_meta") * F.col("google_google")
    determinant = spread - F.col("mg") ** 2
    unique = (F.col("weeks") >= 3) & (determinant > 1e-12 * spread)

    def effect(own: str, other: str) -> Column:
        return F.when(unique, safe_divide(F.col(f"{own}_y") * F.col(f"{other}_{other}") - F.col(f"{other}_y") * F.col("mg"), determinant))

    effects = moments.withColumns({"a": effect("meta", "google"), "b": effect("google", "meta")})
    explained = safe_divide(F.col("a") * F.col("meta_y") + F.col("b") * F.col("google_y"), "yy")
    by_platform = F.array(*(F.struct(F.lit(p).alias("platform"), F.col(e).alias("effect"), F.col(f"{p}_spend").alias("spend")) for p, e in zip(PLATFORMS, "ab")))
    each = effects.select("region", "weeks", "visits", explained.alias("r_squared"), F.inline(by_platform))
    return each.select("region", "platform", "weeks", (F.col("effect") * 1000).alias("visits_per_1000_usd"), safe_divide(F.col("effect") * F.col("spend"), "visits").alias("visits_share"), "r_squared")


def _visit_series(visits_fact: DataFrame) -> DataFrame:
    """Per region the running sums of visits and of rows over every calendar day from the first, as two arrays."""
    rows = visits_fact.where(F.col("region").isin(*REGIONS) & F.col("date_day").isNotNull() & F.col("attributed_visits").isNotNull())
    daily = rows.groupBy("region", "date_day").agg(F.sum("attributed_visits").alias("visits"), F.count("*").alias("rows"))
    spans = daily.groupBy("region").agg(F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"))
    days = spans.select("region", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("date_day"))
    so_far = Window.partitionBy("region").orderBy("date_day")
    dense = days.join(daily, ["region", "date_day"], "left").fillna(0, ["visits", "rows"])
    running = dense.withColumns({"visits": F.sum("visits").over(so_far), "rows": F.sum("rows").over(so_far)})
    return running.groupBy("region", "first_day").agg(F.sort_array(F.collect_list(F.struct("date_day", "visits", "rows"))).alias("days"))


def regional_visit_lift(metadata: DataFrame, fact: DataFrame, visits_fact: DataFrame) -> DataFrame:
    """Visits in a campaign's region during its flight against as many days before, relative to the other region.

    Means are taken per visits row, so that missing market-days don't count as 0.
    Sums over a flight are differences of running sums, so a campaign costs the same
    however long it ran.
    """
    keys = ["campaign_id", "region", "campaign_start_date", "campaign_end_date"]
    flights = metadata.select(keys).dropna().where(F.col("region").isin(*REGIONS) & (F.col("campaign_start_date") <= F.col("campaign_end_date"))).distinct()
    start, days = F.col("campaign_start_date"), F.date_diff("campaign_end_date", "campaign_start_date") + 1
    series = _visit_series(visits_fact)

    def ratio(side: str) -> Column:
        def mean(after: Column, upto: Column) -> Column:
            def total(day: Column, field: str) -> Column:
                at = F.least(F.date_diff(day, f"{side}_first") + 1, F.size(f"{side}_days"))
                return F.when(at > 0, F.get(f"{side}_days", F.greatest(at, F.lit(1)) - 1)[field]).otherwise(0)

            return safe_divide(total(upto, "visits") - total(after, "visits"), total(upto, "rows") - total(after, "rows"))

        before = F.date_sub(start, 1)
        return safe_divide(mean(before, F.col("campaign_end_date")), mean(F.date_sub(before, days), before))

    other = F.when(F.col("region") == REGIONS[0], REGIONS[1]).otherwise(REGIONS[0])
    both = flights.withColumn("_other", other)
    for side, region in (("own", "region"), ("other", "_other")):
        both = both.join(series.toDF(f"{side}_region", f"{side}_first", f"{side}_days"), F.col(region) == F.col(f"{side}_region"), "left")
    ratios = both.select(*keys, ratio("own").alias("own_ratio"), ratio("other").alias("other_ratio"))

    daily = fact.where(F.col("date_day").isNotNull()).groupBy("campaign_id", "date_day").agg(F.sum(exact_money("spend_usd")).alias("_spend"))
    in_flight = flights.join(daily, "campaign_id").where(F.col("date_day").between(start, F.col("campaign_end_date")))
    spend = in_flight.groupBy(keys).agg(F.sum("_spend").alias("_spend"))
    lift = (safe_divide("own_ratio", "other_ratio") - 1) * 100
    return ratios.join(spend, keys, "left").select(*keys, "own_ratio", "other_ratio", lift.alias("lift_pct"), F.coalesce("_spend", F.lit(0).cast(MONEY)).cast("double").alias("spend_usd"))


def ad_wear_out(stg_meta: DataFrame, days: int = 7) -> DataFrame:
    """Click-through rate of each ad in its latest ``days`` active days against its first, and the spend now at stake.

    Rows are summed to the ad and day first, so the windows see one row a day.
    Ads with fewer than twice ``days`` active days are left out.
    """
    sums = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("impressions", "clicks")} | {"spend": F.coalesce(F.sum(exact_money("spend_usd")), F.lit(0).cast(MONEY))}
    daily = stg_meta.where(F.col("date_day").isNotNull()).groupBy("ad_id", "date_day").agg(*(c.alias(name) for name, c in sums.items())).where("impressions > 0")
    by_ad = Window.partitionBy("ad_id")
    ranked = daily.withColumns({"_first": F.row_number().over(by_ad.orderBy("date_day")), "_last": F.row_number().over(by_ad.orderBy(F.desc("date_day")))})

    def over(rank: str, c: str) -> Column:
        return F.sum(F.when(F.col(rank) <= days, F.col(c)))

    rates = ranked.groupBy("ad_id").agg(
        F.count("*").alias("active_days"),
        safe_divide(over("_first", "clicks"), over("_first", "impressions")).alias("early_ctr"),
        safe_divide(over("_last", "clicks"), over("_last", "impressions")).alias("late_ctr"),
        over("_last", "spend").cast("double").alias("late_spend_usd"),
    )
    change = safe_divide(100 * (F.col("late_ctr") - F.col("early_ctr")), "early_ctr")
    return rates.where(F.col("active_days") >= 2 * days).select("ad_id", "active_days", "early_ctr", "late_ctr", change.alias("ctr_change_pct"), "late_spend_usd")
