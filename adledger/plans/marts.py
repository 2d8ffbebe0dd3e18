"""Mart models: the campaign dimension, the two daily facts and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.calendar import month_start, week_start
from adledger.functions.keys import surrogate_key
from adledger.functions.money import MONEY
from adledger.operators.grouping import Order, first_per_group
from adledger.operators.relational import enrich_left, sum_to_grain, union_sources

FACT_GRAIN = ["date_day", "platform", "campaign_id"]
MEASURES = ["impressions", "clicks", "spend_usd", "conversions", "conversion_value_usd"]

FCT_AD_PERFORMANCE_DAILY_COLUMNS = ["ad_performance_sk", *FACT_GRAIN, *MEASURES]

DIM_CAMPAIGN_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "brand",
    "product_line",
    "region",
    "campaign_start_date",
    "campaign_end_date",
    "budget_usd",
    "has_budget",
]

FCT_STORE_VISITS_DAILY_COLUMNS = [
    "date_day",
    "dma_code",
    "dma_name",
    "region",
    "attributed_visits",
    "attribution_window_days",
]

MART_CAMPAIGN_PERFORMANCE_COLUMNS = [
    "date_day",
    "month_start",
    "week_start",
    "platform",
    "campaign_id",
    "campaign_name",
    "brand",
    "product_line",
    "region",
    "budget_usd",
    "has_budget",
    "campaign_start_date",
    "campaign_end_date",
    *MEASURES,
]


def latest_campaign_names(*name_pools: DataFrame) -> DataFrame:
    """Each campaign's most recent name over all pools of (campaign_id, date_day, campaign_name_raw).

    The latest reporting day wins (NULL days lose); on that day the smallest
    name in byte order wins, NULL last. The ad rows are first reduced to the
    latest day of each name, map-side, and only these few rows are ordered.
    """
    pool = name_pools[0]
    for other in name_pools[1:]:
        pool = pool.unionByName(other)
    pool = pool.where(F.col("campaign_id").isNotNull())
    pool = pool.groupBy("campaign_id", "campaign_name_raw").agg(F.max("date_day").alias("date_day"))
    order = [Order("date_day", descending=True), Order("campaign_name_raw")]
    latest = first_per_group(pool, ["campaign_id"], order, ["campaign_id", "campaign_name_raw"])
    return latest.withColumnRenamed("campaign_name_raw", "campaign_name")


def name_pool(staged: DataFrame) -> DataFrame:
    return staged.select("campaign_id", "date_day", "campaign_name_raw")


def dim_campaign(stg_metadata: DataFrame, latest_names: DataFrame) -> DataFrame:
    """Every planning row with its campaign's latest name and a budget flag.

    Metadata drives the dimension: a campaign without ads gets a NULL name, a
    campaign without metadata is absent, and repeated planning rows stay.
    """
    dim = enrich_left(stg_metadata, latest_names, "campaign_id")
    return dim.withColumn("has_budget", F.col("budget_usd").isNotNull()).select(DIM_CAMPAIGN_COLUMNS)


def with_key(df: DataFrame) -> DataFrame:
    """Fact rows with their surrogate key, in the fact's column order."""
    return df.withColumn("ad_performance_sk", surrogate_key("date_day", "platform", "campaign_id")).select(FCT_AD_PERFORMANCE_DAILY_COLUMNS)


def social_daily(stg_meta: DataFrame) -> DataFrame:
    """Social rows summed to day, platform and campaign.

    Spend (already rounded per row) and conversion value are summed as exact
    decimals; conversions as doubles. A map-side partial aggregate collapses
    the rows of very active campaigns before the shuffle.
    """
    measures = {
        "impressions": F.col("impressions"),
        "clicks": F.col("clicks"),
        "spend_usd": F.col("spend_usd").cast(MONEY),
        "conversions": F.col("conversions"),
        "conversion_value_usd": F.col("conversion_value_usd").cast(MONEY),
    }
    daily = sum_to_grain(stg_meta, FACT_GRAIN, measures)
    return daily.withColumns({c: F.col(c).cast(T.DoubleType()) for c in ("spend_usd", "conversion_value_usd")})


def fct_ad_performance_daily(social_staged: DataFrame, stg_google: DataFrame) -> DataFrame:
    """Daily ad fact: social rows summed to the grain, search rows appended as staged.

    Both parts are appended without de-duplication across platforms; the
    surrogate key hashes day, platform and campaign id.
    """
    social = social_daily(social_staged)
    search = stg_google.select(*FACT_GRAIN, *MEASURES)
    return with_key(union_sources(social, search))


def fct_store_visits_daily(stg_visits: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Store visits with the crosswalk region; unmapped or NULL markets keep a NULL region.

    The crosswalk has one row per code, so the left join keeps the visit grain.
    It grows with the number of markets, so no broadcast is forced.
    """
    joined = enrich_left(stg_visits, dma_region_map.select("dma_code", "region"), "dma_code")
    return joined.select(FCT_STORE_VISITS_DAILY_COLUMNS)


def mart_campaign_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Wide analyst table: every fact row with campaign attributes and calendar buckets.

    A fact row without a dimension match appears once with NULL attributes
    (``has_budget`` included); a campaign id repeated in the dimension repeats
    the fact row. The surrogate key is left out.
    """
    wide = enrich_left(fact, dim, "campaign_id")
    wide = wide.withColumn("month_start", month_start("date_day")).withColumn("week_start", week_start("date_day"))
    return wide.select(MART_CAMPAIGN_PERFORMANCE_COLUMNS)


def fact_with_all_versions(latest_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """``latest_fact`` with the spend that ``fact`` has for the same day, platform and campaign."""
    total = fact.select(*(F.col(c).alias(f"_{c}") for c in FACT_GRAIN), F.col("spend_usd").alias("all_versions_spend_usd"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FACT_GRAIN]
    return latest_fact.join(total, same).select(*FCT_AD_PERFORMANCE_DAILY_COLUMNS, "all_versions_spend_usd")
