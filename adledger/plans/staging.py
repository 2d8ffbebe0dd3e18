"""Staging models: type, clean and standardise each feed.

Staging keeps the feed's grain (the search feed excepted, whose duplicate
exports are reduced to one row per campaign and day) and is never stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.calendar import extract_date
from adledger.functions.money import exact_money, micros_to_units, round_money
from adledger.operators.grouping import Order, first_per_group
from adledger.operators.joins import asof_daily_rate, lookup_rate
from adledger.operators.relational import fill_measures, flatten_struct, normalize_code

STG_META_ADS_COLUMNS = [
    "date_day",
    "platform",
    "campaign_id",
    "campaign_name_raw",
    "adset_id",
    "ad_id",
    "objective",
    "placement",
    "impressions",
    "clicks",
    "reported_currency",
    "spend_local",
    "spend_usd",
    "conversions",
    "conversion_value_usd",
]

STG_GOOGLE_ADS_COLUMNS = [
    "date_day",
    "platform",
    "campaign_id",
    "campaign_name_raw",
    "channel_type",
    "impressions",
    "clicks",
    "spend_usd",
    "conversions",
    "conversion_value_usd",
]


def meta_typed(raw: DataFrame) -> DataFrame:
    """Social feed renamed and cleaned, before currency conversion.

    Objective and currency are upper-cased but not trimmed; a missing currency
    is USD. Only conversions and their value are zero-filled.
    """
    typed = raw.select(
        F.col("date").alias("date_day"),
        F.lit("meta").alias("platform"),
        F.col("campaign_id"),
        F.col("campaign_name").alias("campaign_name_raw"),
        F.col("adset_id"),
        F.col("ad_id"),
        normalize_code("objective").alias("objective"),
        F.col("placement"),
        F.col("impressions"),
        F.col("clicks"),
        normalize_code("currency", default="USD").alias("reported_currency"),
        F.col("spend_usd").alias("spend_local"),
        F.col("conversions"),
        F.col("conversion_value_usd"),
        extract_date("timestamp_pst").alias("landed_day"),
    )
    return fill_measures(typed, ["conversions", "conversion_value_usd"])


def _converted(df: DataFrame, rate: str) -> DataFrame:
    """Spend in USD: local amount times the rate, rounded to cents per row."""
    return df.withColumn("spend_usd", round_money(exact_money("spend_local") * F.col(rate)))


def stg_meta_ads(raw: DataFrame, fx_rates: DataFrame, columns: Sequence[str] = STG_META_ADS_COLUMNS) -> DataFrame:
    """Social-platform rows with spend converted to USD at the static planning rates.

    The rate is matched on the exact upper-cased code, so a code with a
    leading space, or one without a rate (EUR), converts at 1.0. Repeats and
    restatements are kept: this is the feed's grain.
    """
    typed = lookup_rate(meta_typed(raw), fx_rates, "reported_currency", out="_rate")
    return _converted(typed, "_rate").select(*columns)


def convert_currency_daily(raw: DataFrame, fx_rates_daily: DataFrame) -> DataFrame:
    """Social-platform rows converted at the day's rate instead of the static one.

    The rate is the currency's latest published rate on or before the
    reporting day (weekends take Friday's); without one the rate is 1.0.
    """
    typed = asof_daily_rate(meta_typed(raw), fx_rates_daily, "reported_currency", "date_day", out="usd_per_unit")
    out = _converted(typed, "usd_per_unit").withColumn("usd_per_unit", F.col("usd_per_unit").cast(T.DoubleType()))
    cols = STG_META_ADS_COLUMNS[:12] + ["usd_per_unit"] + STG_META_ADS_COLUMNS[12:]
    return out.select(cols)


def google_flat(raw: DataFrame) -> DataFrame:
    """Search feed flattened to staging names, with exact unrounded dollar amounts."""
    flat = flatten_struct(
        raw,
        {
            "date_day": "date",
            "extracted_at": "timestamp_utc",
            "campaign_id": "campaign.id",
            "campaign_name_raw": "campaign.name",
            "channel_type": "campaign.advertising_channel_type",
            "impressions": "metrics.impressions",
            "clicks": "metrics.clicks",
            "cost_micros": "metrics.cost_micros",
            "conversions": "metrics.conversions",
            "conversions_value_micros": "metrics.conversions_value_micros",
        },
    )
    return flat.select(
        "date_day",
        F.lit("google").alias("platform"),
        "campaign_id",
        "campaign_name_raw",
        "channel_type",
        "impressions",
        "clicks",
        micros_to_units("cost_micros").alias("spend_exact"),
        "conversions",
        micros_to_units("conversions_value_micros").alias("value_exact"),
        extract_date("extracted_at").alias("landed_day"),
    )


#: Which copy of a repeated campaign-day is kept.
SEARCH_COPY_ORDER = [
    Order("impressions", descending=True),
    Order("spend_exact", descending=True),
    Order("campaign_name_raw"),
    Order("channel_type"),
    Order("clicks"),
    Order("conversions"),
    Order("conversion_value_usd"),
]


def search_copies(raw: DataFrame) -> DataFrame:
    """All search rows as delivered, repeats included, with amounts also rounded to cents."""
    rounded = {"spend_usd": round_money("spend_exact"), "conversion_value_usd": round_money("value_exact")}
    return google_flat(raw).withColumns(rounded)


def stg_google_ads(raw: DataFrame, columns: Sequence[str] = STG_GOOGLE_ADS_COLUMNS) -> DataFrame:
    """Search rows, one per campaign and day, with micros converted to dollars.

    The export repeats some campaign-days. The kept copy has the most
    impressions, then the highest unrounded spend (NULLs lowest), then the
    smallest remaining values (NULLs last), so the choice does not depend on
    file order. Amounts are rounded to cents after the choice; NULL
    conversions stay NULL.
    """
    # The platform is the same everywhere. As a key it is known without choosing a
    # copy, so that readers of nothing but the grain don't sort and shuffle whole rows.
    return first_per_group(search_copies(raw), ["platform", "campaign_id", "date_day"], SEARCH_COPY_ORDER, columns)


def stg_store_visits(raw: DataFrame) -> DataFrame:
    """Store visits per day and market; the attribution window stays an attribute."""
    return raw.select(
        F.col("date").alias("date_day"),
        "dma_code",
        "dma_name",
        "attributed_visits",
        "attribution_window_days",
    )


def stg_campaign_metadata(raw: DataFrame) -> DataFrame:
    """Campaign planning rows as given; a missing budget stays NULL."""
    return raw.select(
        "campaign_id",
        "brand",
        "product_line",
        "region",
        "campaign_start_date",
        "campaign_end_date",
        "budget_usd",
    )


def latest_versions(raw_meta: DataFrame) -> DataFrame:
    """Social rows of the latest extract day of each grain; identical rows of that day count once.

    A grain is a day, campaign, ad set, ad, objective (in any case) and placement.
    Both steps work on rows dealt by grain, so the feed is shuffled once.
    """
    grain = ["date", "campaign_id", "adset_id", "ad_id", "_objective", "placement"]
    versions = raw_meta.withColumn("_objective", F.upper("objective")).withColumn("_extracted", extract_date("timestamp_pst"))
    latest = versions.withColumn("_latest", F.max("_extracted").over(Window.partitionBy(*grain)))
    return latest.where(F.col("_extracted") == F.col("_latest")).distinct().select(raw_meta.columns)
