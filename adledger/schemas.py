"""Declared schemas of the raw feeds and lookups.

Every feed is read with its schema rather than an inferred one, so a file whose
columns do not fit fails the load instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

META_ADS_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("timestamp_pst", T.TimestampType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("adset_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("objective", T.StringType()),
        T.StructField("placement", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("spend_usd", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("conversion_value_usd", T.DoubleType()),
    ]
)

GOOGLE_CAMPAIGN = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("advertising_channel_type", T.StringType()),
    ]
)

GOOGLE_METRICS = T.StructType(
    [
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost_micros", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("conversions_value_micros", T.LongType()),
    ]
)

GOOGLE_ADS_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("campaign", GOOGLE_CAMPAIGN),
        T.StructField("metrics", GOOGLE_METRICS),
    ]
)

# The search feed after its structs are lifted to top-level columns.
GOOGLE_ADS_DAILY_FLAT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("advertising_channel_type", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost_micros", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("conversions_value_micros", T.LongType()),
    ]
)

STORE_VISITS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dma_code", T.LongType()),
        T.StructField("dma_name", T.StringType()),
        T.StructField("attributed_visits", T.LongType()),
        T.StructField("attribution_window_days", T.LongType()),
    ]
)

CAMPAIGN_METADATA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("campaign_start_date", T.DateType()),
        T.StructField("campaign_end_date", T.DateType()),
        T.StructField("budget_usd", T.DoubleType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("usd_per_unit", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

FX_RATES_DAILY = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("usd_per_unit", T.DoubleType()),
    ]
)

DMA_REGION_MAP = T.StructType(
    [
        T.StructField("dma_code", T.LongType()),
        T.StructField("dma_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Name of each raw input and its declared schema.
FEEDS = {
    "meta_ads_daily": META_ADS_DAILY,
    "google_ads_daily": GOOGLE_ADS_DAILY,
    "store_visits": STORE_VISITS,
    "campaign_metadata": CAMPAIGN_METADATA,
}

LOOKUPS = {
    "fx_rates": FX_RATES,
    "fx_rates_daily": FX_RATES_DAILY,
    "dma_region_map": DMA_REGION_MAP,
}

ALL_TABLES = {**FEEDS, **LOOKUPS}
