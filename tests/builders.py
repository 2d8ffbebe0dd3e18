"""Small raw tables built row by row for hand-computed cases.

Rows are made up for the tests; unspecified columns take neutral defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adledger import schemas

TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def meta(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        date=dt.date(2026, 3, 2), timestamp_pst=TS, campaign_id=1, campaign_name="C1", adset_id="10", ad_id="100",
        objective="reach", placement="feed", impressions=100, clicks=1, spend_usd=1.0, currency="USD",
        conversions=1.0, conversion_value_usd=1.0,
    )
    names = schemas.META_ADS_DAILY.fieldNames()
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.META_ADS_DAILY)


def google(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        date=dt.date(2026, 3, 2), timestamp_utc=TS, id=2, name="G2", advertising_channel_type="SEARCH",
        impressions=100, clicks=1, cost_micros=1_000_000, conversions=1.0, conversions_value_micros=1_000_000,
        metrics_null=False,
    )
    data = []
    for r in rows:
        v = {**defaults, **r}
        metrics = None if v["metrics_null"] else (
            v["impressions"], v["clicks"], v["cost_micros"], v["conversions"], v["conversions_value_micros"]
        )
        data.append((v["date"], v["timestamp_utc"], (v["id"], v["name"], v["advertising_channel_type"]), metrics))
    return spark.createDataFrame(data, schemas.GOOGLE_ADS_DAILY)


def metadata(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        campaign_id=1, brand="B", product_line="L", region="National",
        campaign_start_date=dt.date(2026, 1, 1), campaign_end_date=dt.date(2026, 12, 31), budget_usd=1000.0,
    )
    names = schemas.CAMPAIGN_METADATA.fieldNames()
    return spark.createDataFrame([tuple({**defaults, **r}[n] for n in names) for r in rows], schemas.CAMPAIGN_METADATA)


def visits(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(date=dt.date(2026, 3, 2), dma_code=501, dma_name="New York", attributed_visits=1, attribution_window_days=7)
    names = schemas.STORE_VISITS.fieldNames()
    return spark.createDataFrame([tuple({**defaults, **r}[n] for n in names) for r in rows], schemas.STORE_VISITS)


def fx(spark: SparkSession, rates: dict[str, float] | None = None) -> DataFrame:
    rates = rates or {"USD": 1.0, "CAD": 0.73, "GBP": 1.27}
    return spark.createDataFrame([(c, r, "test rate") for c, r in rates.items()], schemas.FX_RATES)


def dma_map(spark: SparkSession, rows=((501, "New York", "East"), (803, "Los Angeles", "West"))) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.DMA_REGION_MAP)


def days(start: dt.date, end: dt.date):
    d = start
    while d <= end:
        yield d
        d += dt.timedelta(days=1)
