"""Behaviour of the jobs that write: replacement, publishing, gating and incremental runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger.plans import pipeline
from adledger.sources.readers import read_table
from adledger.streaming import incremental
from tests import builders as b


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_load_raw_replaces_tables_and_rerun_leaves_same_state(spark, sf0001, scratch):
    first = _rows(pipeline.load_raw(spark, sf0001, scratch), "table", "rows")
    second = _rows(pipeline.load_raw(spark, sf0001, scratch), "table", "rows")
    assert first == second
    flat = pipeline.raw_store(spark, scratch).read("google_ads_daily")
    assert flat.columns == [
        "date", "timestamp_utc", "campaign_id", "campaign_name", "advertising_channel_type",
        "impressions", "clicks", "cost_micros", "conversions", "conversions_value_micros",
    ]


def test_load_raw_fails_on_a_value_that_does_not_fit(spark, scratch):
    landing = f"{scratch}/landing"
    # made-up extract whose impressions column is text
    bad = spark.createDataFrame([("2026-03-02", "lots")], "date string, impressions string")
    bad.write.parquet(f"{landing}/meta_ads_daily.parquet")
    with pytest.raises(Exception):
        pipeline.read_feed(spark, landing, "meta_ads_daily").collect()


def test_csv_feed_is_read_strictly(spark, scratch):
    path = f"{scratch}/store_visits.csv"
    with open(path, "w") as f:
        f.write("date,dma_code,dma_name,attributed_visits,attribution_window_days\n")
        f.write('2026-03-02,501,"New York, NY",12,7\n')
        f.write("2026-03-03,501,New York,not-a-number,7\n")  # made-up bad row
    with pytest.raises(Exception):
        pipeline.read_feed(spark, scratch, "store_visits", "csv").collect()


def test_daily_refresh_twice_gives_the_same_tables(spark, sf0001, scratch):
    pipeline.seed_lookups(spark, sf0001, scratch).collect()
    first = _rows(pipeline.daily_refresh(spark, sf0001, scratch), "table", "rows")
    v1 = pipeline.published_version(spark, scratch)
    fact1 = pipeline.published_marts(spark, scratch)["fct_ad_performance_daily"]
    snapshot = _rows(fact1, "ad_performance_sk", "spend_usd")
    second = _rows(pipeline.daily_refresh(spark, sf0001, scratch), "table", "rows")
    assert first == second and pipeline.published_version(spark, scratch) != v1
    again = _rows(pipeline.published_marts(spark, scratch)["fct_ad_performance_daily"], "ad_performance_sk", "spend_usd")
    assert again == snapshot


def _fact_days(spark, path):
    return {r["date_day"]: r["n"] for r in incremental.read_fact(spark, path).groupBy("date_day").agg(F.count("*").alias("n")).collect()}


def test_lookback_refresh_replaces_window_clears_empty_days_and_is_idempotent(spark, scratch):
    fx = b.fx(spark)
    def day(n):
        return dt.date(2026, 3, n)

    def ts(n):
        return dt.datetime(2026, 3, n, 9, 0)

    meta = b.meta(
        spark,
        {"date": day(1), "timestamp_pst": ts(2), "campaign_id": 1},
        {"date": day(5), "timestamp_pst": ts(6), "campaign_id": 1},
        {"date": day(6), "timestamp_pst": ts(7), "campaign_id": 1},
        {"date": day(6), "timestamp_pst": ts(9), "campaign_id": 2},
    )
    google = b.google(spark, {"date": day(6), "timestamp_utc": ts(7), "id": 3})
    target = f"{scratch}/fact"
    incremental.refresh_lookback(spark, meta, google, fx, target, day(8), 3, full_history=True)
    assert _fact_days(spark, target) == {day(1): 1, day(5): 1, day(6): 2}
    # a restatement removes day 5's only row: the run of day 8 (window 5..7) clears that day
    meta2 = meta.where(F.col("date") != F.lit(day(5)))
    incremental.refresh_lookback(spark, meta2, google, fx, target, day(8), 3)
    assert _fact_days(spark, target) == {day(1): 1, day(6): 2}
    # the run of day 9 (window 6..8) counts the row for day 6 that landed on day 9
    incremental.refresh_lookback(spark, meta2, google, fx, target, day(9), 3)
    after = _fact_days(spark, target)
    assert after == {day(1): 1, day(6): 3}
    incremental.refresh_lookback(spark, meta2, google, fx, target, day(9), 3)
    assert _fact_days(spark, target) == after
    # day 1 lies outside every later window and keeps its row even when the feed loses it
    incremental.refresh_lookback(spark, meta2.where(F.col("date") != F.lit(day(1))), google, fx, target, day(9), 3)
    assert _fact_days(spark, target) == after


def test_append_new_files_restarts_without_loss_or_duplication(spark, scratch):
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    batch1 = b.meta(spark, {"ad_id": "1", "date": dt.date(2026, 3, 1)}, {"ad_id": "1", "date": dt.date(2026, 3, 1)})
    batch2 = b.meta(spark, {"ad_id": "2", "date": dt.date(2026, 3, 2)}, {"ad_id": "3", "date": None})
    batch1.write.mode("append").parquet(landing)
    incremental.append_new_files(spark, landing, target, checkpoint)
    assert incremental.append_new_files(spark, landing, target, checkpoint).count() == 2
    batch2.write.mode("append").parquet(landing)
    out = incremental.append_new_files(spark, landing, target, checkpoint)
    assert sorted((r["ad_id"], r["date"]) for r in out.collect()) == [
        ("1", dt.date(2026, 3, 1)), ("1", dt.date(2026, 3, 1)), ("2", dt.date(2026, 3, 2)), ("3", None)
    ]
    assert incremental.append_new_files(spark, landing, target, checkpoint).count() == 4


def test_append_new_search_files_keeps_nesting_and_null_metrics(spark, scratch):
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    b.google(spark, {"id": 1}, {"id": 1, "metrics_null": True}).write.parquet(landing)
    out = incremental.append_new_search_files(spark, landing, target, checkpoint)
    assert out.schema == read_table.__globals__["ALL_TABLES"]["google_ads_daily"]
    assert out.where(F.col("metrics").isNull()).count() == 1 and out.count() == 2


def test_views_reflect_the_latest_load_after_each_publication(spark, sf0001, sf001, scratch):
    pipeline.seed_lookups(spark, sf0001, scratch).collect()
    pipeline.daily_refresh(spark, sf0001, scratch)
    small = spark.table("raw_meta_ads_daily").count()
    assert spark.table("staging_stg_meta_ads").count() == small
    assert spark.table("marts_q4_budget_overspend_flags").count() == spark.table("marts_dim_campaign").count()
    pipeline.daily_refresh(spark, sf001, scratch)
    assert spark.table("raw_meta_ads_daily").count() == read_table(spark, sf001, "meta_ads_daily").count() != small
    assert spark.table("staging_stg_meta_ads").count() == spark.table("raw_meta_ads_daily").count()
