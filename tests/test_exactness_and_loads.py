"""Hand-computed cases: ratios on a tie, gaps in a series, instants around a clock change, restatements, strict loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from pyspark.sql import functions as F

from adledger import queries
from adledger.functions.money import round_ratio
from adledger.plans import answers, diagnostics, pipeline, staging
from adledger.schemas import META_ADS_DAILY
from adledger.session import checkpoint_dir
from adledger.sources.readers import load_csv, load_ndjson, read_table


def test_ratio_ties_round_away_from_zero(spark):
    rows = [(2.01, 2.0), (-2.01, 2.0), (1.0, 3.0), (1.0, 0.0), (None, 1.0), (0.0, 5.0)]
    got = spark.createDataFrame(rows, "n double, d double").select(round_ratio("n", "d", 2).alias("r")).collect()
    assert [r.r for r in got] == [1.01, -1.01, 0.33, None, None, 0.0]


def test_correlation_leaves_out_weeks_without_spend(spark, monkeypatch):
    weeks = spark.createDataFrame([("East", 1.0, 10), ("East", 2.0, 20), ("East", 3.0, 30), ("East", None, 900)], "region string, _spend double, weekly_visits long")
    monkeypatch.setattr(answers, "region_week_spend_and_visits", lambda *_: weeks)
    assert answers.spend_visit_correlation(None, None, None).first().pearson_r == pytest.approx(1.0)


def test_instants_in_a_repeated_hour_stay_apart(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.range(2).select(F.timestamp_seconds(F.lit(1762061400) + F.col("id") * 3600).alias("t"))  # 01:30 twice
        row = diagnostics._profile(hours, "x", [("t", "t")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.rows, row.nulls, row.distinct_values) == (2, 0, 2)


def test_only_the_latest_restatement_counts(spark):
    def row(day, spend, ad="1", objective="Sales"):
        return (dt.date(2026, 1, 1), dt.datetime(2026, 1, day, 5), 7, "n", "s", ad, objective, "feed", 1, 1, spend, "USD", None, 0.0)

    rows = [row(2, 10.0), row(3, 4.0), row(3, 4.0), row(3, 5.0, objective="SALES"), row(2, 1.0, ad="2")]
    kept = staging.latest_versions(spark.createDataFrame(rows, META_ADS_DAILY)).select("ad_id", "spend_usd").collect()
    assert sorted(map(tuple, kept)) == [("1", 4.0), ("1", 5.0), ("2", 1.0)]


def test_visits_are_rescaled_to_one_window(spark):
    day = dt.date(2026, 1, 7)
    visits = [(day, 1, 7, 10, "East"), (day, 1, 28, 5, "East"), (day, 2, 7, 3, "East"), (day, 1, None, 2, "East"), (day, 1, 7, None, "East"), (day, 1, 7, 9, None)]
    shares = spark.createDataFrame([(1, 7, 0.5), (1, 7, 0.5), (1, 28, 1.0)], "dma_code long, attribution_window_days long, visit_share double")
    facts = spark.createDataFrame(visits, "date_day date, dma_code long, attribution_window_days long, attributed_visits long, region string")
    assert [tuple(r) for r in answers.visits_by_window_normalized(facts, shares).collect()] == [("East", dt.date(2026, 1, 5), 20, 25.0, 5)]


def test_a_missing_column_fails_the_load(spark, scratch):
    spark.createDataFrame([(dt.date(2026, 1, 1), 5)], "date date, campaign_id long").write.parquet(f"{scratch}/meta_ads_daily")
    with pytest.raises(ValueError, match="spend_usd"):
        pipeline.read_feed(spark, f"file://{scratch}", "meta_ads_daily")


def test_a_missing_nested_field_fails_the_load(spark, scratch):
    nested = "date date, timestamp_utc timestamp, campaign struct<id: bigint, name: string, advertising_channel_type: string>, metrics struct<clicks: bigint>"
    spark.createDataFrame([(None, None, (1, "n", "c"), (5,))], nested).write.parquet(f"{scratch}/google_ads_daily")
    with pytest.raises(ValueError, match="metrics.cost_micros"):
        pipeline.read_feed(spark, scratch, "google_ads_daily")
    with open(f"{scratch}/google_ads_daily.json", "w") as f:
        f.write('{"date": null, "timestamp_utc": null, "campaign": {"id": 1, "name": "n", "advertising_channel_type": null}, "metrics": {"clicks": 5}}\n')
    with pytest.raises(ValueError, match="metrics.cost_micros"):
        pipeline.read_feed(spark, scratch, "google_ads_daily", "json")
    with open(f"{scratch}/visits.json", "w") as f:
        f.write('{"dma_code": 5, "dma_name": null}\n')
    schema = spark.createDataFrame([], "dma_code bigint, dma_name string").schema
    assert load_ndjson(spark, f"{scratch}/visits.json", schema).collect() == load_ndjson(spark, f"{scratch}/visits.json").collect()


def test_growth_on_a_tie_rounds_away_from_zero(spark):
    monday = dt.date(2026, 3, 2)
    weeks = [(1, "n", monday, 7, 8.0), (1, "n", monday + dt.timedelta(7), 7, 10.26)]  # 28.25 % exactly
    weekly = spark.createDataFrame(weeks, "campaign_id long, campaign_name string, week_start date, days long, spend double")
    weekly = weekly.select("*", (F.col("days") >= 7).alias("full"), F.col("spend").cast("decimal(24,6)").alias("_spend"))
    assert [r.wow_growth_pct for r in answers.top_wow_growth(weekly, weekly.select("week_start")).collect()] == [28.3]


def test_json_numbers_may_be_quoted_but_must_be_numbers(spark, scratch):
    schema = spark.createDataFrame([], "a struct<id: bigint>").schema
    with open(f"{scratch}/good.json", "w") as f:
        f.write('{"a": {"id": "12"}}\n{"a": {"id": 13}}\n')
    with open(f"{scratch}/bad.json", "w") as f:
        f.write('{"a": {"id": "twelve"}}\n')  # made-up bad value
    assert [r.a.id for r in load_ndjson(spark, f"{scratch}/good.json", schema).collect()] == [12, 13]
    with pytest.raises(Exception, match="twelve"):
        load_ndjson(spark, f"{scratch}/bad.json", schema).collect()


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_dir(spark) for _ in range(50)}) == 1


def test_building_staging_starts_no_job(spark, sf0001):
    spark.sparkContext.setJobGroup("staging", "")
    queries.stg_meta_ads(spark, sf0001)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("staging")
    spark.sparkContext.setJobGroup("", "")
    assert len(started) == 0


def test_failing_full_build_leaves_published_marts(spark, sf0001, scratch):
    pipeline.seed_lookups(spark, sf0001, scratch)
    pipeline.daily_refresh(spark, sf0001, scratch)
    before = pipeline.published_version(spark, scratch)
    with pytest.raises(pipeline.BuildFailed):
        pipeline.full_build(spark, sf0001, sf0001, scratch)
    assert pipeline.published_version(spark, scratch) == before
    assert spark.table("staging_stg_meta_ads").count() == read_table(spark, sf0001, "meta_ads_daily").count()


def test_a_large_csv_file_is_shared_by_many_tasks(spark, scratch):
    schema = T.StructType.fromDDL("a string, b bigint")
    kept_whole = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = [(f'made up, "{i}"' if i % 2 else None, i) for i in range(20_000)]
    spark.createDataFrame(rows, schema).coalesce(1).write.csv(f"{scratch}/t.csv", **kept_whole)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = load_csv(spark, f"{scratch}/t.csv", schema)
        assert read.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == rows
        # A file with a line break in a field stays whole, the other is still shared.
        odd = [("two\nlines, \"both\"\n", -1), (" \r ", -2), ("", -3)]
        spark.createDataFrame(odd, schema).coalesce(1).write.mode("append").csv(f"{scratch}/t.csv", **kept_whole)
        read = load_csv(spark, f"{scratch}/t.csv", schema)
        assert read.rdd.getNumPartitions() > 4
        kept = {r["b"]: r["a"] for r in read.collect()}
        assert len(kept) == 20_003 and kept[-1] == odd[0][0] and kept[-3] == "" and kept[0] is None
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
