"""Tables that are switched together, names kept as state, rows set aside, late days repaired, and old versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adledger.functions.calendar import extract_date
from adledger.plans import marts, pipeline, spend_trail, staging
from adledger.sources.sinks import overwrite_table, write_partitioned
from adledger.sources.snapshots import SnapshotStore
from adledger.streaming import campaign_names, incremental
from tests import builders


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, 5)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_days_change_together_and_earlier_states_stay(spark, scratch):
    store = SnapshotStore(spark, scratch)
    def frame(*rows):
        return spark.createDataFrame(rows, "d date, n long")

    first = store.publish({"t": store.stage(frame((day(1), 1), (day(2), 2), (None, 0)), "t", "a", "d"), "whole": store.stage(frame((day(1), 1)), "whole", "a")})
    change = store.stage(frame((day(2), 20), (day(3), 30)), "t", "b", "d", replaces=[day(1), day(2), day(3)])
    assert rows_of(store.read("t")) == [(None, 0), (day(1), 1), (day(2), 2)]  # the change isn't published yet
    after = [(None, 0), (day(2), 20), (day(3), 30)]
    assert rows_of(store.preview("t", change)) == after
    store.publish({"t": change})
    assert rows_of(store.read("t")) == after and store.read("whole").count() == 1
    assert store.read("t", first).count() == 3
    store.restore(first)
    assert store.folders("t") == store.folders("t", first)
    store.publish({"t": store.stage(frame().limit(0), "t", "c", "d")})
    assert store.read("t").columns == ["d", "n"] and store.read("t").count() == 0


def write_feeds(folder, meta, google, visits, metadata):
    for name, df in (("meta_ads_daily", meta), ("google_ads_daily", google), ("store_visits", visits), ("campaign_metadata", metadata)):
        overwrite_table(df, f"{folder}/{name}")


def test_a_broken_delivery_changes_no_raw_table(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/warehouse"
    write_feeds(landing, builders.meta(spark, {}), builders.google(spark, {}), builders.visits(spark, {}), builders.metadata(spark, {}))
    pipeline.load_raw(spark, landing, root)
    first = pipeline.raw_store(spark, root).latest()
    overwrite_table(builders.meta(spark, {}, {}), f"{landing}/meta_ads_daily")
    with open(f"{landing}/store_visits.csv", "w") as file:
        file.write("date,dma_code,dma_name,attributed_visits,attribution_window_days\n2026-03-02,501,New York,many,7\n")  # made-up bad value
    with pytest.raises(Exception, match="many"):
        pipeline.load_raw(spark, landing, root, {"store_visits": "csv"})
    assert [pipeline.raw_store(spark, root).read(t).count() for t in pipeline.RAW_TABLES] == [1] * 5
    pipeline.load_raw(spark, landing, root)
    assert pipeline.raw_store(spark, root).read("meta_ads_daily").count() == spark.table("raw_meta_ads_daily").count() == 2
    pipeline.restore_raw(spark, root, first)
    assert pipeline.raw_store(spark, root).read("meta_ads_daily").count() == spark.table("raw_meta_ads_daily").count() == 1


@pytest.fixture
def feeds(spark):
    """Random rows of both platforms that land late, repeat and are renamed."""
    pick = random.Random(2)
    names = ["b", "B", "á", None, " x "]

    def row(n):
        return {"date": pick.choice([None, *map(day, range(1, 7))]), "at": at(pick.randint(6, 14)), "name": pick.choice(names), "id": pick.choice([1, 2, 3, None]), "impressions": pick.choice([5, 5, 9, None]), "clicks": n % 3}

    rows = [row(n) for n in range(120)]
    meta = builders.meta(spark, *({"timestamp_pst": r["at"], "campaign_name": r["name"], "campaign_id": r["id"], "spend_usd": pick.choice([None, 1.25, 0.1])} | {k: r[k] for k in ("date", "impressions", "clicks")} for r in rows[:60]))
    google = builders.google(spark, *({"timestamp_utc": r["at"], "conversions": pick.choice([None, 0.5])} | {k: r[k] for k in ("date", "name", "id", "impressions", "clicks")} for r in rows[60:]))
    return meta, google


def test_merged_names_equal_a_full_scan(spark, scratch, feeds):
    store = SnapshotStore(spark, f"{scratch}/marts")
    pools = [marts.name_pool(staging.meta_typed(feeds[0])), marts.name_pool(staging.stg_google_ads(feeds[1]))]
    for name, feed, late_first in (("google_ads_daily", feeds[1].withColumnRenamed("timestamp_utc", "ts"), True), ("meta_ads_daily", feeds[0].withColumnRenamed("timestamp_pst", "ts"), False)):
        own = "timestamp_utc" if name == "google_ads_daily" else "timestamp_pst"
        parts = [feed.where(F.col("ts") > F.lit(at(10))), feed.where(F.col("ts") <= F.lit(at(10))), feed.where(F.col("ts") > F.lit(at(13)))]
        for part in parts if late_first else parts[::-1]:
            part.withColumnRenamed("ts", own).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            campaign_names.merge_new_files(spark, f"{scratch}/{name}", name, store, f"{scratch}/_{name}")
    done = store.latest()
    campaign_names.merge_new_files(spark, f"{scratch}/meta_ads_daily", "meta_ads_daily", store, f"{scratch}/_meta_ads_daily")
    assert store.latest() == done  # nothing new has landed
    assert rows_of(campaign_names.campaign_names(store).select("campaign_id", "campaign_name")) == rows_of(marts.latest_campaign_names(*pools))


def test_late_days_are_repaired_once(spark, scratch, feeds):
    fx = builders.fx(spark)
    incremental.refresh_lookback(spark, *feeds, fx, scratch, day(12), 3, full_history=True)
    before = SnapshotStore(spark, scratch).folders(incremental.FACT)
    report = {r.date_day: r for r in incremental.backfill_stale_days(spark, *feeds, fx, scratch, day(12)).collect()}
    after = SnapshotStore(spark, scratch).folders(incremental.FACT)
    assert report and {p for p in after if before.get(p) != after[p]} == {f"date_day={d}" for d in report}
    landed = [f.where((F.col("date") < F.lit(day(12))) & (extract_date(ts) <= F.lit(day(12)))) for f, ts in zip(feeds, ("timestamp_pst", "timestamp_utc"))]
    whole = marts.fct_ad_performance_daily(staging.stg_meta_ads(landed[0], fx), staging.stg_google_ads(landed[1]))
    assert rows_of(incremental.read_fact(spark, scratch)) == rows_of(whole)
    assert sum(r.rows_after for r in report.values()) == whole.where(F.col("date_day").isin(list(report))).count()
    assert incremental.backfill_stale_days(spark, *feeds, fx, scratch, day(12)).count() == 0


def test_versions_give_back_the_fact_of_any_day(spark, feeds):
    fx = builders.fx(spark)
    versions = spend_trail.fact_version_history(*feeds, fx).cache()
    columns = [*marts.FACT_GRAIN, *marts.MEASURES]
    for known in (5, 6, 9, 13, 30):
        landed = [f.where(extract_date(ts) <= F.lit(day(known))) for f, ts in zip(feeds, ("timestamp_pst", "timestamp_utc"))]
        fact = marts.fct_ad_performance_daily(staging.stg_meta_ads(landed[0], fx), staging.stg_google_ads(landed[1]))
        valid = versions.where((F.col("valid_from") <= F.lit(day(known))) & (F.coalesce("valid_to", F.lit(day(31))) >= F.lit(day(known))))
        assert rows_of(valid.select(columns)) == rows_of(fact.select(columns))
    assert versions.where("valid_to < valid_from").count() == 0


def test_rows_are_computed_once_when_laid_out_by_day(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def noted(n):
        seen.add(1)
        return n

    rows = spark.range(60).select((F.col("id") % 3).alias("d"), F.udf(noted, "long").asNondeterministic()("id").alias("n"))
    write_partitioned(rows, f"{scratch}/once", "d", ["n"], finish=lambda df: df.withColumn("twice", F.col("n") * 2))
    assert seen.value == 60
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/once").select("d", "n", "twice").collect())) == sorted((n % 3, n, n * 2) for n in range(60))
