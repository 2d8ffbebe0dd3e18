"""Incremental routes for the daily ad feeds.

* ``append_new_files`` / ``append_new_search_files`` read a landing folder as a
  Structured Streaming file source and append only files not seen before to a
  raw table partitioned by reporting day. The stream's checkpoint records
  which files were processed and the file sink commits each batch atomically,
  so a run that stops half-way is resumed by the next run without loss or
  duplication. ``availableNow`` processes what has landed and stops.
* ``refresh_lookback`` recomputes the daily ad fact for the last few reporting
  days from the rows landed so far, to absorb late rows and restatements.
* ``backfill_stale_days`` repairs the days that rows landing even later left stale.
* ``incremental_daily_refresh`` appends new files, refreshes the lookback days and
  brings dimension and wide table up to date.

The tables are kept in a ``SnapshotStore``: a run writes its days beside the old ones
and shows all of them at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.calendar import extract_date
from adledger.functions.money import exact_money, exact_quantity, round_money
from adledger.plans import marts, staging
from adledger.plans.marts import FACT_GRAIN, FCT_AD_PERFORMANCE_DAILY_COLUMNS
from adledger.schemas import GOOGLE_ADS_DAILY, META_ADS_DAILY
from adledger.session import materialize
from adledger.sources.snapshots import SnapshotStore, Staged, new_build
from adledger.streaming import campaign_names

DEFAULT_AS_OF = dt.date(2026, 7, 3)
DEFAULT_LOOKBACK = 3


MAX_FILES_PER_BATCH = 1000


def _append_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    partition_by: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    # availableNow splits a large backlog into batches of at most
    # ``max_files_per_batch`` files, each committed on its own.
    stream = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing)
        .writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    stream.awaitTermination()
    if stream.exception() is not None:
        raise stream.exception()
    return spark.read.schema(schema).parquet(target).select(schema.fieldNames())


def append_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append newly landed social-platform extract files to the raw table at ``target``.

    Files are taken oldest first; the raw table is partitioned by reporting
    day and keeps every row, repeats and restatements included. Returns the
    raw table with the feed's columns.
    """
    return _append_stream(spark, landing, target, checkpoint, META_ADS_DAILY, "date")


def append_new_search_files(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append newly landed search-platform export files, nested as delivered."""
    return _append_stream(spark, landing, target, checkpoint, GOOGLE_ADS_DAILY, "date")


def _landed_window(raw: DataFrame, ts: str, first_day, as_of: dt.date, lookback: int) -> DataFrame:
    """Rows of reporting days in [first_day, as_of) landed by min(day + lookback, as_of)."""
    day = F.col("date")
    cutoff = F.least(F.date_add(day, lookback), F.lit(as_of))
    rows = raw.where(day.isNotNull() & (day < F.lit(as_of)) & (extract_date(ts) <= cutoff))
    if first_day is not None:
        rows = rows.where(day >= F.lit(first_day))
    return rows


FACT = "fct_ad_performance_daily"


def _window(as_of: dt.date, lookback: int) -> list[dt.date]:
    return [as_of - dt.timedelta(days=n) for n in range(lookback, 0, -1)]


def _stage_lookback(store: SnapshotStore, build: str, raw_meta: DataFrame, raw_google: DataFrame, fx_rates: DataFrame, as_of: dt.date, lookback: int, full_history: bool) -> Staged:
    days = None if full_history else _window(as_of, lookback)
    first_day = days and days[0]
    meta = _landed_window(raw_meta, "timestamp_pst", first_day, as_of, lookback)
    google = _landed_window(raw_google, "timestamp_utc", first_day, as_of, lookback)
    fact = marts.fct_ad_performance_daily(staging.stg_meta_ads(meta, fx_rates), staging.stg_google_ads(google))
    return store.stage(fact.drop("ad_performance_sk"), FACT, build, "date_day", FACT_GRAIN[1:], replaces=days, finish=marts.with_key)


def refresh_lookback(
    spark: SparkSession,
    raw_meta: DataFrame,
    raw_google: DataFrame,
    fx_rates: DataFrame,
    target: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback: int = DEFAULT_LOOKBACK,
    full_history: bool = False,
) -> DataFrame:
    """Replace the fact's days ``as_of - lookback`` .. ``as_of - 1`` in the store at ``target``.

    Each replaced day is computed from the feed rows whose extract date is on
    or before ``as_of``. With ``full_history`` every earlier day is rebuilt as
    well, day ``d`` from the rows landed by ``min(d + lookback, as_of)`` --
    the state a run on every day up to ``as_of`` would have left. Days outside
    the window are untouched; a day of the window that no longer has rows is
    cleared; rerunning for the same day changes nothing. Rows with a NULL
    reporting day never enter the fact.
    """
    store = SnapshotStore(spark, target)
    store.publish({FACT: _stage_lookback(store, new_build(), raw_meta, raw_google, fx_rates, as_of, lookback, full_history)})
    return read_fact(spark, target)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily ad fact with its columns in grain order."""
    return SnapshotStore(spark, target).read(FACT).select(FCT_AD_PERFORMANCE_DAILY_COLUMNS)


def backfill_stale_days(spark: SparkSession, raw_meta: DataFrame, raw_google: DataFrame, fx_rates: DataFrame, target: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bring the stored fact at ``target`` in line with all rows landed by ``as_of``, and report the days that differed.

    A lookback refresh never sees rows that land after its window. Here every day
    before ``as_of`` is computed again, and days on which a fact row is missing or
    has other measures are replaced together. Other days keep their files. Returns
    a row for each replaced day with its stale rows, and rows and spend before and
    after. A second run finds none.
    """
    store = SnapshotStore(spark, target)
    landed = [raw.where((F.col("date") < F.lit(as_of)) & (extract_date(ts) <= F.lit(as_of))) for raw, ts in ((raw_meta, "timestamp_pst"), (raw_google, "timestamp_utc"))]
    complete = materialize(marts.fct_ad_performance_daily(staging.stg_meta_ads(landed[0], fx_rates), staging.stg_google_ads(landed[1])))
    measures = F.struct(exact_money("spend_usd").alias("spend"), "impressions", "clicks", exact_quantity("conversions").alias("conversions"), exact_money("conversion_value_usd").alias("value"))
    sides = store.read(FACT).select(*FACT_GRAIN, measures.alias("before"), F.lit(None).cast(_type(complete, measures)).alias("after"))
    sides = sides.unionByName(complete.select(*FACT_GRAIN, F.lit(None).cast(_type(complete, measures)).alias("before"), measures.alias("after")))
    rows = sides.groupBy(*FACT_GRAIN).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    days = rows.groupBy("date_day").agg(
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("stale_rows"),
        F.count("before").alias("rows_before"),
        F.count("after").alias("rows_after"),
        *(F.coalesce(round_money(F.sum(f"{side}.spend")), F.lit(0.0)).alias(f"spend_{side}_usd") for side in ("before", "after")),
    )
    report = materialize(days.where("stale_rows > 0"))
    stale = [r["date_day"] for r in report.select("date_day").collect()]
    if stale:
        store.publish({FACT: store.stage(complete.where(F.col("date_day").isin(stale)), FACT, new_build(), "date_day", FACT_GRAIN[1:], replaces=stale)})
    return report


def _type(df: DataFrame, c: Column) -> T.DataType:
    return df.select(c.alias("c")).schema["c"].dataType


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def incremental_daily_refresh(
    spark: SparkSession,
    meta_landing: str,
    google_landing: str,
    campaign_metadata: DataFrame,
    fx_rates: DataFrame,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback: int = DEFAULT_LOOKBACK,
    full_history: bool = False,
) -> DataFrame:
    """Append landed ad files, refresh the lookback days of the fact, then dimension and wide table.

    The dimension takes its names from the stored table of latest names, into which
    only new files are merged. If it changed, by a rename for example, the whole wide
    table is rebuilt, so that older rows change too; otherwise only its lookback
    days are. Fact, dimension and wide table are published together: a run that
    stops leaves all three as they were. Returns (table, rows) for the five tables
    it maintains.
    """
    state, store, build = f"{root}/_checkpoints", SnapshotStore(spark, f"{root}/marts"), new_build()
    meta = append_new_files(spark, meta_landing, f"{root}/raw/meta_ads_daily", f"{state}/meta_ads_daily")
    google = append_new_search_files(spark, google_landing, f"{root}/raw/google_ads_daily_nested", f"{state}/google_ads_daily")
    campaign_names.merge_new_files(spark, meta_landing, "meta_ads_daily", store, f"{state}/social_names")
    campaign_names.merge_new_files(spark, google_landing, "google_ads_daily", store, f"{state}/search_names")

    changes = {FACT: _stage_lookback(store, build, meta, google, fx_rates, as_of, lookback, full_history)}
    names = campaign_names.campaign_names(store).drop("latest_day")
    dim = materialize(marts.dim_campaign(staging.stg_campaign_metadata(campaign_metadata), names))
    wide, days = marts.mart_campaign_performance(store.preview(FACT, changes[FACT]), dim), None
    if not full_history and store.has("dim_campaign") and _same_rows(dim, store.read("dim_campaign")):
        days = _window(as_of, lookback)
        wide = wide.where(F.col("date_day").isin(days))
    else:
        changes["dim_campaign"] = store.stage(dim, "dim_campaign", build)
    changes["mart_campaign_performance"] = store.stage(wide, "mart_campaign_performance", build, "date_day", FACT_GRAIN[1:], replaces=days)
    store.publish(changes)
    counts = [("meta_ads_daily", meta.count()), ("google_ads_daily", google.count())]
    counts += [(name, store.read(name).count()) for name in (FACT, "dim_campaign", "mart_campaign_performance")]
    return spark.createDataFrame(counts, "table string, rows bigint")
