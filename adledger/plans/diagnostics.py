"""Feed diagnostics: what the cleaning steps absorb, measured on the raw feeds.

These tables explain the staging rules to the people who own the feeds:
duplicate exports, restated rows, currency codes without a rate, renamed
campaigns, missing market-days, NULL rates and landing delays. Each is a
grouped aggregate; where a whole-row comparison is needed the rows are first
collapsed to distinct rows with a count, so NULLs compare as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adledger.functions.calendar import extract_date
from adledger.functions.money import MONEY, exact_money, round_money
from adledger.operators.grouping import deal_rows
from adledger.operators.joins import lookup_rate
from adledger.plans.staging import meta_typed


def google_duplicate_groups(raw_google: DataFrame) -> DataFrame:
    """Campaign-days the search export delivered more than once, and how the copies differ."""
    distinct_rows = deal_rows(raw_google, "date", "campaign.id").groupBy("date", "timestamp_utc", "campaign", "metrics").agg(F.count("*").alias("_n"))
    groups = distinct_rows.groupBy(F.col("campaign.id").alias("campaign_id"), F.col("date").alias("date_day")).agg(
        F.sum("_n").alias("copies"),
        F.count("*").alias("_distinct_rows"),
        F.countDistinct("metrics.cost_micros").alias("distinct_cost"),
        F.countDistinct("metrics.conversions").alias("distinct_conversions"),
        F.min("metrics.impressions").alias("min_impressions"),
        F.max("metrics.impressions").alias("max_impressions"),
    )
    return groups.where(F.col("copies") > 1).select(
        "campaign_id",
        "date_day",
        "copies",
        "distinct_cost",
        "distinct_conversions",
        "min_impressions",
        "max_impressions",
        (F.col("copies") - F.col("_distinct_rows")).alias("exact_copies"),
    )


def meta_exact_duplicates(raw_meta: DataFrame) -> DataFrame:
    """Social rows delivered more than once with identical values in every column."""
    return deal_rows(raw_meta, *raw_meta.columns).groupBy(*raw_meta.columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


META_GRAIN = ["date", "campaign_id", "adset_id", "ad_id", "objective", "placement"]


def meta_restatements(raw_meta: DataFrame) -> DataFrame:
    """Social grains reported in more than one version, with total and latest spend.

    The fact sums every version (``spend_total``); ``spend_latest`` is the
    spend of the newest extract, ties to the larger spend.
    """
    # one shuffle by grain serves both aggregates
    by_grain = deal_rows(raw_meta, *META_GRAIN)
    distinct_rows = by_grain.groupBy(*raw_meta.columns).agg(F.count("*").alias("_n"))
    latest = F.max(F.struct("timestamp_pst", "spend_usd"))
    grains = distinct_rows.groupBy(*META_GRAIN).agg(
        F.count("*").alias("versions"),
        F.sum("_n").alias("rows"),
        F.min("timestamp_pst").alias("first_extract"),
        F.max("timestamp_pst").alias("last_extract"),
        F.sum(exact_money("spend_usd") * F.col("_n")).cast(T.DoubleType()).alias("spend_total"),
        latest.getField("spend_usd").alias("spend_latest"),
    )
    return grains.where(F.col("versions") >= 2)


def currency_mix(raw_meta: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Social spend per raw currency code, and whether the code finds a static rate."""
    rows = raw_meta.select(
        "currency",
        F.coalesce(F.upper("currency"), F.lit("USD")).alias("reported_currency"),
        F.col("spend_usd").alias("spend_local"),
    )
    rows = lookup_rate(rows, fx_rates, "reported_currency", out="_rate", matched="_matched")
    converted = F.round(exact_money("spend_local") * F.col("_rate"), 2)
    return rows.groupBy("currency", "reported_currency").agg(
        F.max("_matched").alias("matched"),
        F.count("*").alias("rows"),
        F.sum(exact_money("spend_local")).cast(T.DoubleType()).alias("spend_local"),
        F.sum(converted).cast(T.DoubleType()).alias("spend_usd"),
    )


def _name_pool(raw_meta: DataFrame, stg_google: DataFrame) -> DataFrame:
    meta = meta_typed(raw_meta).select("campaign_id", "platform", "date_day", "campaign_name_raw")
    return meta.unionByName(stg_google.select("campaign_id", "platform", "date_day", "campaign_name_raw"))


def campaign_name_history(raw_meta: DataFrame, stg_google: DataFrame) -> DataFrame:
    """Every name a renamed campaign carried on each platform, and the days it was used."""
    pool = _name_pool(raw_meta, stg_google).where(F.col("campaign_id").isNotNull())
    names = pool.groupBy("campaign_id", "platform", "campaign_name_raw").agg(
        F.count("*").alias("rows"), F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day")
    )
    renamed = (
        names.groupBy("campaign_id")
        .agg(F.countDistinct("campaign_name_raw").alias("_names"))
        .where(F.col("_names") >= 2)
        .select("campaign_id")
    )
    return names.join(renamed, "campaign_id", "left_semi")


def latest_name_conflicts(raw_meta: DataFrame, stg_google: DataFrame) -> DataFrame:
    """Campaigns whose most recent day carries several names, and the name the dimension picks.

    The pool is first reduced to distinct (campaign, day, name), so the
    per-campaign steps see at most a few rows per calendar day.
    """
    pool = _name_pool(raw_meta, stg_google).where(F.col("campaign_id").isNotNull())
    names_by_day = pool.select("campaign_id", "date_day", "campaign_name_raw").distinct()
    latest = names_by_day.groupBy("campaign_id").agg(F.max("date_day").alias("latest_day"))
    on_latest = names_by_day.join(
        latest.withColumnRenamed("campaign_id", "_cid"),
        (F.col("campaign_id") == F.col("_cid")) & F.col("date_day").eqNullSafe(F.col("latest_day")),
    )
    out = on_latest.groupBy("campaign_id", "latest_day").agg(
        F.count("*").alias("candidates"), F.min("campaign_name_raw").alias("chosen_name")
    )
    return out.where(F.col("candidates") >= 2)


def unmapped_dmas(raw_visits: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Markets in the visits feed that the crosswalk does not know, and the visits they carry."""
    codes = dma_region_map.select(F.col("dma_code").alias("_code"))
    unmapped = raw_visits.join(codes, F.col("dma_code") == F.col("_code"), "left_anti")
    return unmapped.groupBy("dma_code").agg(
        F.count("*").alias("rows"),
        F.sum("attributed_visits").alias("visits"),
        F.countDistinct("dma_name").alias("names"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def visit_day_gaps(raw_visits: DataFrame) -> DataFrame:
    """Per market, the reporting days missing between its first and last day and the longest gap.

    The window runs over one row per market and day, so its partitions are
    bounded by the calendar.
    """
    days = raw_visits.where(F.col("dma_code").isNotNull() & F.col("date").isNotNull()).select("dma_code", "date").distinct()
    by_market = Window.partitionBy("dma_code").orderBy("date")
    gaps = days.withColumn("_gap", F.date_diff(F.col("date"), F.lag("date").over(by_market)) - 1)
    out = gaps.groupBy("dma_code").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("*").alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    missing = (F.date_diff(F.col("last_day"), F.col("first_day")) + 1 - F.col("days_present")).cast("bigint")
    return out.select("dma_code", "first_day", "last_day", "days_present", missing.alias("missing_days"), "longest_gap")


def _typed_value(df: DataFrame, path: str) -> Column:
    """A value of any column as (whole, real, text), of which at most one is filled."""
    value, kind = F.col(path), df.select(F.col(path).alias("c")).schema["c"].dataType
    whole, real, text = F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(kind, T.TimestampType):
        whole = F.unix_micros(value)
    elif isinstance(kind, T.DateType):
        whole = F.unix_date(value).cast("bigint")
    elif isinstance(kind, T.IntegralType):
        whole = value.cast("bigint")
    elif isinstance(kind, T.FractionalType):
        real = value.cast("double")
    else:
        text = F.to_json(value) if isinstance(kind, T.StructType) else value.cast("string")
    return F.struct(whole.alias("whole"), real.alias("real"), text.alias("text"))


def _profile(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Row, NULL and distinct counts of each (label, column path), from one read of the table.

    Every row gives one (column, value) pair for each column. Equal pairs are
    counted map-side first, so a frequent value costs no more than a rare one, and
    the three figures follow from these counts.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("at"), _typed_value(df, path).alias("value")) for i, (_, path) in enumerate(columns)))
    values = df.select(F.inline(pairs)).groupBy("at", "value.whole", "value.real", "value.text").agg(F.count("*").alias("n"))
    filled = F.col("whole").isNotNull() | F.col("real").isNotNull() | F.col("text").isNotNull()
    figures = values.groupBy("at").agg(F.sum("n").alias("rows"), F.sum(F.when(~filled, F.col("n"))).alias("nulls"), F.count_if(filled).alias("distinct_values"))
    labels = df.sparkSession.createDataFrame([(i, table, label) for i, (label, _) in enumerate(columns)], "at int, table string, column string")
    return labels.join(figures, "at", "left").fillna(0).select("table", "column", "rows", "nulls", "distinct_values")


def feed_null_profile(raw_meta: DataFrame, raw_google: DataFrame, raw_visits: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Row, NULL and distinct-value counts for every column of the four feeds, nested fields included."""
    google_columns = [(c, c) for c in raw_google.columns]
    for struct_name in ("campaign", "metrics"):
        fields = raw_google.schema[struct_name].dataType.fieldNames()
        google_columns += [(f"{struct_name}.{f}", f"{struct_name}.{f}") for f in fields]
    parts = [
        _profile(raw_meta, "meta_ads_daily", [(c, c) for c in raw_meta.columns]),
        _profile(raw_google, "google_ads_daily", google_columns),
        _profile(raw_visits, "store_visits", [(c, c) for c in raw_visits.columns]),
        _profile(raw_metadata, "campaign_metadata", [(c, c) for c in raw_metadata.columns]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_lag_profile(raw_meta: DataFrame, raw_google: DataFrame) -> DataFrame:
    """Days between reporting day and extract, per platform, with the cumulative share of rows."""
    meta = raw_meta.where(F.col("date").isNotNull()).select(
        F.lit("meta").alias("platform"), F.date_diff(extract_date("timestamp_pst"), F.col("date")).alias("lag_days")
    )
    google = raw_google.where(F.col("date").isNotNull()).select(
        F.lit("google").alias("platform"), F.date_diff(extract_date("timestamp_utc"), F.col("date")).alias("lag_days")
    )
    counts = meta.unionByName(google).groupBy("platform", "lag_days").agg(F.count("*").alias("rows"))
    # One row per (platform, lag): the windows see a handful of rows each.
    running = Window.partitionBy("platform").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("platform")
    share = F.sum("rows").over(running).cast(T.DoubleType()) / F.sum("rows").over(whole)
    return counts.select("platform", F.col("lag_days").cast("int").alias("lag_days"), "rows", share.alias("cumulative_share"))


def campaigns_without_ads(raw_metadata: DataFrame, raw_meta: DataFrame, raw_google: DataFrame) -> DataFrame:
    """Planned campaigns with no ad row on either platform."""
    meta_ids = raw_meta.select(F.col("campaign_id").alias("_id")).distinct()
    google_ids = raw_google.select(F.col("campaign.id").alias("_id")).distinct()
    planned = raw_metadata.where(F.col("campaign_id").isNotNull())
    without = planned.join(meta_ids, F.col("campaign_id") == F.col("_id"), "left_anti").join(
        google_ids, F.col("campaign_id") == F.col("_id"), "left_anti"
    )
    return without.groupBy("campaign_id").agg(
        F.count("*").alias("metadata_rows"),
        F.max("budget_usd").alias("budget_usd"),
        F.min("campaign_start_date").alias("campaign_start_date"),
    )


def orphan_fact_campaigns(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Campaigns with ad spend but no planning row, per platform."""
    keys = dim.select(F.col("campaign_id").alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    orphans = fact.join(keys, F.col("campaign_id") == F.col("_dim_key"), "left_anti")
    return orphans.groupBy("campaign_id", "platform").agg(
        F.count("*").alias("fact_rows"),
        F.min("date_day").alias("first_day"),
        F.max("date_day").alias("last_day"),
        round_money(F.sum(F.col("spend_usd").cast(MONEY))).alias("spend_usd"),
    )
