"""Join operators: rate lookups, the regional fan-out and orphan detection.

No join carries a hint: Spark broadcasts a side whose size is under its byte
threshold, as the rate tables are, and adaptive execution measures the others
at run time and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.functions.money import RATE


def lookup_rate(
    df: DataFrame,
    rates: DataFrame,
    currency: str,
    out: str = "usd_per_unit",
    rate_currency: str = "currency",
    rate_value: str = "usd_per_unit",
    default: float = 1.0,
    matched: str | None = None,
) -> DataFrame:
    """Left lookup of a static rate by exact currency code; unmatched rows get ``default``.

    The rate card has one row per currency, so the join never multiplies rows.
    With ``matched``, a boolean column of that name tells whether a rate was found.
    """
    card = rates.select(F.col(rate_currency).alias("_rate_currency"), F.col(rate_value).cast(RATE).alias("_rate_value"))
    joined = df.join(card, F.col(currency) == F.col("_rate_currency"), "left")
    if matched:
        joined = joined.withColumn(matched, F.col("_rate_currency").isNotNull())
    return joined.withColumn(out, F.coalesce(F.col("_rate_value"), F.lit(default).cast(RATE))).drop(
        "_rate_currency", "_rate_value"
    )


def asof_daily_rate(
    df: DataFrame,
    daily_rates: DataFrame,
    currency: str,
    day: str,
    out: str = "usd_per_unit",
    default: float = 1.0,
) -> DataFrame:
    """Rate of ``currency`` on the latest rate day on or before ``day``.

    The daily rate table is turned into a dense calendar (one row per currency
    and day from its first rate day to its last), so the lookup is an equi-join
    on (currency, day) instead of a range join. Days after a currency's last
    rate take that last rate through a second equi-join on currency. Days
    before the first rate, unknown codes and NULL days get ``default``.
    Copies of a (currency, day) rate are collapsed first.
    """
    rates = daily_rates.select(
        F.col("currency").alias("_c"), F.col("rate_date").alias("_d"), F.col("usd_per_unit").cast(RATE).alias("_r")
    ).dropDuplicates(["_c", "_d"])
    by_currency = Window.partitionBy("_c").orderBy("_d")
    spans = rates.withColumn("_next", F.lead("_d").over(by_currency))
    days = F.explode(F.sequence(F.col("_d"), F.date_sub(F.col("_next"), 1))).alias("_day")
    dense = spans.where(F.col("_next").isNotNull()).select("_c", "_r", days)
    last = spans.where(F.col("_next").isNull()).select(F.col("_c").alias("_lc"), F.col("_d").alias("_ld"), F.col("_r").alias("_lr"))
    joined = df.join(dense, (F.col(currency) == F.col("_c")) & (F.col(day) == F.col("_day")), "left").join(
        last, (F.col(currency) == F.col("_lc")) & (F.col(day) >= F.col("_ld")), "left"
    )
    rate = F.coalesce(F.col("_r"), F.col("_lr"), F.lit(default).cast(RATE))
    return joined.withColumn(out, rate).drop("_c", "_r", "_day", "_lc", "_ld", "_lr")


def fan_out_regions(
    df: DataFrame,
    region: str,
    members: DataFrame,
    wildcard: str = "National",
    own: tuple[str, ...] = ("East", "West"),
    member_region: str = "region",
) -> DataFrame:
    """Attribute rows to measured regions.

    A row whose ``region`` is ``wildcard`` is copied once for each distinct
    region of ``members``; a row whose region is one of ``own`` stays in its own
    region; any other region, or NULL, is dropped. Matching is exact. The
    routing table has one row per (source region, target region), so this is
    an equi-join with a fan-out bounded by the number of regions, not a cross
    join. Callers aggregate before fanning out to keep the join input small.
    """
    targets = members.select(F.col(member_region).alias("_route_to")).where(F.col("_route_to").isNotNull()).distinct()
    spark = df.sparkSession
    routing = targets.select(F.lit(wildcard).alias("_route_from"), "_route_to").unionByName(
        spark.createDataFrame([(r, r) for r in own], "_route_from string, _route_to string")
    )
    out = df.join(routing, F.col(region) == F.col("_route_from"), "inner")
    return out.withColumn(region, F.col("_route_to")).drop("_route_from", "_route_to")


def find_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key matches no dimension key; a NULL key never matches."""
    keys = dim.select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    return fact.join(keys, F.col(key) == F.col("_dim_key"), "left_anti")
