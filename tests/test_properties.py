"""Properties checked against brute-force versions on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adledger.functions.calendar import extract_date
from adledger.functions.money import MONEY
from adledger.operators.grouping import Order, first_per_group
from adledger.plans import marts, staging
from adledger.plans.model import Warehouse
from adledger.sources.readers import read_table
from adledger.streaming import incremental

ROW = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),  # key
    st.one_of(st.none(), st.integers(-5, 5)),  # descending order key, NULL lowest
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é"])),  # ascending tie-break, NULL last
    st.integers(0, 1_000_000),  # payload
)


def _brute_force(rows):
    best = {}
    for key, score, name, payload in rows:
        rank = (score is None, -(score or 0), name is None, name or "", payload)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, score, name, payload))
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_first_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "key int, score int, name string, payload int").repartition(3)
    order = [Order("score", descending=True), Order("name"), Order("payload")]
    got = sorted((tuple(r) for r in first_per_group(df, ["key"], order).collect()), key=repr)
    assert got == _brute_force(rows)


def test_fact_does_not_depend_on_input_order(spark, sf0001):
    w = Warehouse(spark, sf0001)
    shuffled = Warehouse(
        spark,
        sf0001,
        {
            "meta_ads_daily": w.meta_ads_daily.orderBy(F.rand(7)).repartition(5),
            "google_ads_daily": w.google_ads_daily.orderBy(F.rand(11)).repartition(3),
        },
    )
    cols = ["ad_performance_sk", "impressions", "spend_usd", "conversion_value_usd"]
    a = sorted(map(tuple, w.fct_ad_performance_daily.select(cols).collect()), key=repr)
    b = sorted(map(tuple, shuffled.fct_ad_performance_daily.select(cols).collect()), key=repr)
    assert a == b
    names_a = sorted(map(tuple, w.dim_campaign.select("campaign_id", "campaign_name").collect()), key=repr)
    names_b = sorted(map(tuple, shuffled.dim_campaign.select("campaign_id", "campaign_name").collect()), key=repr)
    assert names_a == names_b


def test_staging_and_fact_totals_agree(spark, sf001):
    w = Warehouse(spark, sf001)
    exact = F.sum(F.col("spend_usd").cast(MONEY))
    stg_meta = w.stg_meta_ads.agg(exact).first()[0]
    stg_google = w.stg_google_ads.agg(exact).first()[0]
    fact = {r["platform"]: r[1] for r in w.fct_ad_performance_daily.groupBy("platform").agg(exact).collect()}
    assert fact == {"meta": stg_meta, "google": stg_google}
    assert w.stg_meta_ads.count() == w.meta_ads_daily.count()


def test_lookback_refresh_equals_full_build_when_rows_land_in_time(spark, sf0001, scratch):
    as_of, lookback = incremental.DEFAULT_AS_OF, incremental.DEFAULT_LOOKBACK
    meta = read_table(spark, sf0001, "meta_ads_daily")
    google = read_table(spark, sf0001, "google_ads_daily")
    fx = read_table(spark, sf0001, "fx_rates")
    def on_time(df, ts):
        landed = extract_date(ts)
        return df.where((F.date_diff(landed, F.col("date")) <= lookback) & (landed <= F.lit(as_of)))

    on_time_meta = on_time(meta, "timestamp_pst")
    on_time_google = on_time(google, "timestamp_utc")
    refreshed = incremental.refresh_lookback(
        spark, on_time_meta, on_time_google, fx, f"{scratch}/fact", as_of, lookback, full_history=True
    )
    full = marts.fct_ad_performance_daily(
        staging.stg_meta_ads(on_time_meta, fx), staging.stg_google_ads(on_time_google)
    ).where(F.col("date_day").isNotNull() & (F.col("date_day") < F.lit(as_of)))
    cols = ["ad_performance_sk", "date_day", "platform", "campaign_id", "impressions", "spend_usd"]
    assert sorted(map(tuple, refreshed.select(cols).collect()), key=repr) == sorted(
        map(tuple, full.select(cols).collect()), key=repr
    )
