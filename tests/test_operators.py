"""Generic operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adledger.functions import extract_date, round_half_away, safe_divide, surrogate_key, week_start
from adledger.operators import (
    classify,
    enrich_left,
    fan_out_regions,
    fill_measures,
    flatten_struct,
    normalize_code,
    restrict_to_periods,
    union_sources,
)
from adledger.operators.grouping import Order, deal_rows, first_per_group
from adledger.operators.joins import asof_daily_rate
from adledger.plans.diagnostics import meta_exact_duplicates
from tests import builders


def test_union_sources_keeps_duplicates_and_widens_types(spark):
    a = spark.createDataFrame([(1, 2)], "k int, v int")
    b = spark.createDataFrame([(1, 2.5), (1, 2.5)], "k int, v double")
    out = union_sources(a, b)
    assert dict(out.dtypes)["v"] == "double" and out.count() == 3


def test_classify_takes_the_first_matching_rule(spark):
    df = spark.createDataFrame([(None,), (5,), (-1,)], "x int")
    label = classify([(F.col("x").isNull(), "none"), (F.col("x") > 0, "pos")], "other")
    assert [r[0] for r in df.select(label).collect()] == ["none", "pos", "other"]


def test_normalize_code_and_fill_measures(spark):
    df = spark.createDataFrame([(" cad", None), (None, 2.0)], "c string, m double")
    out = fill_measures(df.select(normalize_code("c", "USD").alias("c"), "m"), ["m"]).collect()
    assert [tuple(r) for r in out] == [(" CAD", 0.0), ("USD", 2.0)]


def test_flatten_struct_gives_nulls_for_a_null_struct(spark):
    df = spark.createDataFrame([((1, "a"),), (None,)], "s struct<id:bigint,name:string>")
    out = flatten_struct(df, {"id": "s.id", "name": "s.name"}).collect()
    assert [tuple(r) for r in out] == [(1, "a"), (None, None)]


def test_enrich_left_keeps_unmatched_rows_and_repeats_for_repeated_keys(spark):
    fact = spark.createDataFrame([(1, 10.0), (2, 5.0), (None, 1.0)], "id bigint, v double")
    dim = spark.createDataFrame([(1, "x"), (1, "y")], "id bigint, name string")
    out = sorted((tuple(r) for r in enrich_left(fact, dim, "id").collect()), key=repr)
    assert out == sorted([(1, 10.0, "x"), (1, 10.0, "y"), (2, 5.0, None), (None, 1.0, None)], key=repr)


def test_restrict_to_periods_is_a_semi_join(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "w int, v string")
    periods = spark.createDataFrame([(1, 99), (1, 98)], "w int, extra int")
    assert [tuple(r) for r in restrict_to_periods(df, periods, "w").collect()] == [(1, "a")]


def test_fan_out_copies_wildcard_rows_per_member_region(spark):
    df = spark.createDataFrame([("National", 1.0), ("East", 2.0), ("Central", 3.0), (None, 4.0)], "region string, s double")
    members = spark.createDataFrame([(1, "East"), (2, "East"), (3, "West")], "dma_code int, region string")
    out = sorted(tuple(r) for r in fan_out_regions(df, "region", members).collect())
    assert out == [("East", 1.0), ("East", 2.0), ("West", 1.0)]


def test_asof_daily_rate_takes_the_latest_rate_on_or_before_the_day(spark):
    rates = spark.createDataFrame(
        [(dt.date(2026, 3, 6), "CAD", 0.7), (dt.date(2026, 3, 9), "CAD", 0.8), (dt.date(2026, 3, 9), "CAD", 0.8)],
        "rate_date date, currency string, usd_per_unit double",
    )
    days = [dt.date(2026, 3, 5), dt.date(2026, 3, 7), dt.date(2026, 3, 9), dt.date(2026, 3, 20), None]
    df = spark.createDataFrame([(d, "CAD") for d in days] + [(dt.date(2026, 3, 7), "USD")], "d date, c string")
    out = {(r["d"], r["c"]): float(r["usd_per_unit"]) for r in asof_daily_rate(df, rates, "c", "d").collect()}
    assert out == {
        (dt.date(2026, 3, 5), "CAD"): 1.0,
        (dt.date(2026, 3, 7), "CAD"): 0.7,
        (dt.date(2026, 3, 9), "CAD"): 0.8,
        (dt.date(2026, 3, 20), "CAD"): 0.8,
        (None, "CAD"): 1.0,
        (dt.date(2026, 3, 7), "USD"): 1.0,
    }


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(1.005, 0.0, dt.date(2026, 6, 14), dt.datetime(2026, 6, 14, 23, 30)), (-2.5, 4.0, None, None)],
        "x double, d double, day date, ts timestamp",
    )
    out = df.select(
        round_half_away("x", 2).alias("r"),
        safe_divide("x", "d").alias("q"),
        week_start("day").alias("w"),
        surrogate_key("day", F.lit("meta"), F.lit(1)).alias("k"),
        extract_date("ts").alias("e"),
    ).collect()
    assert out[0]["q"] is None and out[1]["q"] == -0.625
    assert out[1]["r"] == -2.5 and out[0]["w"] == dt.date(2026, 6, 8)
    assert out[1]["k"] is None and len(out[0]["k"]) == 32


def test_whole_rows_are_dealt_to_as_many_tasks_as_they_need(spark):
    rows = spark.range(400).select((F.col("id") % 200).alias("k"))
    dealt = deal_rows(rows, "k", rows_per_task=10)
    assert dealt.rdd.getNumPartitions() == 40
    assert dealt.groupBy("k").count().where("count = 2").count() == 200


def test_exact_duplicates_are_grouped_after_the_shuffle(spark):
    raw = builders.meta(spark, {"currency": None}, {"currency": None}, {"clicks": 7})
    found = meta_exact_duplicates(raw)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert [(r["currency"], r["copies"]) for r in found.collect()] == [(None, 2)]


def test_an_ascending_order_key_is_not_carried_twice(spark):
    rows = spark.createDataFrame([(1, "b", 5), (1, "a", 6), (2, None, 7)], "k int, name string, n int")
    first = first_per_group(rows, ["k"], [Order("name")], ["k", "name"])
    assert "named_struct(row" not in first._jdf.queryExecution().toString() and ", row, " not in first._jdf.queryExecution().toString()
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, None)]
