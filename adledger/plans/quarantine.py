"""Which planning and fact rows the quality checks would reject, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.relational import classify, enrich_left
from adledger.plans.marts import FACT_GRAIN, FCT_AD_PERFORMANCE_DAILY_COLUMNS

PUBLISHED = "published"


def judge_planning(stg_metadata: DataFrame) -> DataFrame:
    """The planning sheet with a ``reason`` to set a row aside; rows to keep have none.

    A row without a campaign id can't be used. Of rows that share one, the row with
    the highest budget is kept, and of equal budgets the first in the order of the
    other columns.
    """
    others = ["brand", "product_line", "region", "campaign_start_date", "campaign_end_date"]
    best_first = Window.partitionBy("campaign_id").orderBy(F.desc_nulls_last("budget_usd"), *(F.asc_nulls_last(c) for c in others))
    usable = stg_metadata.where(F.col("campaign_id").isNotNull())
    repeated = F.when(F.row_number().over(best_first) > 1, F.lit("repeated_campaign_id"))
    missing = stg_metadata.where(F.col("campaign_id").isNull())
    return usable.withColumn("reason", repeated).unionByName(missing.withColumn("reason", F.lit("missing_campaign_id")))


def judge_facts(fact: DataFrame, planning: DataFrame) -> DataFrame:
    """The daily ad fact with the ``outcome`` of each row: published, or the first reason against it."""
    planned = planning.select("campaign_id", F.lit(True).alias("_planned"))
    outcome = classify(
        [
            (F.col("date_day").isNull() | F.col("campaign_id").isNull(), "missing_key"),
            (F.col("_planned").isNull(), "unknown_campaign"),
            (F.col("spend_usd") < 0, "negative_spend"),
        ],
        PUBLISHED,
    )
    return enrich_left(fact, planned, "campaign_id").select(*FCT_AD_PERFORMANCE_DAILY_COLUMNS, outcome.alias("outcome"))


def outcomes(published: DataFrame, set_aside: DataFrame, dim: DataFrame) -> DataFrame:
    """One row for each fact row, with brand and budget where its campaign is planned."""
    columns = [*FACT_GRAIN, "spend_usd", "outcome"]
    rows = published.withColumn("outcome", F.lit(PUBLISHED)).select(columns).unionByName(set_aside.select(columns))
    return enrich_left(rows, dim.select("campaign_id", "brand", "budget_usd"), "campaign_id").select(*columns[:4], "brand", "budget_usd", "outcome")
