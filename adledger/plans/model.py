"""The warehouse model as lazily built DataFrames.

``Warehouse`` reads the raw feeds and lookups from one folder and exposes every
staging and mart model as a DataFrame built on first use. Nothing is cached or
collected: each answer is one logical plan from the files to the result, which
Catalyst prunes and pushes down as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.grouping import ROWS_PER_TASK, tasks_for
from adledger.plans import marts, staging
from adledger.sources.readers import read_table


class Warehouse:
    """Raw tables under ``root`` and the models derived from them."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def dealt_by_grain(self, rows_per_task: int = ROWS_PER_TASK) -> Warehouse:
        """The same warehouse with both ad feeds dealt by day and campaign, to as many tasks as their rows need.

        For checks that read little more than the fact's grain. Staging, fact and check
        then group the rows where they are, and no task holds more groups as the feeds grow.
        """
        tasks = tasks_for(self.meta_ads_daily, self.google_ads_daily, rows_per_task=rows_per_task)
        dealt = {
            "meta_ads_daily": self.meta_ads_daily.repartition(tasks, "date", "campaign_id"),
            "google_ads_daily": self.google_ads_daily.repartition(tasks, "date", F.col("campaign.id")),
        }
        return Warehouse(self.spark, self.root, self._tables | dealt)

    # raw feeds and lookups
    @property
    def meta_ads_daily(self) -> DataFrame:
        return self.table("meta_ads_daily")

    @property
    def google_ads_daily(self) -> DataFrame:
        return self.table("google_ads_daily")

    @property
    def store_visits(self) -> DataFrame:
        return self.table("store_visits")

    @property
    def campaign_metadata(self) -> DataFrame:
        return self.table("campaign_metadata")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")

    @property
    def fx_rates_daily(self) -> DataFrame:
        return self.table("fx_rates_daily")

    @property
    def dma_region_map(self) -> DataFrame:
        return self.table("dma_region_map")

    # staging
    @cached_property
    def stg_meta_ads(self) -> DataFrame:
        return staging.stg_meta_ads(self.meta_ads_daily, self.fx_rates)

    @cached_property
    def stg_google_ads(self) -> DataFrame:
        return staging.stg_google_ads(self.google_ads_daily)

    @cached_property
    def stg_store_visits(self) -> DataFrame:
        return staging.stg_store_visits(self.store_visits)

    @cached_property
    def stg_campaign_metadata(self) -> DataFrame:
        return staging.stg_campaign_metadata(self.campaign_metadata)

    @cached_property
    def meta_daily_fx(self) -> DataFrame:
        return staging.convert_currency_daily(self.meta_ads_daily, self.fx_rates_daily)

    # marts
    @cached_property
    def latest_names(self) -> DataFrame:
        return marts.latest_campaign_names(
            marts.name_pool(staging.meta_typed(self.meta_ads_daily)), marts.name_pool(self.stg_google_ads)
        )

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return marts.dim_campaign(self.stg_campaign_metadata, self.latest_names)

    @cached_property
    def fct_ad_performance_daily(self) -> DataFrame:
        return marts.fct_ad_performance_daily(self.stg_meta_ads, self.stg_google_ads)

    @cached_property
    def fct_ad_performance_daily_fx(self) -> DataFrame:
        return marts.fct_ad_performance_daily(self.meta_daily_fx, self.stg_google_ads)

    @cached_property
    def fct_store_visits_daily(self) -> DataFrame:
        return marts.fct_store_visits_daily(self.stg_store_visits, self.dma_region_map)

    @cached_property
    def mart_campaign_performance(self) -> DataFrame:
        return marts.mart_campaign_performance(self.fct_ad_performance_daily, self.dim_campaign)
