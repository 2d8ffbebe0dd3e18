"""Warehouse jobs: raw load, mart build, daily refresh, gated refresh, first deployment.

Folder layout under a warehouse root::

    raw/<table>                  raw feeds, one snapshot a load, all tables switched together
    raw/fx_rates, raw/dma_region_map   lookups, created once and then edited by planners
    marts/<version>/<table>      one complete set of marts per build, never modified
    marts/_published             append-only log of published versions
    runs/<version>/quality_report  the check report of a gated build

Readers resolve the marts through the latest entry of the publication log, so
publishing a new build is a single append: a failed or interrupted build is
never visible, and the previously published marts stay exactly as they were.
Every job returns a small (table, rows) report counted from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans import answers, quality, quarantine
from adledger.plans.lookups import SEEDS, seed_table
from adledger.plans.marts import FACT_GRAIN, dim_campaign, mart_campaign_performance, with_key
from adledger.plans.model import Warehouse
from adledger.schemas import FEEDS, LOOKUPS
from adledger.sources.readers import flatten_search_feed, load_csv, load_ndjson, load_parquet, path_exists, read_table
from adledger.session import materialize
from adledger.sources.snapshots import WHOLE, SnapshotStore, new_build as new_version
from adledger.sources.sinks import overwrite_table, publish_view, write_partitioned

RAW_TABLES = ["meta_ads_daily", "google_ads_daily_nested", "google_ads_daily", "store_visits", "campaign_metadata"]
MART_TABLES = ["dim_campaign", "fct_ad_performance_daily", "fct_store_visits_daily", "mart_campaign_performance"]
ANSWERS = [
    "q1_blended_cpa_by_brand_month",
    "q2_top10_wow_spend_growth",
    "q3_spend_vs_store_visits",
    "q4_budget_overspend_flags",
]

#: Formats in which the platforms deliver the feeds.
TEXT_FORMATS = {"meta_ads_daily": "csv", "store_visits": "csv", "campaign_metadata": "csv", "google_ads_daily": "json"}

REPORT_SCHEMA = "table string, rows bigint"


@dataclass(frozen=True)
class Layout:
    """Paths of a warehouse rooted at ``root``."""

    root: str

    def lookup(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def marts(self, version: str, name: str) -> str:
        return f"{self.root}/marts/{version}/{name}"

    @property
    def publication_log(self) -> str:
        return f"{self.root}/marts/_published"

    def quality_report(self, version: str) -> str:
        return f"{self.root}/runs/{version}/quality_report"


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def _report(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)


# --------------------------------------------------------------------------
# Raw load
# --------------------------------------------------------------------------


def read_feed(spark: SparkSession, landing: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed feed with its declared schema; CSV and JSON are parsed strictly."""
    schema = FEEDS[name]
    if fmt == "parquet":
        return load_parquet(spark, landing, name, schema)
    if fmt == "csv":
        return load_csv(spark, f"{landing}/{name}.csv", schema)
    if fmt == "json":
        return load_ndjson(spark, f"{landing}/{name}.json", schema)
    raise ValueError(f"unsupported feed format: {fmt}")


def raw_store(spark: SparkSession, root: str) -> SnapshotStore:
    """The raw tables, which a load replaces all at once; earlier loads stay readable by number."""
    return SnapshotStore(spark, f"{root}/raw")


def load_raw(spark: SparkSession, landing: str, root: str, formats: dict[str, str] | None = None, build: str | None = None) -> DataFrame:
    """Load the four extracts into raw tables, flattening the nested search feed.

    Readers see the new tables only when all five are written. A delivery that
    doesn't fit its schema stops the load and leaves every table as it was. The
    lookups are not touched. The flattened search table is derived from the stored
    nested one. Returns (table, rows) counted from the written tables.
    """
    store, build, formats = raw_store(spark, root), build or new_version(), formats or {}
    staged = {}
    for feed in FEEDS:
        name = "google_ads_daily_nested" if feed == "google_ads_daily" else feed
        staged[name] = store.stage(read_feed(spark, landing, feed, formats.get(feed, "parquet")), name, build)
    nested = spark.read.schema(FEEDS["google_ads_daily"]).parquet(f"{store.root}/google_ads_daily_nested/build={build}")
    staged["google_ads_daily"] = store.stage(flatten_search_feed(nested), "google_ads_daily", build)
    store.publish(staged)
    register_source_views(spark, root)
    return _report(spark, [(t, store.read(t).count()) for t in RAW_TABLES])


def restore_raw(spark: SparkSession, root: str, number: int) -> None:
    """Go back to the raw tables of an earlier load, by its publication number."""
    raw_store(spark, root).restore(number)
    register_source_views(spark, root)


def seed_lookups(spark: SparkSession, lookups: str | None, root: str) -> DataFrame:
    """Create the rate card and the market crosswalk where the warehouse has none.

    They are copied from the folder ``lookups``, or without one start with the
    built-in rows. An existing lookup stays as it is. Returns (table, rows).
    """
    layout = Layout(root)
    for name in SEEDS:
        if not path_exists(spark, layout.lookup(name)):
            first = read_table(spark, lookups, name, LOOKUPS[name]) if lookups else seed_table(spark, name)
            overwrite_table(first, layout.lookup(name))
    return _report(spark, [(t, _count(spark, layout.lookup(t))) for t in SEEDS])


def raw_warehouse(spark: SparkSession, root: str, lookups: str | None = None) -> Warehouse:
    """The model over the raw layer; lookups come from ``lookups`` or the raw layer."""
    store = raw_store(spark, root)
    tables = {feed: store.read("google_ads_daily_nested" if feed == "google_ads_daily" else feed) for feed in FEEDS}
    for name in SEEDS:
        tables[name] = read_table(spark, lookups, name) if lookups else spark.read.schema(LOOKUPS[name]).parquet(Layout(root).lookup(name))
    return Warehouse(spark, root, tables)


# --------------------------------------------------------------------------
# Mart build and publishing
# --------------------------------------------------------------------------


def build_marts(spark: SparkSession, root: str, version: str, lookups: str | None = None) -> DataFrame:
    """Build the four marts from the raw layer into ``marts/<version>``.

    The dimension and both facts are written first; the wide table is then
    built from the stored fact and dimension, which also cuts the lineage.
    Facts and the wide table are partitioned by day and sorted by their grain
    inside each day. Staging is not stored.
    """
    w = raw_warehouse(spark, root, lookups)
    return _write_marts(spark, root, version, w.dim_campaign, w.fct_ad_performance_daily, w.fct_store_visits_daily)


def _write_marts(spark: SparkSession, root: str, version: str, dim: DataFrame, fact: DataFrame, visits: DataFrame) -> DataFrame:
    layout = Layout(root)
    overwrite_table(dim, layout.marts(version, "dim_campaign"))
    keyless = fact.drop("ad_performance_sk")
    write_partitioned(keyless, layout.marts(version, "fct_ad_performance_daily"), "date_day", FACT_GRAIN[1:], finish=with_key)
    write_partitioned(visits, layout.marts(version, "fct_store_visits_daily"), "date_day", ["dma_code"])
    stored = spark.read.parquet(layout.marts(version, "fct_ad_performance_daily"))
    wide = mart_campaign_performance(stored, spark.read.parquet(layout.marts(version, "dim_campaign")))
    write_partitioned(wide, layout.marts(version, "mart_campaign_performance"), "date_day", FACT_GRAIN[1:])
    return _report(spark, [(t, _count(spark, layout.marts(version, t))) for t in MART_TABLES])


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the published set of marts (one append to the publication log).

    The session's views are then pointed at the new marts.
    """
    entry = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "version string, published_at timestamp"
    )
    entry.coalesce(1).write.mode("append").parquet(Layout(root).publication_log)
    register_views(spark, root)


def published_version(spark: SparkSession, root: str) -> str | None:
    """The latest published version, or None before the first publication."""
    log = Layout(root).publication_log
    if not path_exists(spark, log):
        return None
    latest = spark.read.parquet(log).orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
    return latest["version"] if latest else None


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published marts by name."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published marts under {root}")
    return stored_marts(spark, root, version)


def stored_marts(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """The marts of one build by name, published or not."""
    layout = Layout(root)
    return {t: spark.read.parquet(layout.marts(version, t)) for t in MART_TABLES}


#: Marts that campaign questions read together.
BY_CAMPAIGN = ["fct_ad_performance_daily", "dim_campaign"]


def store_by_campaign(spark: SparkSession, root: str, database: str, buckets: int = 256) -> None:
    """Store the published fact and dimension as catalog tables bucketed by campaign.

    Both are dealt to the same ``buckets``, so sums per campaign and their join with
    the dimension read the tables as they lie, without a shuffle. The fact has one
    row per campaign, platform and day, so that no campaign fills a bucket. Every
    session on the same catalog finds the tables by name.
    """
    version, marts = published_version(spark, root), published_marts(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in BY_CAMPAIGN:
        dealt = marts[name].repartition(buckets, "campaign_id").write.bucketBy(buckets, "campaign_id").sortBy("campaign_id")
        dealt.option("path", f"{root}/by_campaign/{version}/{name}").mode("overwrite").saveAsTable(f"`{database}`.{name}")


def store_layers(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Show the published warehouse in the catalog: databases ``raw``, ``staging`` and ``marts``, each with ``prefix``.

    Unlike the temporary views of ``register_views`` these are found by every session
    on the same catalog, also after this one has ended. All are views of stored files;
    those of staging models and answers are computed again by each call. Call it
    after a publication; returns the names.
    """
    version, layout, store, w = published_version(spark, root), Layout(root), raw_store(spark, root), raw_warehouse(spark, root)
    files = {("raw", t): f"{store.root}/{t}/build={store.folders(t)[WHOLE]}" for t in RAW_TABLES}
    files |= {("raw", t): layout.lookup(t) for t in SEEDS} | {("marts", t): layout.marts(version, t) for t in MART_TABLES}
    computed = {("staging", t): getattr(w, t) for t in STAGING_VIEWS}
    computed |= {("marts", t): df for t, df in business_answers(spark, root, published_marts(spark, root)).items()}
    for (layer, name), df in computed.items():
        files[layer, name] = f"{root}/layers/{new_version()}/{name}"
        overwrite_table(df, files[layer, name])
    for layer in ("raw", "staging", "marts"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}`")
    for (layer, name), path in files.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{layer}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return [f"{prefix}{layer}.{name}" for layer, name in files]


STAGING_VIEWS = ("stg_meta_ads", "stg_google_ads", "stg_store_visits", "stg_campaign_metadata")


def register_source_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the loaded layers to SQL users: ``raw_*`` and, with the lookups there, ``staging_*`` views.

    Every load calls this, since it replaces the files behind the views.
    """
    layout, store = Layout(root), raw_store(spark, root)
    views = [publish_view(store.read(name), "raw", name) for name in RAW_TABLES]
    seeded = all(path_exists(spark, layout.lookup(name)) for name in SEEDS)
    if seeded:
        w = raw_warehouse(spark, root)
        views += [publish_view(w.table(name), "raw", name) for name in SEEDS]
        views += [publish_view(getattr(w, name), "staging", name) for name in STAGING_VIEWS]
    return views


def business_answers(spark: SparkSession, root: str, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four answers over a set of marts, by name."""
    wide = marts["mart_campaign_performance"]
    regions = raw_warehouse(spark, root).dma_region_map
    frames = [
        answers.q1_blended_cpa_by_brand_month(wide),
        answers.q2_top10_wow_spend_growth(wide),
        answers.q3_spend_vs_store_visits(wide, marts["fct_store_visits_daily"], regions),
        answers.q4_budget_overspend_flags(marts["fct_ad_performance_daily"], marts["dim_campaign"]),
    ]
    return dict(zip(ANSWERS, frames))


def register_views(spark: SparkSession, root: str, version: str | None = None) -> list[str]:
    """Expose all layers to SQL users; ``marts_*`` views show ``version``, by default the published one."""
    marts = stored_marts(spark, root, version) if version else published_marts(spark, root)
    frames = marts | business_answers(spark, root, marts)
    return register_source_views(spark, root) + [publish_view(df, "marts", name) for name, df in frames.items()]


def check_marts(spark: SparkSession, root: str, version: str, checks: Sequence[str] | None = None) -> DataFrame:
    """Run the data-quality checks on the marts of ``version`` and store the report."""
    layout = Layout(root)
    fact = spark.read.parquet(layout.marts(version, "fct_ad_performance_daily"))
    dim = spark.read.parquet(layout.marts(version, "dim_campaign"))
    stg_google = raw_warehouse(spark, root).stg_google_ads
    report = quality.quality_report(fact, dim, stg_google, checks)
    overwrite_table(report.coalesce(1), layout.quality_report(version))
    return spark.read.parquet(layout.quality_report(version))


# --------------------------------------------------------------------------
# Refresh routes
# --------------------------------------------------------------------------


def daily_refresh(spark: SparkSession, landing: str, root: str, formats: dict[str, str] | None = None) -> DataFrame:
    """Plain daily route: load the raw extracts, rebuild and publish the marts; no checks.

    A first run creates missing lookups from the built-in rows.
    """
    seed_lookups(spark, None, root)
    loaded = load_raw(spark, landing, root, formats).collect()
    version = new_version()
    built = build_marts(spark, root, version).collect()
    publish(spark, root, version)
    return _report(spark, [(r["table"], r["rows"]) for r in loaded + built])


class GatedRefreshFailed(quality.QualityGateError):
    """A gated refresh whose checks failed; nothing was published."""

    def __init__(self, failed, version: str, report_path: str):
        super().__init__(failed)
        self.version = version
        self.report_path = report_path


def gated_refresh(
    spark: SparkSession, landing: str, root: str, checks: Sequence[str] | None = None, formats: dict[str, str] | None = None
) -> DataFrame:
    """Load, build beside the published marts, check, and publish only if every check passes.

    Returns the stored check report. Raises ``GatedRefreshFailed`` (after the
    report is stored) when a check fails; the published marts are untouched.
    """
    seed_lookups(spark, None, root)
    load_raw(spark, landing, root, formats).collect()
    version = new_version()
    build_marts(spark, root, version).collect()
    report = check_marts(spark, root, version, checks)
    _pass_or_raise(root, version, report)
    publish(spark, root, version)
    return report


def _pass_or_raise(root: str, version: str, report: DataFrame) -> None:
    try:
        quality.enforce(report)
    except quality.QualityGateError as failure:
        raise GatedRefreshFailed(failure.failed, version, Layout(root).quality_report(version)) from None


def quarantine_refresh(spark: SparkSession, landing: str, root: str, formats: dict[str, str] | None = None) -> DataFrame:
    """Load, set aside the rows that the quality checks would reject, check the rest and publish it.

    The rows set aside are stored beside the marts as ``set_aside_campaigns`` and
    ``set_aside_facts``, each with its reason. A check that still fails raises
    ``GatedRefreshFailed`` and leaves the published marts as they were. Returns what
    became of every fact row (``fact_outcomes``).
    """
    seed_lookups(spark, None, root)
    load_raw(spark, landing, root, formats).collect()
    version, layout, w = new_version(), Layout(root), raw_warehouse(spark, root)
    planning = materialize(quarantine.judge_planning(w.stg_campaign_metadata))
    kept = planning.where("reason IS NULL").drop("reason")
    facts = materialize(quarantine.judge_facts(w.fct_ad_performance_daily, kept))
    overwrite_table(planning.where("reason IS NOT NULL"), layout.marts(version, "set_aside_campaigns"))
    overwrite_table(facts.where(F.col("outcome") != quarantine.PUBLISHED), layout.marts(version, "set_aside_facts"))
    clean = facts.where(F.col("outcome") == quarantine.PUBLISHED).drop("outcome")
    _write_marts(spark, root, version, dim_campaign(kept, w.latest_names), clean, w.fct_store_visits_daily)
    _pass_or_raise(root, version, check_marts(spark, root, version))
    publish(spark, root, version)
    return fact_outcomes(spark, root)


def fact_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the daily ad fact, published or set aside, with its campaign's brand and budget."""
    marts = published_marts(spark, root)
    aside = spark.read.parquet(Layout(root).marts(published_version(spark, root), "set_aside_facts"))
    return quarantine.outcomes(marts["fct_ad_performance_daily"], aside, marts["dim_campaign"])


def run_pipeline(
    spark: SparkSession, landing: str, root: str, checks: Sequence[str] | None = None, gate: bool = True,
    formats: dict[str, str] | None = None,
) -> DataFrame:
    """The daily job: load, build beside the published marts, check, publish.

    With ``gate`` (the default) the named checks (default: all six) must pass
    before the new marts are published, and the check report is returned;
    without it the marts are published unchecked and the (table, rows) report
    of the load and build is returned.
    """
    if gate:
        return gated_refresh(spark, landing, root, checks, formats)
    return daily_refresh(spark, landing, root, formats)


class BuildFailed(quality.QualityGateError):
    """A first deployment whose checks failed after the build."""

    def __init__(self, failed, objects: DataFrame, report: DataFrame):
        super().__init__(failed)
        self.objects = objects
        self.report = report


def full_build(spark: SparkSession, landing: str, lookups: str | None, root: str, formats: dict[str, str] | None = None) -> DataFrame:
    """First deployment: layers, lookups, raw load, staging views, marts, answers, checks.

    Returns one row per object created, (layer, name, rows). The marts are
    published only if every check passes; otherwise ``BuildFailed`` is raised with
    that report and the check results, and marts published before stay. Where none
    were, the views show the new build, so that its faults can be looked into.
    """
    seeded = seed_lookups(spark, lookups, root).collect()
    loaded = load_raw(spark, landing, root, formats).collect()
    version = new_version()
    built = build_marts(spark, root, version).collect()
    found = business_answers(spark, root, stored_marts(spark, root, version))
    rows = [("raw", r["table"], r["rows"]) for r in seeded + loaded]
    rows += [("staging", name, spark.table(f"staging_{name}").count()) for name in STAGING_VIEWS]
    rows += [("marts", r["table"], r["rows"]) for r in built]
    rows += [("marts", name, answer.count()) for name, answer in found.items()]
    objects = spark.createDataFrame(rows, "layer string, name string, rows bigint")
    report = check_marts(spark, root, version)
    try:
        quality.enforce(report)
    except quality.QualityGateError as failure:
        if published_version(spark, root) is None:
            register_views(spark, root, version)
        raise BuildFailed(failure.failed, objects, report) from None
    publish(spark, root, version)
    return objects


def run_quality_gate(spark: SparkSession, tables: str, report_path: str, checks: Sequence[str] | None = None) -> DataFrame:
    """Check the marts computed from ``tables``, store the report, and raise ``QualityGateError`` if a check failed.

    The fact feeds four checks, so it is computed once and stored.
    """
    w = Warehouse(spark, tables)
    fact = materialize(w.fct_ad_performance_daily.select("ad_performance_sk", "date_day", "platform", "campaign_id", "spend_usd"))
    overwrite_table(quality.quality_report(fact, w.dim_campaign, w.stg_google_ads, checks).coalesce(1), report_path)
    report = spark.read.parquet(report_path)
    quality.enforce(report)
    return report
