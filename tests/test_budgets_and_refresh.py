"""Hand-computed cases: spend against budgets and flights, restated grains, and the incremental refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from adledger.plans import answers, diagnostics
from adledger.sources.snapshots import SnapshotStore
from adledger.streaming import incremental
from tests import builders


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


@pytest.fixture
def fact(spark):
    rows = [(1, day(1), 60.0), (1, day(2), 30.0), (1, day(2), 10.0), (1, day(3), 0.5), (1, day(4), None), (1, None, 5.0), (2, day(2), 7.0), (None, day(2), 900.0)]
    return spark.createDataFrame(rows, "campaign_id long, date_day date, spend_usd double")


@pytest.fixture
def plans(spark):
    rows = [(1, 100.0, day(2), day(3)), (1, 100.0, day(2), day(3)), (2, 10.0, day(1), day(10)), (3, 50.0, day(6), day(8)), (4, None, day(1), None), (None, 5.0, day(1), day(2))]
    return spark.createDataFrame(rows, "campaign_id long, budget_usd double, campaign_start_date date, campaign_end_date date")


def test_budget_burn_by_hand(fact, plans):
    found = sorted((r.campaign_id, r.active_days, r.total_spend_usd, r.first_over_day) for r in answers.budget_burn(fact, plans).collect())
    # exactly the budget on the second day isn't over it; the repeated plan repeats
    assert found == [(1, 4, 105.5, day(3)), (1, 4, 105.5, day(3)), (2, 1, 7.0, None), (3, 0, 0.0, None)]


def test_spend_outside_flight_by_hand(fact, plans):
    found = answers.spend_outside_flight(fact, plans).collect()
    assert [(r.campaign_id, r.spend_before_usd, r.spend_after_usd) for r in found] == [(1, 60.0, 0.0)] * 2


def test_budget_pacing_by_hand(fact, plans):
    found = {r.campaign_id: (r.as_of_day, r.elapsed_share, r.spend_to_date_usd, r.expected_spend_usd, r.pacing_status) for r in answers.budget_pacing(fact, plans).collect()}
    assert found == {1: (day(4), 1.0, 40.5, 100.0, "BEHIND"), 2: (day(4), 0.4, 7.0, 4.0, "AHEAD"), 3: (day(4), 0.0, 0.0, 0.0, "NOT_STARTED")}


def test_restated_grains_by_hand(spark):
    first, second = dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 4, 5)
    raw = builders.meta(
        spark,
        {"timestamp_pst": first, "spend_usd": 10.0},
        {"timestamp_pst": first, "spend_usd": 10.0},
        {"timestamp_pst": second, "spend_usd": 4.0},
        {"ad_id": "200", "timestamp_pst": first},
        {"ad_id": "200", "timestamp_pst": first},
        {"ad_id": None, "timestamp_pst": first, "spend_usd": None},
        {"ad_id": None, "timestamp_pst": second, "spend_usd": 2.0},
    )
    found = {r.ad_id: (r.versions, r.rows, r.first_extract, r.last_extract, r.spend_total, r.spend_latest) for r in diagnostics.meta_restatements(raw).collect()}
    assert found == {"100": (2, 3, first, second, 24.0, 4.0), None: (2, 2, first, second, 2.0, 2.0)}


def test_wide_table_is_rebuilt_only_when_the_dimension_changes(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/marts")

    def refresh(number: int, *rows: dict, full_history: bool = False) -> tuple[dict, str]:
        builders.meta(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/social")
        builders.google(spark, {"id": 9, "date": day(number)}).coalesce(1).write.mode("append").parquet(f"{scratch}/search")
        incremental.incremental_daily_refresh(spark, f"{scratch}/social", f"{scratch}/search", builders.metadata(spark, {}), builders.fx(spark), scratch, day(10), 3, full_history)
        wide = store.read("mart_campaign_performance").where("campaign_id = 1")
        return {r.date_day: (r.campaign_name, r.spend_usd) for r in wide.collect()}, store.folders("mart_campaign_performance")["date_day=2026-03-02"]

    rows, build = refresh(7, {"date": day(2)}, {"date": day(8), "spend_usd": 3.0}, full_history=True)
    assert rows == {day(2): ("C1", 1.0), day(8): ("C1", 3.0)}
    rows, same_build = refresh(8, {"date": day(8), "spend_usd": 2.0})
    assert rows == {day(2): ("C1", 1.0), day(8): ("C1", 5.0)} and same_build == build
    rows, new_build = refresh(9, {"date": day(9), "campaign_name": "renamed"})
    assert rows == {day(2): ("renamed", 1.0), day(8): ("renamed", 5.0), day(9): ("renamed", 1.0)} and new_build != build
