"""Reference SQL for the warehouse models and answers.

Each ``sql/NAME.sql`` states what the query of the same name returns, written
independently in plain SQL (DuckDB dialect) over the raw tables registered as
views under their own names. The test suite runs these statements and compares
their rows with the Spark results. Shared models (staging, marts) are defined
once and prefixed to every statement as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Shared models in dependency order; each may refer to the ones before it.
MODELS = [
    "stg_meta_ads",
    "stg_google_ads",
    "stg_store_visits",
    "stg_campaign_metadata",
    "dim_campaign",
    "fct_ad_performance_daily",
    "fct_store_visits_daily",
    "mart_campaign_performance",
    "convert_currency_daily",
    "fct_ad_performance_daily_fx",
    "campaign_week_spend",
    "region_week_spend_exact",
    "budget_flags",
]

_HELPERS = {"region_week_spend_exact", "budget_flags"}


def _text(name: str) -> str:
    return resources.files("adledger.plans").joinpath("sql", f"{name}.sql").read_text().strip().rstrip(";")


def names() -> list[str]:
    """Queries that have reference SQL."""
    found = resources.files("adledger.plans").joinpath("sql").iterdir()
    all_names = sorted(p.name[: -len(".sql")] for p in found if p.name.endswith(".sql"))
    return [n for n in all_names if n not in _HELPERS]


def statement(name: str) -> str:
    """The full SELECT for query ``name``, with the shared models as CTEs."""
    if name in MODELS:
        models = MODELS[: MODELS.index(name) + 1]
        body = f"SELECT * FROM {name}"
    else:
        models = MODELS
        body = f"SELECT * FROM ({_text(name)})"
    ctes = ",\n".join(f"{m} AS (\n{_text(m)}\n)" for m in models)
    return f"WITH {ctes}\n{body}"
