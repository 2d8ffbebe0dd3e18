"""Command line: run a query or a job against a folder of tables.

    python -m adledger list
    python -m adledger query q1_blended_cpa_by_brand_month /data/feeds --show 20
    python -m adledger query q4_budget_overspend_flags /data/feeds --out /data/reports/q4
    python -m adledger job daily_refresh --landing /data/feeds --root /data/warehouse
    python -m adledger job gated_refresh --landing /data/feeds --root /data/warehouse
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from adledger import queries
from adledger.plans import pipeline
from adledger.sources.readers import read_table
from adledger.streaming import incremental


def _query_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(queries).items()
        if inspect.isfunction(f) and f.__module__ == queries.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query over a tables folder")
    q.add_argument("name")
    q.add_argument("tables")
    q.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    q.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    j = sub.add_parser("job", help="run a warehouse job")
    j.add_argument("name", choices=["load_raw", "seed_lookups", "daily_refresh", "gated_refresh", "quarantine_refresh", "full_build", "incremental_daily_refresh"])
    j.add_argument("--landing", required=True, help="folder of the landed feeds")
    j.add_argument("--lookups", help="folder of the rate card and crosswalk (default: the landing folder)")
    j.add_argument("--root", required=True, help="warehouse root folder")
    j.add_argument("--text", action="store_true", help="the feeds are CSV files, the search feed newline-delimited JSON")
    j.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="day of an incremental refresh")
    j.add_argument("--master", default=None)
    q.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0

    from adledger.session import build_session

    spark = build_session(args.master or "local[*]")
    if args.command == "query":
        if args.name not in _query_names():
            parser.error(f"unknown query {args.name}")
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    lookups = args.lookups or args.landing
    formats = pipeline.TEXT_FORMATS if args.text else None
    try:
        if args.name == "load_raw":
            report = pipeline.load_raw(spark, args.landing, args.root, formats=formats)
        elif args.name == "seed_lookups":
            report = pipeline.seed_lookups(spark, lookups, args.root)
        elif args.name == "daily_refresh":
            report = pipeline.daily_refresh(spark, args.landing, args.root, formats=formats)
        elif args.name == "gated_refresh":
            report = pipeline.gated_refresh(spark, args.landing, args.root, formats=formats)
        elif args.name == "quarantine_refresh":
            report = pipeline.quarantine_refresh(spark, args.landing, args.root, formats).groupBy("outcome").agg({"spend_usd": "sum", "*": "count"})
        elif args.name == "incremental_daily_refresh":
            report = incremental.incremental_daily_refresh(
                spark, f"{args.landing}/meta_ads_daily", f"{args.landing}/google_ads_daily",
                read_table(spark, lookups, "campaign_metadata"), read_table(spark, lookups, "fx_rates"), args.root, args.as_of,
            )
        else:
            report = pipeline.full_build(spark, args.landing, lookups, args.root, formats)
    except pipeline.quality.QualityGateError as failure:
        print(f"FAILED: {failure}", file=sys.stderr)
        return 1
    report.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
