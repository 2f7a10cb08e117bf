"""Command line for scheduled runs.

  python -m starweave snapshot --source ROOT --lake LAKE [--tables t1,t2,...]
  python -m starweave daily --lake LAKE --run-date 2024-02-05 [--seed 42] [--orders 10]
  python -m starweave counts --lake LAKE --run-date 2024-02-05

ROOT holds ``<table>.parquet`` datasets; LAKE is the load-date partitioned lake.
Dimension runs need member tables and are started from Python
(``starweave.plans.runs.dimension_load``).
"""

from __future__ import annotations

import argparse

from starweave.plans import runs
from starweave.session import build_session
from starweave.sources.jdbc import snapshot_database
from starweave.sources.warehouse import WAREHOUSE_TABLES, Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starweave")
    sub = parser.add_subparsers(dest="command", required=True)
    snap = sub.add_parser("snapshot", help="copy source tables into the lake unless present")
    source = snap.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of <table>.parquet")
    source.add_argument("--url", help="JDBC address of a source database")
    snap.add_argument("--lake", required=True)
    snap.add_argument("--tables", default=",".join(WAREHOUSE_TABLES))
    daily = sub.add_parser("daily", help="run one day's loads")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-date", required=True)
    daily.add_argument("--seed", type=int, default=42)
    daily.add_argument("--orders", type=int, default=10)
    counts = sub.add_parser("counts", help="rows per daily table and for the run date")
    counts.add_argument("--lake", required=True)
    counts.add_argument("--run-date", required=True)
    args = parser.parse_args(argv)

    spark = build_session("starweave-" + args.command)
    if args.command == "snapshot" and args.url:
        report = snapshot_database(spark, args.lake, args.url, {t: None for t in args.tables.split(",") if t})
    elif args.command == "snapshot":
        w = Warehouse(spark, args.source)
        report = runs.bootstrap(spark, args.lake, {t: w.table(t) for t in args.tables.split(",") if t})
    elif args.command == "daily":
        report = runs.daily_load(spark, args.lake, args.run_date, args.seed, args.orders)
    else:
        report = runs.table_counts(spark, args.lake, args.run_date)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
