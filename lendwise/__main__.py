"""Command-line entry point for the batch jobs, for spark-submit or a scheduler.

    python -m lendwise daily-refresh --tables /data/lending --root /shared/risk --run-date 2026-07-01
    python -m lendwise land --tables /data/lending --landing /shared/risk/landing
    python -m lendwise score --landing /shared/risk/landing --output /shared/risk/scoring
    python -m lendwise scorecard --tables /data/lending --output /shared/risk/scorecard

``--tables`` is a folder holding ``<table>.parquet`` for each source; with
``--jdbc-url`` the three portfolio sources are instead read from a database
in parallel ranges (user from ``--jdbc-user``, password from the environment
variable named by ``--jdbc-password-env``).  Every job replaces its own
outputs, so a rerun after a failure is safe.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import os
import sys

from lendwise.plans import batch_jobs
from lendwise.schemas import PORTFOLIO_TABLES
from lendwise.session import build_session
from lendwise.sources.jdbc import read_portfolio_sources
from lendwise.sources.tables import read_table


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", help="folder holding <table>.parquet for each source")
    parser.add_argument("--jdbc-url", help="read the portfolio sources from this database instead")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--jdbc-partitions", type=int, default=8)


def _portfolio_sources(spark, args) -> dict:
    if args.jdbc_url:
        props = {}
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        return read_portfolio_sources(spark, args.jdbc_url, props, args.jdbc_partitions)
    if not args.tables:
        raise SystemExit("give --tables or --jdbc-url")
    return {name: read_table(spark, args.tables, name) for name in PORTFOLIO_TABLES}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendwise", description="Lending-portfolio risk jobs on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("daily-refresh", help="land, score, publish and count for one run date")
    _add_source_options(daily)
    daily.add_argument("--root", required=True)
    daily.add_argument("--run-date", type=dt.date.fromisoformat, default=None)

    land = jobs.add_parser("land", help="land the portfolio sources as CSV snapshots")
    _add_source_options(land)
    land.add_argument("--landing", required=True)

    score = jobs.add_parser("score", help="run the scoring job on landed snapshots")
    score.add_argument("--landing", required=True)
    score.add_argument("--output", required=True)

    scorecard = jobs.add_parser("scorecard", help="score application forms and export them")
    scorecard.add_argument("--tables", required=True)
    scorecard.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"lendwise-{args.job}")
    if args.job == "daily-refresh":
        sources = _portfolio_sources(spark, args)
        run_date = args.run_date or dt.datetime.now(dt.timezone.utc).date()
        counts = batch_jobs.run_daily_refresh(spark, sources, args.root, run_date)
        print(json.dumps({r["predicted_risk"]: r["n"] for r in counts.collect()}))
    elif args.job == "land":
        sources = _portfolio_sources(spark, args)
        counts = batch_jobs.land_sources(spark, sources, args.landing)
        print(json.dumps({r["table_name"]: r["row_count"] for r in counts.collect()}))
    elif args.job == "score":
        run = batch_jobs.run_scoring_job(spark, args.landing, args.output)
        print(json.dumps({"row_counts": run.row_counts, "accuracy_pct": run.accuracy_pct, "labels": run.labels}))
    elif args.job == "scorecard":
        forms = read_table(spark, args.tables, "loan_applications")
        outputs = batch_jobs.run_application_scorecard_job(spark, forms, args.output)
        print(json.dumps({r["risk_label"]: r["n"] for r in outputs["band_counts"].collect()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
