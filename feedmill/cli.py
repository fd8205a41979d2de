"""Fetch feeds, load them, and publish and check the models.

The exit status is 0 on success, 2 for a usage error, 3 if a data check failed, otherwise 4 if a run failed,
and 1 for any other error. Failed checks and runs leave the written tables in place.
"""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import batched
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmill.games.tables import APP_DETAILS, APP_SNAPSHOTS, FETCH_LOG, PLAYER_COUNTS
from feedmill.plans import (
    adoption,
    build,
    creatures,
    customers,
    games,
    intake,
    loads,
    outcomes,
    reports,
    weather,
)
from feedmill.session import run_concurrently, session_builder
from feedmill.settings import Settings
from feedmill.sources.landing import Landing
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import DOMAIN_SOURCES, RESPONSES, RUNS
from feedmill.streaming import monitors, readiness, refresh
from feedmill.warehouse import Warehouse

EXIT_CHECKS_FAILED = 3
EXIT_RUNS_FAILED = 4
_MAX_CONCURRENT_REPORTS = 4

# Maps each stream name to its start function and the table spec of the rows in its landing directory.
STREAMS = {
    "weather": (refresh.watch_weather, RESPONSES),
    "games": (refresh.watch_games, RESPONSES),
    "creatures": (refresh.watch_creatures, RESPONSES),
    "all": (refresh.watch_all, RESPONSES),
    "game-runs": (readiness.watch_game_runs, RESPONSES),
    "fetch-log": (refresh.watch_fetch_log, RESPONSES),
    "failure-alerts": (monitors.watch_failures, FETCH_LOG),
    "app-state": (monitors.watch_app_state, APP_SNAPSHOTS),
    "daily-players": (monitors.watch_daily_players, PLAYER_COUNTS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _resolve_settings(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot read the settings: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmill").setLevel(logging.INFO)

    warehouse = Warehouse(spark or session_builder().getOrCreate(), settings)
    statuses = [step(warehouse, args) for step in args.steps]
    return min(filter(None, statuses), default=0)


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    snapshot = Snapshot(warehouse.spark, args.input)
    known_specs = (
        RUNS,
        *weather.RAW_TABLES,
        *games.RAW_TABLES,
        APP_SNAPSHOTS,
        *creatures.RAW_TABLES,
    )
    found_specs = {spec for spec in known_specs if snapshot.holds(spec)}
    adoption.import_tables(
        warehouse,
        snapshot,
        found_specs | {APP_DETAILS} if APP_SNAPSHOTS in found_specs else found_specs,
    )


def _fetch(warehouse: Warehouse, args: argparse.Namespace) -> int:
    if args.input:
        runs = Snapshot(warehouse.spark, args.input).read(RUNS)
        runs = runs.filter(runs.domain.isin(args.domains))
    else:
        runs = intake.trigger_runs(warehouse, args.domains)
    responses = intake.fetch_runs(warehouse, runs)
    if args.landing:
        Landing(warehouse.spark, args.landing, RESPONSES).deliver(responses)
    return _report_failed_runs(outcomes.get_fetch_outcomes(warehouse, runs, responses))


def _archive(warehouse: Warehouse, args: argparse.Namespace) -> None:
    intake.archive_responses(
        warehouse, Landing(warehouse.spark, args.landing, RESPONSES).read()
    )


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> int:
    outcome_dfs = []
    if args.input:
        snapshot = Snapshot(warehouse.spark, args.input)
        outcome_dfs.append(
            loads.ingest_domains(
                warehouse, snapshot.read(RUNS), snapshot.responses(), args.domains
            )
        )
    elif args.since:
        responses = intake.read_archive(warehouse, since=args.since)
        runs = warehouse.read(RUNS)
        outcome_dfs.append(
            loads.ingest_domains(
                warehouse,
                loads.get_runs_to_process(runs, responses, runs),
                responses,
                args.domains,
            )
        )
    else:
        for domain in args.domains:
            refresh.ingest_new_archive_files(warehouse, domain, outcome_dfs.append)
    return max(map(_report_failed_runs, outcome_dfs), default=0)


def _report_failed_runs(run_outcomes: DataFrame) -> int:
    status = 0
    for run in run_outcomes.filter("failed").orderBy("run_id").toLocalIterator():
        print(f"FAILED {run.domain} run {run.run_id}: {run.reason}")
        status = EXIT_RUNS_FAILED
    return status


def _load_customers(warehouse: Warehouse, args: argparse.Namespace) -> None:
    customers.load(warehouse, args.customers)


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    build.publish(warehouse, *_select_domains(warehouse, args))


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    report = sorted(
        build.run_domain_checks(warehouse, *_select_domains(warehouse, args)).collect()
    )
    failed_checks = [row for row in report if not row.passed]
    for row in failed_checks:
        print(
            f"FAILED {row.check_name} on {row.table_name}.{row.column_name}: {row.failures}"
        )
    print(f"{len(report) - len(failed_checks)} of {len(report)} checks passed")
    return EXIT_CHECKS_FAILED if failed_checks else 0


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    start_stream, spec = STREAMS[args.stream]
    start_stream(
        warehouse,
        Landing(warehouse.spark, args.landing, spec, args.format).stream(),
        args.every,
    ).awaitTermination()


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for names in batched(dict.fromkeys(args.reports), _MAX_CONCURRENT_REPORTS):
        run_concurrently(
            warehouse.spark,
            *(partial(reports.publish_report, warehouse, name) for name in names),
        )
        print("published", ", ".join(names))


def _select_domains(
    warehouse: Warehouse, args: argparse.Namespace
) -> list[build.Domain]:
    """Return the selected domains. Customers always come from the loaded file, even with ``--raw``."""
    snapshot = Snapshot(warehouse.spark, args.raw) if args.raw else None
    selected_domains = [
        domain for name, domain in build.DOMAINS.items() if name in args.domains
    ]
    return [
        domain if domain is build.CUSTOMERS else domain.reading(snapshot)
        for domain in selected_domains
    ]


def _resolve_settings(args: argparse.Namespace) -> Settings:
    overrides = {"warehouse": args.warehouse, "focus_app_ids": args.focus_app}
    config_text = Path(args.config).read_text(encoding="utf-8") if args.config else ""
    settings = Settings.from_toml(
        config_text, **{name: value for name, value in overrides.items() if value}
    )
    return replace(
        settings,
        namespaces={
            **settings.namespaces,
            **dict(pair.split("=") for pair in args.namespace),
        },
        tables={**settings.tables, **dict(pair.split("=") for pair in args.table)},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    parser.add_argument(
        "--config",
        metavar="FILE",
        help="a TOML file of settings; the options below override it",
    )
    parser.add_argument(
        "--warehouse", metavar="DIR", help="the folder that holds all tables"
    )
    for kind in ("namespace", "table"):
        parser.add_argument(
            f"--{kind}",
            metavar="OLD=NEW",
            action="append",
            default=[],
            help=f"rename a {kind}",
        )
    parser.add_argument(
        "--focus-app",
        metavar="ID",
        type=int,
        action="append",
        help="an app id to focus on",
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, help_text: str, *steps, domains: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(steps=steps, raw=None)
        if domains:
            sub.add_argument(
                "--domains",
                nargs="+",
                choices=domains,
                default=list(domains),
                help="default: all",
            )
        return sub

    sub = add_command("adopt", "copy in raw tables that were stored elsewhere", _adopt)
    sub.add_argument("input", help="a folder of <table>.parquet")

    sub = add_command(
        "fetch", "fetch the feeds into the archive", _fetch, domains=DOMAIN_SOURCES
    )
    sub.add_argument(
        "--input",
        metavar="DIR",
        help="a folder with ingest_runs.parquet; default: new runs",
    )
    sub.add_argument(
        "--landing", metavar="DIR", help="also land the responses here, for streams"
    )

    sub = add_command("archive", "archive landed responses by source and day", _archive)
    sub.add_argument("landing", help="a landing folder of JSON lines")

    for sub in (
        add_command(
            "ingest",
            "load responses into the raw tables",
            _ingest,
            domains=DOMAIN_SOURCES,
        ),
        add_command(
            "refresh",
            "ingest, build and check",
            _ingest,
            _build,
            _check,
            domains=DOMAIN_SOURCES,
        ),
    ):
        source_group = sub.add_mutually_exclusive_group()
        source_group.add_argument(
            "--input",
            metavar="DIR",
            help="a folder of runs and responses; default: new archive files",
        )
        source_group.add_argument(
            "--since",
            metavar="DATE",
            type=date.fromisoformat,
            help="reload the archive from a day on",
        )

    load_parser = add_command("load", "load the customer file", _load_customers)
    all_parser = add_command(
        "all",
        "load, build and check",
        _load_customers,
        _build,
        _check,
        domains=build.DOMAINS,
    )
    for sub in (load_parser, all_parser):
        sub.add_argument(
            "customers", help="a CSV file with a header, or a folder of them"
        )

    for sub in (
        add_command("build", "publish the models", _build, domains=build.DOMAINS),
        add_command("check", "run the declared checks", _check, domains=build.DOMAINS),
        all_parser,
    ):
        sub.add_argument(
            "--raw",
            metavar="DIR",
            help="read raw tables in place from a folder of <table>.parquet",
        )

    sub = add_command("watch", "keep tables current from a landing folder", _watch)
    sub.add_argument("stream", choices=STREAMS)
    sub.add_argument("landing", help="the folder in which arrival-* folders appear")
    sub.add_argument("--format", choices=("json", "parquet"), default="json")
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: catch up and stop",
    )

    sub = add_command("report", "publish reports from the models", _report)
    sub.add_argument(
        "reports",
        nargs="+",
        choices=reports.REPORTS,
        metavar="NAME",
        help=", ".join(reports.REPORTS),
    )
    return parser
