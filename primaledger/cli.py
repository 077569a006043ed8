"""Command-line interface: ``python -m primaledger <job>``. Options are derived from each job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from primaledger.errors import InputError
from primaledger.feeds.chile import COMPANY_TYPES
from primaledger.feeds.landing import LandingFolder
from primaledger.feeds.provider import FULL_INCOME_COUNTRIES
from primaledger.jobs import (
    annual_views,
    backfill,
    intake,
    ledger,
    monitoring,
    provider,
    questions,
    regulators,
    report,
    tables,
)
from primaledger.jobs.loading import JobResult
from primaledger.report.audit import LOSS_RATIOS
from primaledger.session import build_session
from primaledger.sinks.warehouse import SAVE_MODES, Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.streaming import feeds
from primaledger.streaming.ledger import follow_ledger

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., JobResult]] = {
    "validate-payloads": intake.validate_payloads,
    "unpack-workbooks": intake.unpack_workbooks,
    "unpack-provider-sheets": intake.unpack_provider_sheets,
    "unpack-provider-amounts": intake.unpack_provider_amounts,
    "unpack-ar-balances": intake.unpack_ar_balances,
    "unpack-co-filings": intake.unpack_co_filings,
    "unpack-co-fields": intake.unpack_co_fields,
    "unpack-group-maps": intake.unpack_group_maps,
    "load-ar-statements": regulators.load_ar_statements,
    "load-ar-balances": regulators.load_ar_balances,
    "load-cl-statements": regulators.load_cl_statements,
    "load-co-filings": regulators.load_co_filings,
    "load-co-lines": regulators.load_co_lines,
    "load-ec-ranking": regulators.load_ec_ranking,
    "load-ec-export": regulators.load_ec_export,
    "extract-ec-insurers": regulators.extract_ec_insurers,
    "load-mx-policies": regulators.load_mx_policies,
    "load-mx-results": regulators.load_mx_results,
    "load-pe-statements": regulators.load_pe_statements,
    "load-pe-premiums": regulators.load_pe_premiums,
    "load-regulator-workbooks": regulators.load_workbooks,
    "backfill-cl": backfill.backfill_chile,
    "follow-ar-balances": feeds.follow_ar_balances,
    "follow-co-totals": feeds.follow_co_totals,
    "follow-mx-policies": feeds.follow_mx_policies,
    "follow-ledger": follow_ledger,
    "build-ledger": ledger.build_ledger,
    "publish-ledger": ledger.publish_ledger,
    "publish-ledger-detail": ledger.publish_detail,
    "publish-ledger-annual": ledger.publish_annual,
    "screen-provider-files": provider.screen_files,
    "check-provider-rates": provider.check_rates,
    "check-mx-balances": provider.check_mx_balances,
    "load-provider-income": provider.load_income,
    "load-provider-balances": provider.load_balances,
    "load-full-income": provider.load_full_income,
    "load-full-income-deliveries": provider.load_full_income_deliveries,
    "publish-annual-view": annual_views.publish_annual,
    "build-annual-ledger": annual_views.build_annual_ledger,
    "refresh-views": annual_views.refresh_views,
    "publish-report": report.publish_report,
    "audit-report": report.audit_report,
    "build-report": report.report_from_files,
    "compare-report-rules": report.compare_rules,
    "monitor": monitoring.monitor,
    "list-restatements": monitoring.list_restatements,
    "ask": questions.ask,
    "table-history": tables.show_history,
    "table-changes": tables.show_changes,
    "table-restore": tables.restore,
    "table-compact": tables.compact,
    "table-expired": tables.list_expired,
}

# The argparse settings for each job parameter. DataFrame parameters aren't exposed on the command line.
OPTIONS = {
    "source": {"help": "folder of input tables; with --landed, of landed files"},
    "target": {"help": "warehouse folder to write to"},
    "loaded": {
        "help": "warehouse folder whose loaded tables to read instead of the source's"
    },
    "output": {"help": "folder to write files under"},
    "report": {"help": "the output folder of publish-report, or a report's JSON file"},
    "ranking_export": {"help": "the registry's CSV file of all industries' figures"},
    "directory_export": {"help": "the registry's CSV file of company names"},
    "table": {},
    "version": {"type": int},
    "keep_versions": {"type": int, "help": "how many of the newest versions to keep"},
    "keep_days": {
        "type": float,
        "help": "also keep any version that was the table within so many days",
    },
    "mode": {"choices": SAVE_MODES},
    "year": {"type": int},
    "years": {"type": int, "nargs": "+"},
    "years_back": {"type": int},
    "as_of": {"type": date.fromisoformat, "help": "the day that counts as today"},
    "company_types": {"choices": COMPANY_TYPES, "nargs": "+"},
    "min_companies": {"type": int},
    "countries": {"choices": FULL_INCOME_COUNTRIES.values(), "nargs": "+"},
    "vista": {"choices": annual_views.VIEW_TITLES},
    "vistas": {"choices": annual_views.VIEW_TITLES, "nargs": "+"},
    "feeds": {"choices": regulators.WORKBOOK_LOADERS, "nargs": "+"},
    "sheets": {"nargs": "+"},
    "max_files_per_batch": {"type": int},
    "replay": {
        "action": "store_true",
        "help": "start from the snapshots of an earlier run",
    },
    "figures_only": {"action": "store_true", "help": "leave out groups and news"},
    "include_market_rows": {
        "action": "store_true",
        "help": "count a market's total rows like companies",
    },
    "loss_ratio_basis": {
        "choices": LOSS_RATIOS,
        "help": "the premiums that the audit divides claims by",
    },
    "news_site": {"help": "the address that the bulletin's article links start with"},
    "check": {"choices": monitoring.CHECKS},
    "question": {"choices": questions.QUESTIONS},
    "concept": {},
    "entities": {"nargs": "+"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="primaledger")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            if parameter.name in OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
        if "source" in parameters:
            subparser.add_argument(
                "--landed",
                action="store_true",
                help="read files at <source>/<delivery>/<feed>/",
            )
        if "target" in parameters or "loaded" in parameters:
            subparser.add_argument(
                "--schema", default="insurance", help="catalog schema of the warehouse"
            )
        if "target" in parameters:
            subparser.add_argument(
                "--dry-run",
                action="store_true",
                help="report on the result without storing it",
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            help="how many rows to print of summary and rejects",
        )
    return parser


def _build_job_arguments(spark: SparkSession, cli_args: dict) -> dict:
    job_args = {name: value for name, value in cli_args.items() if name in OPTIONS}
    if job_args.get("source"):
        job_args["source"] = (LandingFolder if cli_args["landed"] else TableFolder)(
            spark, cli_args["source"]
        )
    for name in ("target", "loaded"):
        if job_args.get(name):
            job_args[name] = Warehouse(
                spark,
                cli_args[name],
                cli_args["schema"],
                cli_args.get("dry_run", False),
            )
    return job_args


def _show_dataframe(title: str, df: DataFrame, n_rows: int) -> None:
    print(title)
    df.orderBy(*df.columns).show(n_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary and rejects. Return exit status 1 if the input is unusable."""
    cli_args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("primaledger").setLevel(logging.INFO)
    try:
        result = JOBS[cli_args["job"]](
            **_build_job_arguments(build_session(), cli_args)
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    _show_dataframe("Summary", result.summary, cli_args["show"])
    if result.rejects is not None:
        _show_dataframe("Rejects and warnings", result.rejects, cli_args["show"])
    return 0
