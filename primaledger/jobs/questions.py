"""Run predefined queries on Mexican insurers from the command line."""

from collections.abc import Collection

from primaledger.errors import InputError
from primaledger.indicators import questions
from primaledger.jobs.loading import JobResult
from primaledger.jobs.regulators import MX_RESULTS_TABLE
from primaledger.operators.rows import format_for_display
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder

QUESTIONS = ("top", "losses", "latest", "compare")


def ask(
    source: TableFolder,
    question: str,
    concept: str = questions.OPERATING_PROFIT,
    year: int | None = None,
    entities: Collection[str] | None = None,
    loaded: Warehouse | None = None,
) -> JobResult:
    """Run a predefined query on the classified Mexican income statement, or on the loaded statements as filed.

    ``top`` uses ``year`` if given, otherwise the latest reporting date. ``latest`` filters to ``entities`` if given,
    otherwise it covers all insurers. ``compare`` requires both ``year`` and ``entities``.
    """
    income = loaded.read(MX_RESULTS_TABLE) if loaded else source.table("mx_income")
    match question:
        case "top" if year:
            result = questions.get_top_in_year(income, year, concept)
        case "top":
            result = questions.get_top_at_latest_date(income, concept)
        case "losses":
            result = questions.get_losses_at_latest_date(income, concept)
        case "latest":
            filtered_income = (
                income.filter(income["entidad"].isin(*entities)) if entities else income
            )
            result = questions.get_latest_per_insurer(filtered_income, concept)
        case "compare" if year and entities:
            result = questions.compare_insurers(income, entities, year, concept)
        case _:
            raise InputError(
                f"Ask one of {', '.join(QUESTIONS)}; compare needs a year and entities"
            )
    return JobResult(result, format_for_display(result))
