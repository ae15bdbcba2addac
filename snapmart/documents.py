"""Render job results as Markdown reports for users without a BI tool."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import table_names
from snapmart.jobs import quality, star
from snapmart.layers import clean
from snapmart.layers.mart import RECONCILED_TABLES
from snapmart.plans.mart import Filters
from snapmart.rules import SNAPSHOT_DATE
from snapmart.sections import DASHBOARD_PAGES, EXPLORATION, Section
from snapmart.session import run_concurrently
from snapmart.sources.tables import Tables, open_tables

DASHBOARD_TITLE = "The workforce"
EXPLORATION_TITLE = "The snapshot as it was delivered"

# Results are sorted by these columns first, then by the remaining columns from left to right.
_RANK_COLUMNS = ("column_name", "anomaly", "position", "salary_rank")


def quality_document(
    spark: SparkSession, source: str, as_of: date | None = None
) -> str:
    """Render a snapshot's data quality report: issues, repairs and check results per layer."""
    tables = open_tables(spark, source)
    as_of = clean.resolve_snapshot_date(tables, as_of)
    sections = [
        Section("The snapshot", quality.clean_summary_report),
        Section("Issues in the delivered rows", quality.data_quality_report),
        Section("Repairs per row", quality.correction_distribution),
        Section("Checks of the clean layer", quality.clean_layer_scorecard),
    ]
    if tables.has(table_names.FACT):
        sections.append(Section("Checks of the mart", quality.check_mart))
    if clean.is_current(tables) and all(map(tables.has, RECONCILED_TABLES)):
        sections.append(Section("From layer to layer", star.reconcile_layers))
    results = _compute_sections(sections, tables, as_of=as_of)
    return markdown(f"Data quality of the snapshot of {as_of}", key_by_title(results))


def exploration_document(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DATE
) -> str:
    """Render a profile of the raw snapshot: its columns, distributions and anomalies."""
    results = _compute_sections(EXPLORATION, open_tables(spark, source), as_of=as_of)
    return markdown(EXPLORATION_TITLE, key_by_title(results))


def dashboard_document(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> str:
    """Render every visual on the five dashboard pages with the same filters applied."""
    visuals = dict.fromkeys(
        visual for page in DASHBOARD_PAGES.values() for visual in page
    )
    results = _compute_sections(visuals, open_tables(spark, source), filters=filters)
    title = f"{DASHBOARD_TITLE} with {filters}" if filters else DASHBOARD_TITLE
    return markdown(title, key_by_page(results))


DOCUMENT_BUILDERS = {
    "quality": quality_document,
    "exploration": exploration_document,
    "dashboard": dashboard_document,
}


def sort_for_display(df: DataFrame) -> DataFrame:
    """Sort a job's result for display. Jobs return unordered rows to avoid the cost of a sort."""
    sort_columns = sorted(df.columns, key=lambda column: column not in _RANK_COLUMNS)
    return df.orderBy(*map(F.asc_nulls_last, sort_columns))


def key_by_title(results: Mapping[Section, DataFrame]) -> dict[str, DataFrame]:
    """Key the results by section title."""
    return {section.title: df for section, df in results.items()}


def key_by_page(results: Mapping[Section, DataFrame]) -> dict[str, DataFrame]:
    """Key the results by page and visual title, with an entry for each page a visual is on."""
    return {
        f"{page.title()}: {visual.title}": results[visual]
        for page, visuals in DASHBOARD_PAGES.items()
        for visual in visuals
    }


def markdown(title: str, results: Mapping[str, DataFrame]) -> str:
    """Collect and render all rows as Markdown. Results are aggregates, one row per label or bin."""

    def render_section(heading: str, df: DataFrame) -> str:
        rows = sort_for_display(df).collect()
        lines = map(_format_row, [df.columns, ["---"] * len(df.columns), *rows])
        return "\n".join([f"## {heading}\n", *lines])

    spark = next(iter(results.values())).sparkSession
    parts = run_concurrently(
        spark, *(partial(render_section, *entry) for entry in results.items())
    )
    return "\n\n".join([f"# {title}", *parts])


def _compute_sections(
    sections: Iterable[Section], tables: Tables, **options: object
) -> dict[Section, DataFrame]:
    tasks = {
        section: partial(section.compute, tables, **options) for section in sections
    }
    return dict(zip(tasks, run_concurrently(tables.spark, *tasks.values())))


def _format_row(values: Iterable[object]) -> str:
    return f"| {' | '.join(map(_format_cell, values))} |"


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.2f}"
    return (
        "" if value is None else " ".join(str(value).splitlines()).replace("|", "\\|")
    )
