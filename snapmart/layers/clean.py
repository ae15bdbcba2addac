"""The clean layer: one repaired row per landing row."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapmart import rules, schemas, table_names
from snapmart.errors import ValidationError, reconcile
from snapmart.functions.dates import tenure_years
from snapmart.layers.raw import BEFORE_MERGES
from snapmart.operators.sizing import SizedFrame, materialize, measure
from snapmart.plans import clean_quality, cleaning
from snapmart.plans.clean_quality import (
    BLOCKING_CHECKS,
    CLEAN_ROW_COUNT_CHECK,
    RAW_ROW_COUNT_CHECK,
    UNIQUE_IDS_CHECK,
    get_null_check_name,
)
from snapmart.session import run_concurrently
from snapmart.sources.tables import Tables, read_landing
from snapmart.sources.warehouse import DraftRelease, Release

_ORIGIN = "clean_origin"


@dataclass(frozen=True)
class CleanReport:
    as_of: date
    rows: int
    corrected_rows: int
    rows_without_id: int
    repeated_ids: int
    rows_with_repeated_id: int
    unreadable_hire_dates: int


@dataclass(frozen=True)
class Origin:
    """Lineage of a clean table: the warehouse landing folders and as-of date it was built from."""

    landing_folders: list[str]
    as_of: str


@dataclass(frozen=True)
class CheckReport:
    counts: dict[str, int | None]


@dataclass(frozen=True)
class ExportReport:
    folder: str


def reset_layer(draft: DraftRelease) -> None:
    """Reset the clean layer to an empty clean table."""
    draft.create(table_names.CLEAN, schemas.STAMPED_CLEAN, schemas.CLEAN_COMMENT)
    draft.drop(table_names.REPEATED_IDS)
    draft.report(_ORIGIN, Origin([], str(rules.SNAPSHOT_DATE)))


def rebuild(
    draft: DraftRelease, source: Tables, as_of: date = rules.SNAPSHOT_DATE
) -> None:
    """Write the clean table, with the same timestamp on all rows, and run its quality checks."""
    raw_df = read_landing(source)
    clean_df = cleaning.clean(raw_df, as_of).withColumn(
        "cleaned_at", F.current_timestamp()
    )
    draft.write(table_names.CLEAN, clean_df, schemas.CLEAN_COMMENT)
    draft.report(_ORIGIN, Origin(_get_landing_folders(source), str(as_of)))
    draft.reports.pop(BEFORE_MERGES, None)
    run_checks(draft, raw_df, as_of)


def run_checks(draft: DraftRelease, raw_df: DataFrame, as_of: date) -> None:
    """Run the quality suite on the written table, report the results, and save the duplicate ids.

    Row count mismatches and failed repairs fail the job. Missing ids, duplicate ids and unparseable
    dates are only reported, because no repair could have prevented them.
    """
    counts, duplicate_counts, raw_counts = run_concurrently(
        draft.spark,
        lambda: clean_quality.compute_row_checks(draft.read(table_names.CLEAN), as_of)
        .first()
        .asDict(),
        lambda: _write_duplicate_ids(draft),
        lambda: raw_df.selectExpr(
            "count(*) AS rows", "count(hire_date) AS hire_dates"
        ).first(),
    )
    row_count = counts[CLEAN_ROW_COUNT_CHECK]
    null_id_count = counts[get_null_check_name("employee_id")]
    totals = {
        RAW_ROW_COUNT_CHECK: raw_counts.rows,
        UNIQUE_IDS_CHECK: row_count
        - null_id_count
        - duplicate_counts.rows
        + duplicate_counts.ids,
    }
    draft.report("clean_checks", CheckReport(totals | counts))

    reconcile(raw_rows=raw_counts.rows, clean_rows=row_count)
    if failed_checks := {
        check: counts[check] for check in BLOCKING_CHECKS if counts[check]
    }:
        raise ValidationError(f"Clean rows fail checks: {failed_checks}")

    report = CleanReport(
        as_of=as_of,
        rows=row_count,
        corrected_rows=counts["corrected_rows"] or 0,
        rows_without_id=null_id_count,
        repeated_ids=duplicate_counts.ids,
        rows_with_repeated_id=duplicate_counts.rows,
        unreadable_hire_dates=raw_counts.hire_dates
        - (row_count - counts[get_null_check_name("hire_date")]),
    )
    draft.report("clean", report)


def export(draft: DraftRelease, clean: DataFrame) -> DataFrame:
    """Export clean rows to CSV, report the output folder, and return the rows read back from it."""
    exported_df = draft.write_csv(
        table_names.CLEAN_EXPORT, clean, schemas.CLEAN_COMMENT
    )
    draft.report("export", ExportReport(*draft.folders(table_names.CLEAN_EXPORT)))
    return exported_df


def is_current(tables: Tables) -> bool:
    """Return whether the clean table exists and no later load or merge has made it stale."""
    if not tables.has(table_names.CLEAN):
        return False
    landing_folders = _get_landing_folders(tables)
    origin = _get_origin(tables)
    return (
        not landing_folders
        or origin is None
        or origin.landing_folders == landing_folders
    )


def resolve_snapshot_date(tables: Tables, as_of: date | None = None) -> date:
    """Return the tenure reference date: ``as_of``, else the last run's date, else the default."""
    origin = _get_origin(tables)
    return as_of or (
        date.fromisoformat(origin.as_of) if origin else rules.SNAPSHOT_DATE
    )


def read_or_derive(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Read the clean table if it ``is_current``; otherwise derive it from the landing table."""
    if is_current(tables):
        return _read_stored(tables, as_of)
    return cleaning.clean(read_landing(tables), resolve_snapshot_date(tables, as_of))


def read_labels(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Like ``read_or_derive``, for jobs that need only the ids, the hire fields and the labels.

    The repairs neither add nor remove any of these, so no medians have to be computed.
    """
    if is_current(tables):
        return _read_stored(tables, as_of)
    return cleaning.with_hire_fields(
        read_landing(tables), resolve_snapshot_date(tables, as_of)
    )


def read_duplicate_ids(tables: Tables) -> SizedFrame:
    """Read the duplicate ids stored in a current clean layer, or compute them from the rows."""
    if is_current(tables) and tables.has(table_names.REPEATED_IDS):
        return measure(tables.read(table_names.REPEATED_IDS))
    return materialize(clean_quality.repeated_ids(read_labels(tables)))


def _read_stored(tables: Tables, as_of: date | None) -> DataFrame:
    """Read the clean table, recomputing tenure (its only date-dependent column) for a new date."""
    clean_df = tables.read(table_names.CLEAN).selectExpr(*schemas.CLEAN.names)
    if as_of in (None, resolve_snapshot_date(tables)):
        return clean_df
    return clean_df.withColumn("tenure_years", tenure_years("hire_date", as_of))


def _get_origin(tables: Tables) -> Origin | None:
    origin_report = isinstance(tables, Release) and tables.reports.get(_ORIGIN)
    return Origin(**origin_report) if origin_report else None


def _get_landing_folders(tables: Tables) -> list[str]:
    landing_table = isinstance(tables, Release) and tables.tables.get(
        table_names.LANDING
    )
    return landing_table.folders if landing_table else []


def _write_duplicate_ids(draft: DraftRelease) -> Row:
    """Write the duplicate ids table and return counts of those ``ids`` and their ``rows``."""
    duplicate_ids_df = clean_quality.repeated_ids(draft.read(table_names.CLEAN))
    written_df = draft.write_sparse(table_names.REPEATED_IDS, duplicate_ids_df)
    return written_df.selectExpr(
        "count(*) AS ids", "coalesce(sum(copies), 0) AS rows"
    ).first()
