"""Jobs that compute a set of reports from a consistent input snapshot and publish them together.

Each report is written as a table, and all are rendered into one Markdown document. The document's
path is recorded in the release's report.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from snapmart import documents, table_names
from snapmart.files import FileSystem
from snapmart.operators.totals import unpivot_columns, create_label_df, union_all
from snapmart.plans import exploration
from snapmart.rules import SNAPSHOT_DATE
from snapmart.sections import DASHBOARD_PAGES, EXPLORATION, Section
from snapmart.session import run_concurrently
from snapmart.sources.tables import Tables, open_tables, read_landing
from snapmart.sources.warehouse import DraftRelease, Warehouse


@dataclass(frozen=True)
class DocumentReport:
    path: str


def publish_dashboard(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish every visual on the five dashboard pages and return their data points.

    Each data point has a ``page``, a ``visual``, the ``label`` and ``sublabel`` of its row, and a
    ``value``. The tables are named ``dashboard_<visual>``.
    """
    visuals = dict.fromkeys(
        visual for page in DASHBOARD_PAGES.values() for visual in page
    )
    with Warehouse.at(spark, warehouse).draft() as draft:
        visual_dfs = _write_sections(
            draft, "dashboard", visuals, open_tables(spark, source)
        )
        points_df = union_all(
            _points(visual, visual_dfs[visual]).select(F.lit(page).alias("page"), "*")
            for page, page_visuals in DASHBOARD_PAGES.items()
            for visual in page_visuals
        )
        _write_with_document(
            draft,
            table_names.DASHBOARD_POINTS,
            points_df,
            documents.DASHBOARD_TITLE,
            documents.key_by_page(visual_dfs),
        )
    return draft.read(table_names.DASHBOARD_POINTS)


def run_exploration(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the full exploration of the raw snapshot and return it with one row per cell.

    Each cell has a ``section``, the ``label`` and ``sublabel`` of its row, its column name as
    ``measure``, and a ``number_value`` or a ``text_value``. The tables are named
    ``exploration_<section>``. The scatter plot sample is also saved, along with the shape, column
    types, a preview and a text summary.
    """
    tables = open_tables(spark, source)
    raw_df = read_landing(tables)
    with Warehouse.at(spark, warehouse).draft() as draft:
        section_dfs, _ = run_concurrently(
            spark,
            lambda: _write_sections(
                draft, "exploration", EXPLORATION, tables, as_of=as_of
            ),
            lambda: draft.write(
                table_names.EXPLORATION_SAMPLE,
                exploration.sample_age_experience(raw_df),
            ),
        )
        draft.report(
            "exploration",
            exploration.overview(raw_df, section_dfs[EXPLORATION[0]].first()),
        )
        cells_df = union_all(
            [
                *(_unpivot_section(*item) for item in section_dfs.items()),
                _column_types(raw_df),
            ]
        )
        _write_with_document(
            draft,
            table_names.EXPLORATION_CELLS,
            cells_df,
            documents.EXPLORATION_TITLE,
            documents.key_by_title(section_dfs),
        )
    return draft.read(table_names.EXPLORATION_CELLS)


def _write_sections(
    draft: DraftRelease,
    prefix: str,
    sections: Iterable[Section],
    tables: Tables,
    **options: object,
) -> dict[Section, DataFrame]:
    def write_section(section: Section) -> tuple[Section, DataFrame]:
        table = f"{prefix}_{section.name.removeprefix(f'{prefix}_')}"
        return section, draft.write(table, section.compute(tables, **options))

    return dict(
        run_concurrently(
            draft.spark, *(partial(write_section, section) for section in sections)
        )
    )


def _write_with_document(
    draft: DraftRelease,
    table: str,
    df: DataFrame,
    title: str,
    results: Mapping[str, DataFrame],
) -> None:
    """Write a table and its document to one folder, so they are published and replaced together."""
    text, _ = run_concurrently(
        draft.spark,
        lambda: documents.markdown(title, results),
        lambda: draft.write_sparse(table, df),
    )
    # Table readers ignore files whose names start with an underscore.
    path = f"{draft.folders(table)[0]}/_document.md"
    FileSystem(draft.spark, path).create_text(path, text)
    draft.report(f"{table}_document", DocumentReport(path))


def _points(visual: Section, df: DataFrame) -> DataFrame:
    label, sublabel = visual.labels
    if not visual.plotted:
        metrics_df = df.select(*(F.col(name).cast("double") for name in df.columns))
        df, label = unpivot_columns(metrics_df, "label", "value"), F.col("label")
    value = F.col(visual.plotted or "value").cast("double").alias("value")
    return df.select(F.lit(visual.name).alias("visual"), label, sublabel, value)


def _unpivot_section(section: Section, df: DataFrame) -> DataFrame:
    def build_cell_sql(name: str, is_numeric: bool) -> str:
        number_sql, text_sql = (name, "NULL") if is_numeric else ("NULL", name)
        values_sql = (
            f"double({number_sql}) AS number_value, string({text_sql}) AS text_value"
        )
        return f"struct('{name}' AS measure, {values_sql})"

    measure_schema = df.drop(*section.keys).schema
    cells_sql = ", ".join(
        build_cell_sql(f.name, isinstance(f.dataType, NumericType))
        for f in measure_schema
    )
    section_col = F.lit(section.name).alias("section")
    return df.select(
        section_col, *section.labels, F.expr(f"inline(array({cells_sql}))")
    )


def _column_types(raw_df: DataFrame) -> DataFrame:
    type_map = F.create_map(
        *(F.lit(text) for column in raw_df.dtypes for text in column)
    )
    return create_label_df(raw_df.sparkSession, "label", raw_df.columns).withColumns(
        {
            "section": F.lit("column_types"),
            "measure": F.lit("type"),
            "text_value": type_map[F.col("label")],
        }
    )
