"""End-to-end job that builds every warehouse layer from an export."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import table_names
from snapmart.functions.numbers import round_to_cents
from snapmart.layers import clean, mart, raw
from snapmart.operators.totals import union_all
from snapmart.plans.mart import PAYROLL_TYPE
from snapmart.rules import SNAPSHOT_DATE
from snapmart.sources.warehouse import DraftRelease, Release, Warehouse

_Stage = Callable[[DraftRelease], None]

# Tables included in the control totals, mapped to their layers.
_LAYERS = {
    table_names.LANDING: "raw",
    table_names.CLEAN: "clean",
    **dict.fromkeys(mart.STAR_TABLES, "mart"),
    table_names.REJECTED: "rejected",
}


def run_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load an export, build and validate the clean layer and mart, and return control totals.

    All layers are published atomically as one release, along with each stage's report. If a stage
    fails or the run is interrupted, readers still see the previous release and it is safe to rerun.
    With a ``run_id``, completed stages are checkpointed and skipped on a rerun with the same id.
    Rejected files and rows are quarantined, and fail the run only in ``strict`` mode.
    """
    # Each stage is keyed by the name of the report that marks it as complete.
    stages: dict[str, _Stage] = {
        "load": lambda draft: raw.replace_landing(draft, source, strict),
        "clean": lambda draft: clean.rebuild(draft, source=draft, as_of=as_of),
        "star": lambda draft: mart.rebuild(draft, source=draft, strict=strict),
        "mart_checks": mart.run_checks,
    }
    target = Warehouse.at(spark, warehouse)
    with target.draft() as draft:
        raw.create_landing(draft)
        clean.reset_layer(draft)
        if run_id:
            raw.forget_loads(draft)
            draft.adopt(_run_pending_stages(stages, target.of_run(run_id)))
        else:
            for stage in stages.values():
                stage(draft)
        return _compute_control_totals(draft)


def _run_pending_stages(
    stages: Mapping[str, _Stage], staging_warehouse: Warehouse
) -> Release:
    for report_name, stage in stages.items():
        if report_name not in staging_warehouse.current().reports:
            with staging_warehouse.draft() as draft:
                stage(draft)
    return staging_warehouse.current()


def _compute_control_totals(release: Release) -> DataFrame:
    """Compute each table's row count and salary total by reading back its files."""
    tables = list(_LAYERS)
    rows_df = union_all(
        _select_salaries(release.read(table), i) for i, table in enumerate(tables)
    )
    table_ids_df = release.spark.range(len(tables), numPartitions=1).selectExpr(
        "int(id) AS no"
    )
    return (
        union_all([table_ids_df, rows_df])
        .groupBy("no")
        .agg(
            F.expr("count(is_row) AS row_count"), F.expr("sum(salary) AS salary_total")
        )
        .select(
            F.get(F.lit(tables), "no").alias("table_name"),
            F.get(F.lit(list(_LAYERS.values())), "no").alias("layer"),
            "row_count",
            F.col("salary_total").cast(PAYROLL_TYPE),
        )
    )


def _select_salaries(df: DataFrame, table_id: int) -> DataFrame:
    salary = round_to_cents("salary" if "salary" in df.columns else "NULL")
    return df.select(
        F.expr(f"{table_id} AS no"), F.expr("true AS is_row"), salary.alias("salary")
    )
