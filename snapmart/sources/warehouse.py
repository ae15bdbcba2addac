"""A file-based warehouse with atomic multi-table commits and snapshot isolation for readers.

Spark's overwrite mode deletes a table before rewriting it, and cannot replace multiple tables
atomically. Jobs therefore write each table to a new folder, validate it, and then publish a
release: a small JSON manifest that lists the folders of every table::

    <root>/tables/<table>/<random id>/part-*.parquet
    <root>/releases/0000000007.json

The highest-numbered release is current. Publishing is a single rename, so a job that fails before
it has no visible effect and is safe to rerun. Published folders are immutable, so a reader keeps
a consistent snapshot for as long as it runs.

A long-running job can checkpoint completed stages as private releases under
``<root>/runs/<run id>``, which are not visible to readers.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapmart.errors import MissingInputError, PublishConflictError, SnapmartError
from snapmart.files import FileSystem
from snapmart.session import make_unique_path
from snapmart.sources.csv_export import read_csv, write_csv

log = logging.getLogger(__name__)

# Compact this many appends into one folder so that streams do not accumulate small files.
APPENDS_PER_FOLDER = 100

# A local rename overwrites its target, so publishing must be serialized across threads.
_publish_lock = threading.Lock()


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in the release manifest. Folders are relative to the warehouse root."""

    schema: dict[str, Any]
    folders: list[str]
    comment: str | None = None
    format: str = "parquet"
    appends: int = 0
    """Number of trailing folders that each hold a single uncompacted append."""


@dataclass
class Release:
    """A point-in-time snapshot of the warehouse's tables and job reports."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, TableMetadata]
    reports: dict[str, dict[str, Any]]
    _opened: dict[str, tuple[TableMetadata, DataFrame]] = field(
        default_factory=dict, repr=False
    )

    def has(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        """Return the full paths of a table's data folders."""
        return [f"{self.root}/{folder}" for folder in self._stored(table).folders]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._stored(table).schema)

    def read(self, table: str) -> DataFrame:
        """Read a table, reusing the DataFrame across calls to avoid repeated file listings."""
        metadata = self._stored(table)
        if table not in self._opened or self._opened[table][0] != metadata:
            self._opened[table] = (metadata, self._open(table, self.folders(table)))
        return self._opened[table][1]

    def _open(self, table: str, folders: list[str]) -> DataFrame:
        if self._stored(table).format == "csv":
            return read_csv(self.spark, folders, self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(*folders)

    def _stored(self, table: str) -> TableMetadata:
        if table not in self.tables:
            raise MissingInputError(f"The warehouse {self.root} has no table {table}.")
        return self.tables[table]


class DraftRelease(Release):
    """An uncommitted release whose writes are visible only to the job that owns it."""

    def __init__(self, base: Release) -> None:
        super().__init__(
            base.spark, base.root, base.number, dict(base.tables), dict(base.reports)
        )
        self.base = base
        self.own_folders: list[str] = []

    def create(
        self, table: str, schema: StructType, comment: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self.tables[table] = TableMetadata(schema.jsonValue(), [], comment)

    def write(self, table: str, df: DataFrame, comment: str | None = None) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the new files."""
        folder = self._new_folder(table)
        df.write.parquet(f"{self.root}/{folder}")
        self.tables[table] = TableMetadata(df.schema.jsonValue(), [folder], comment)
        return self.read(table)

    def write_sparse(
        self, table: str, df: DataFrame, comment: str | None = None
    ) -> DataFrame:
        """Like ``write``, but rebalance sparse partitions first to avoid small files."""
        return self.write(table, df.hint("rebalance"), comment)

    def write_csv(
        self, table: str, df: DataFrame, comment: str | None = None
    ) -> DataFrame:
        """Overwrite a table in CSV format and return a DataFrame backed by the new files."""
        folder = self._new_folder(table)
        write_csv(df, f"{self.root}/{folder}")
        self.tables[table] = TableMetadata(
            df.schema.jsonValue(), [folder], comment, "csv"
        )
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, comment: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return the new rows read from storage."""
        if not self.has(table):
            self.create(table, df.schema, comment)
        if self.tables[table].appends >= APPENDS_PER_FOLDER:
            self._merge_appends(table)
        metadata = self.tables[table]
        folder = self._new_folder(table)
        df.select(*self.schema(table).names).write.parquet(f"{self.root}/{folder}")
        # The initial load is the bulk of the table, so it is excluded from compaction.
        appends = metadata.appends + 1 if metadata.folders else 0
        self.tables[table] = replace(
            metadata, folders=[*metadata.folders, folder], appends=appends
        )
        return self._open(table, self.folders(table)[-1:])

    def adopt(self, other: Release) -> None:
        """Merge in the tables and reports of another release of this warehouse (metadata only)."""
        self.tables.update(other.tables)
        self.reports.update(other.reports)

    def drop(self, table: str) -> None:
        """Drop a table from this release. Its files are retained for earlier releases."""
        self.tables.pop(table, None)

    def report(self, job: str, report: Any) -> None:
        """Log a job's report (a dataclass instance) and store it in the release."""
        log.info("%s: %s", job, report)
        self.reports[job] = asdict(report)

    def _merge_appends(self, table: str) -> None:
        metadata = self.tables[table]
        compacted_folder = self._new_folder(table)
        appended_df = self._open(table, self.folders(table)[-metadata.appends :])
        appended_df.hint("rebalance").write.parquet(f"{self.root}/{compacted_folder}")
        folders = [*metadata.folders[: -metadata.appends], compacted_folder]
        self.tables[table] = replace(metadata, folders=folders, appends=0)

    def _new_folder(self, table: str) -> str:
        folder = f"tables/{table}/{uuid.uuid4().hex}"
        self.own_folders.append(f"{self.root}/{folder}")
        return folder


class Warehouse:
    """Reads and publishes the releases under a root folder."""

    def __init__(
        self, spark: SparkSession, root: str, releases_dir: str = "releases"
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = f"{self.root}/{releases_dir}"
        self._files = FileSystem(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Open the warehouse at ``root``, defaulting to a new warehouse in the shared folder."""
        return cls(spark, root or make_unique_path(spark, "warehouse"))

    def of_run(self, run_id: str) -> Self:
        """Return a run-scoped warehouse with private releases and shared table storage."""
        return type(self)(self.spark, self.root, f"runs/{quote(run_id, safe='')}")

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if nothing has been published."""
        return self.release(self._latest_number())

    def release(self, number: int) -> Release:
        """Load the warehouse snapshot for the given release number."""
        if not number:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._release_path(number)))
        tables = {
            name: TableMetadata(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(self.spark, self.root, number, tables, manifest["reports"])

    @contextmanager
    def draft(self) -> Iterator[DraftRelease]:
        """Publish the block's writes atomically as one release, or roll back if the block fails."""
        draft = DraftRelease(self.current())
        try:
            yield draft
        except BaseException:
            for folder in draft.own_folders:
                self._files.remove(folder)
            raise
        with _publish_lock:
            self._publish(draft)

    def ensure(
        self, table: str, schema: StructType, comment: str | None = None
    ) -> None:
        """Create and publish an empty table if it does not already exist."""
        if not self.current().has(table):
            with self.draft() as draft:
                draft.create(table, schema, comment)

    def superseded_folders(self, keep_releases: int) -> list[str]:
        """List the folders referenced only by releases older than the last ``keep_releases``.

        Jobs never delete published files. This list is intended for external storage cleanup.
        """
        if keep_releases < 1:
            raise SnapmartError("At least the current release has to be kept.")
        latest = self._latest_number()
        last_refs = {}
        for number in range(1, latest + 1):
            release = self.release(number)
            for table in release.tables:
                last_refs.update(dict.fromkeys(release.folders(table), number))
        return sorted(
            folder for folder, ref in last_refs.items() if ref <= latest - keep_releases
        )

    def _publish(self, draft: DraftRelease) -> None:
        latest = self.current()
        tables = _merge_changes(draft.base.tables, draft.tables, latest.tables)
        manifest = {
            "tables": {
                name: asdict(metadata) for name, metadata in sorted(tables.items())
            },
            "reports": _merge_changes(
                draft.base.reports, draft.reports, latest.reports
            ),
        }
        temp_path = f"{self._releases}/pending-{uuid.uuid4().hex}"
        self._files.create_text(temp_path, json.dumps(manifest, indent=1, default=str))
        if not self._files.rename_unless_taken(
            temp_path, self._release_path(latest.number + 1)
        ):
            self._files.remove(temp_path)
            raise PublishConflictError(
                f"Another job published to {self.root} at the same moment."
            )
        log.info("Published release %d of %s.", latest.number + 1, self.root)

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search. Numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._release_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _release_path(self, number: int) -> str:
        return f"{self._releases}/{number:010d}.json"


def _merge_changes(base: dict, draft: dict, latest: dict) -> dict:
    """Three-way merge a draft's changes into the latest release, raising on conflicts."""
    merged = dict(latest)
    for name in base.keys() | draft.keys():
        if draft.get(name) == base.get(name):
            continue
        if latest.get(name) != base.get(name):
            raise PublishConflictError(f"Another job changed {name} in the meantime.")
        if name in draft:
            merged[name] = draft[name]
        else:
            del merged[name]
    return merged
