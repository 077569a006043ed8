"""Versioned Parquet tables with atomic commits.

Spark writes new rows to an unreferenced folder, ``<table>/_data/v<number>-<id>``. A small manifest,
``<table>/_versions/<number>.json``, then lists the folders that make up the table. It is committed with a single
rename, and the highest-numbered manifest is the current version. Wherever a job fails, readers see either the old
version or the new one. Reads in progress are unaffected, because data files are never modified, moved or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primaledger import storage
from primaledger.errors import InputError
from primaledger.functions.formulas import quoted

IDENTITY_QUERY = "SELECT * FROM {rows}"
# Retention: keep the latest KEEP_VERSIONS versions, plus any that was current within the last KEEP_DAYS days.
KEEP_VERSIONS, KEEP_DAYS = 2, 7
# Minimum number of folders worth compacting.
FOLDERS_PER_COMPACTION = 4


class Layout(NamedTuple):
    """A table's storage layout. ``merge`` and ``shown`` are SQL queries over ``{rows}``.

    With a ``merge`` query, each folder is a *delta* and the deltas are merged on read. The merge must give the same
    result however the rows were previously grouped and merged. ``shown`` defines the view exposed to readers.
    """

    partition_by: Sequence[str] = ()
    merge: str = IDENTITY_QUERY
    shown: str = IDENTITY_QUERY

    def reading(self) -> str:
        return (
            self.shown.format(rows=f"({self.merge})")
            if self.merge != IDENTITY_QUERY
            else self.shown
        )


class Folder(NamedTuple):
    """The data folder of one write. ``rows`` is its row count; ``without`` lists partitions overwritten since."""

    name: str
    rows: int
    without: Sequence[str] = ()


class Version(NamedTuple):
    """A table snapshot. ``marks`` is writer metadata, such as a batch ID, committed atomically with the data."""

    number: int
    operation: str
    written_at: datetime
    rows_written: int
    schema: StructType
    layout: Layout
    folders: Sequence[Folder]
    marks: Mapping[str, int | str]

    def to_json(self) -> str:
        manifest = self._replace(
            written_at=self.written_at.isoformat(),
            schema=self.schema.jsonValue(),
            layout=self.layout._asdict(),
            folders=[folder._asdict() for folder in self.folders],
        )
        return json.dumps(manifest._asdict())

    @classmethod
    def from_json(cls, text: str) -> "Version":
        manifest = cls(**json.loads(text))
        return manifest._replace(
            written_at=datetime.fromisoformat(manifest.written_at),
            schema=StructType.fromJson(manifest.schema),
            layout=Layout(**manifest.layout),
            folders=[Folder(**folder) for folder in manifest.folders],
        )


def apply_query(query: str, rows: DataFrame) -> DataFrame:
    """Run a layout query against ``rows``."""
    return rows if query == IDENTITY_QUERY else rows.sparkSession.sql(query, rows=rows)


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to ``schema``, filling missing columns with nulls and placing extra columns last."""
    unmatched = {name.lower(): name for name in rows.columns}
    exprs = [
        (
            F.col(quoted(field.name))
            if unmatched.pop(field.name.lower(), None)
            else F.lit(None)
        )
        for field in schema
    ]
    aligned_cols = (
        expr.cast(field.dataType).alias(field.name)
        for expr, field in zip(exprs, schema)
    )
    return rows.select(*aligned_cols, *map(quoted, unmatched.values()))


class VersionedTable:
    """The versioned table at ``path``. If two writers start from the same version, the second to commit fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._data = f"{path}/_data"
        # These options enable partition discovery across multiple data folders.
        self.options = {"basePath": self._data, "ignoreInvalidPartitionPaths": "true"}

    def current(self) -> Version | None:
        """Return the latest version, if any. Numbers are contiguous, so exponential search avoids a folder listing."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )
        return self.version(latest) if latest else None

    def version(self, number: int) -> Version:
        if self._is_absent(number):
            raise InputError(f"{self.path} has no version {number}")
        return Version.from_json(storage.read_text(self.spark, self._record(number)))

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        current = self.current()
        return map(self.version, range(current.number if current else 0, 0, -1))

    def has_files(self, version: Version) -> bool:
        """Return whether all of a version's data folders still exist."""
        return all(
            storage.exists(self.spark, f"{self._data}/{folder.name}")
            for folder in version.folders
        )

    def location(self, folders: Sequence[Folder]) -> str:
        """Return a path or glob for ``folders``, excluding overwritten partitions. Read it with ``options``."""
        names = []
        for folder in folders:
            names += (
                [f"{folder.name}/{name}" for name in self._partitions(folder)]
                if folder.without
                else [folder.name]
            )
        return storage.build_glob(self._data, names)

    def stored(
        self, version: Version, folders: Sequence[Folder] | None = None
    ) -> DataFrame:
        """Read the unmerged rows from all or some of a version's folders."""
        reader = self.spark.read.schema(version.schema).options(**self.options)
        df = reader.parquet(self.location(folders or version.folders))
        return df.selectExpr(*map(quoted, version.schema.names))

    def read(self, version: Version) -> DataFrame:
        """Read the table as of ``version``. Each delta is merged when written, so a single delta skips the merge."""
        query = (
            version.layout.reading()
            if len(version.folders) > 1
            else version.layout.shown
        )
        return apply_query(query, self.stored(version))

    def replace(self, rows: DataFrame, layout: Layout) -> Version:
        base = self.current()
        folder, schema = self._write(base, rows, layout)
        return self._commit(base, "replace", folder.rows, schema, layout, [folder], {})

    def append(
        self,
        rows: DataFrame,
        layout: Layout,
        in_full_files: bool = False,
        **marks: int | str,
    ) -> Version:
        """Append ``rows``, allowing new or missing columns. An existing table keeps its partitioning.

        ``in_full_files`` adds a rebalance shuffle to avoid each task writing a small file to every partition.
        """
        base = self.current()
        if base:
            if base.layout.reading() != layout.reading():
                raise InputError(
                    f"The rows of {self.path} are merged by another rule than these"
                )
            rows = _align_to_schema(rows, base.schema)
            layout = base.layout
            marks = {**base.marks, **marks}
        folder, schema = self._write(base, rows, layout, in_full_files)
        folders = [*base.folders, folder] if base else [folder]
        return self._commit(base, "append", folder.rows, schema, layout, folders, marks)

    def replace_partitions(
        self, rows: DataFrame, layout: Layout, covering: Collection[str] = ()
    ) -> Version:
        """Overwrite the top-level partitions whose values appear in ``rows`` or are listed in ``covering``."""
        base = self.current()
        column = layout.partition_by[0]
        if base and list(base.layout.partition_by) != list(layout.partition_by):
            raise InputError(
                f"{self.path} is not partitioned by {', '.join(layout.partition_by)}"
            )
        folder, schema = self._write(
            base, _align_to_schema(rows, base.schema) if base else rows, layout
        )
        retained = []
        if base:
            replaced = {
                *map(unquote, self._partitions(folder)),
                *(f"{column}={value}" for value in covering),
            }
            for base_folder in base.folders:
                partitions = self._partitions(base_folder)
                excluded = [name for name in partitions if unquote(name) in replaced]
                if excluded != partitions:
                    retained.append(
                        base_folder._replace(without=[*base_folder.without, *excluded])
                    )
        return self._commit(
            base,
            "replace partitions",
            folder.rows,
            schema,
            layout,
            [*retained, folder],
            {},
        )

    def compact(self, fully: bool = False) -> Version | None:
        """Compact the newest folders into one, starting at the oldest that is no larger than all later ones combined.

        This keeps both the rewrites per row and the folder count logarithmic. ``fully`` compacts all folders.
        Returns the new version, or ``None`` if no compaction was needed.
        """
        base = self.current()
        sizes = [folder.rows for folder in base.folders] if base else []
        candidates = [
            i
            for i in range(len(sizes) - FOLDERS_PER_COMPACTION + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if not (len(sizes) > 1 if fully else candidates):
            return None
        start_index = 0 if fully else candidates[0]
        df = self.stored(base, base.folders[start_index:])
        folder, schema = self._write(base, df, base.layout, in_full_files=True)
        folders = [*base.folders[:start_index], folder]
        return self._commit(
            base, "compact", folder.rows, schema, base.layout, folders, base.marks
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version by committing it as a new version. No data is rewritten."""
        old = self.version(number)
        if not self.has_files(old):
            raise InputError(
                f"The files of version {number} of {self.path} have been removed"
            )
        return self._commit(
            self.current(),
            f"restore {number}",
            0,
            old.schema,
            old.layout,
            old.folders,
            old.marks,
        )

    def expired(
        self, keep_versions: int = KEEP_VERSIONS, keep_days: float = KEEP_DAYS
    ) -> list[str]:
        """List the folders that no retained version references, including failed writes. Nothing is deleted."""
        retained, latest, cutoff = (
            set(),
            0,
            datetime.now(UTC) - timedelta(days=keep_days),
        )
        for n_versions, version in enumerate(self.history(), 1):
            retained |= {folder.name for folder in version.folders}
            latest = max(latest, version.number)
            if n_versions >= keep_versions and version.written_at <= cutoff:
                break
        # A folder numbered higher than the latest version may belong to a write that is still in progress.
        candidates = (
            name
            for name in storage.list_names(self.spark, self._data, "v[0-9]*-*")
            if name not in retained
        )
        return [
            f"{self._data}/{name}"
            for name in candidates
            if int(name[1:].partition("-")[0]) <= latest
        ]

    def _record(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"

    def _is_absent(self, number: int) -> bool:
        return not storage.exists(self.spark, self._record(number))

    def _partitions(self, folder: Folder) -> list[str]:
        all_partitions = storage.list_names(
            self.spark, f"{self._data}/{folder.name}", "*=*"
        )
        return sorted(set(all_partitions) - set(folder.without))

    def _write(
        self,
        base: Version | None,
        rows: DataFrame,
        layout: Layout,
        in_full_files: bool = False,
    ) -> tuple[Folder, StructType]:
        name = f"v{base.number + 1 if base else 1}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        rows = apply_query(layout.merge, rows)
        if in_full_files:
            rows = rows.hint("rebalance", *layout.partition_by)
        writer = rows.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy(*layout.partition_by)
        writer.parquet(f"{self._data}/{name}")
        return Folder(name, observation.get["rows"]), rows.schema.toNullable()

    def _commit(
        self,
        base: Version | None,
        operation: str,
        rows_written: int,
        schema: StructType,
        layout: Layout,
        folders: Sequence[Folder],
        marks: Mapping[str, int | str],
    ) -> Version:
        number = base.number + 1 if base else 1
        retained = [folder for folder in folders if folder.rows] or folders[-1:]
        version = Version(
            number,
            operation,
            datetime.now(UTC),
            rows_written,
            schema,
            layout,
            retained,
            marks,
        )
        storage.create_text(self.spark, self._record(number), version.to_json())
        return version
