"""The sink for every job: a catalog schema whose tables are versioned Parquet folders under one location."""

import logging
import re
import threading
from collections.abc import Collection, Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from primaledger import storage
from primaledger.errors import InputError
from primaledger.functions.formulas import finite_or_null, literal, quoted
from primaledger.operators.rows import with_columns
from primaledger.versions import IDENTITY_QUERY, Layout, Version, VersionedTable

log = logging.getLogger(__name__)

SAVE_MODES = ("replace", "append")


class WriteResult(NamedTuple):
    """The table after a write and the number of rows written."""

    table: DataFrame
    rows_written: int


def sanitize_for_storage(df: DataFrame) -> DataFrame:
    """Cast timestamps to dates, and replace NaN and infinity with null so they don't corrupt sums."""
    replacements = {}
    for name, data_type in df.dtypes:
        if data_type in ("float", "double"):
            replacements[name] = finite_or_null(quoted(name))
        elif data_type in ("timestamp", "timestamp_ntz"):
            replacements[name] = f"to_date({quoted(name)})"
    return with_columns(df, **replacements)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid name for a schema, table or view")
    return name


class Warehouse:
    """Tables at ``location/<table>``, and views on them, registered in the catalog under ``schema``.

    Every write atomically commits a new table version, and the versions are the source of truth. If a catalog entry
    is stale or missing, as happens between runs without a metastore, the table is registered again on next use.
    With ``dry_run``, writing tables and publishing views change nothing, and a write returns the rows it would
    have stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str = "insurance",
        dry_run: bool = False,
    ):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.schema = _validate_identifier(schema)
        self.dry_run = dry_run
        self._catalog_lock = threading.RLock()
        self._registered: dict[str, int] = {}
        if spark.catalog.databaseExists(schema):
            registered_location = storage.qualify_path(
                spark, unquote(spark.catalog.getDatabase(schema).locationUri)
            )
            if registered_location != self.location:
                raise InputError(
                    f"Schema {schema} belongs to {registered_location}: name that folder, or another schema"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse on shared storage. Its files last until the application ends."""
        folder = storage.create_scratch_folder(spark)
        return cls(spark, folder, schema=f"scratch_{folder[-12:]}")

    @classmethod
    def preview(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty dry-run warehouse, where jobs return their output and rejected rows without storing them."""
        return cls(
            spark,
            f"{storage.get_checkpoint_folder(spark)}/preview",
            schema="primaledger_preview",
            dry_run=True,
        )

    def name(self, table: str) -> str:
        return f"{self.schema}.{_validate_identifier(table)}"

    def path(self, table: str) -> str:
        return f"{self.location}/{_validate_identifier(table)}"

    def versions(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(table))

    def holds(self, table: str) -> bool:
        """Return whether the table or view exists."""
        exists_in_storage = self.versions(table).current() or storage.has_files(
            self.spark, self.path(table)
        )
        return bool(exists_in_storage) or self.spark.catalog.tableExists(
            self.name(table)
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a view, or a table snapshot (current or at ``version``) that is isolated from later writes.

        An unversioned folder of Parquet files is also read as a table.
        """
        versioned_table = self.versions(table)
        if version is not None:
            return versioned_table.read(versioned_table.version(version))
        if current := versioned_table.current():
            self.register(table, current)
            return versioned_table.read(current)
        if storage.has_files(self.spark, self.path(table)):
            df = self.spark.read.parquet(self.path(table), mergeSchema=True)
            self.attach(table, self.path(table), df.schema)
            return df
        if not self.spark.catalog.tableExists(self.name(table)):
            raise InputError(f"{table} has not been loaded into {self.location}")
        return self.spark.table(self.name(table))

    def keep(self, df: DataFrame) -> DataFrame:
        """Stage an intermediate result for reuse by several job steps. A dry run returns ``df`` without staging it."""
        return df if self.dry_run else storage.staged(df)

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "replace",
        partition_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite or append to a table, creating the schema and table if they don't exist.

        An append may add new columns.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        sanitized = sanitize_for_storage(df)
        layout = Layout(partition_by)
        if self.dry_run:
            return WriteResult(sanitized, 0)
        if mode == "replace":
            return self._stored(
                table, self.versions(table).replace(sanitized, layout), df.columns
            )
        return self._stored(
            table, self._adopted(table, layout).append(sanitized, layout), df.columns
        )

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str],
        covering: Collection[str] = (),
    ) -> WriteResult:
        """Overwrite the partitions present in ``df``, by first partition column, in a single version.

        Partition values in ``covering`` are overwritten even if ``df`` has no rows for them. Others are not rewritten.
        """
        sanitized = sanitize_for_storage(df)
        layout = Layout(partition_by)
        if self.dry_run:
            return WriteResult(sanitized, 0)
        version = self._adopted(table, layout).replace_partitions(
            sanitized, layout, covering
        )
        return self._stored(table, version, df.columns)

    def register(self, table: str, version: Version) -> None:
        """Register a version in the catalog. A table stored as deltas becomes a view that merges ``<table>_deltas``."""
        versioned_table = self.versions(table)
        read_query = version.layout.reading()
        with self._catalog_lock:
            if self.dry_run or self._registered.get(table, 0) >= version.number:
                return
            physical_table = (
                table if read_query == IDENTITY_QUERY else f"{table}_deltas"
            )
            self.attach(
                physical_table,
                versioned_table.location(version.folders),
                version.schema,
                versioned_table.options,
            )
            if physical_table != table:
                self.publish_view(
                    table,
                    read_query.format(rows=self.name(physical_table)),
                    f"The merged rows of {physical_table}.",
                )
            self._registered[table] = version.number

    def attach(
        self,
        table: str,
        path: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register Parquet files as an external table without modifying them.

        If the table definition is unchanged, only its location is updated, so readers never find the table missing.
        """
        if self.dry_run:
            return
        name = self.name(table)
        location = literal(storage.qualify_path(self.spark, path))
        options_sql = ", ".join(
            f"{option} {literal(value)}" for option, value in (options or {}).items()
        )
        definition = f"({schema.toNullable().toDDL()}) USING parquet {options_sql and f'OPTIONS ({options_sql})'}"
        digest = sha256(definition.encode()).hexdigest()
        with self._catalog_lock:
            if not self.spark.catalog.databaseExists(self.schema):
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {literal(self.location)}"
                )
            elif self.spark.catalog.tableExists(name):
                if (
                    self.spark.sql(f"SHOW TBLPROPERTIES {name} ('definition')")
                    .first()
                    .value
                    == digest
                ):
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                    return
                self.spark.sql(f"DROP TABLE {name}")
            properties = f"TBLPROPERTIES (definition '{digest}')"
            self.spark.sql(
                f"CREATE TABLE {name} {definition} LOCATION {location} {properties}"
            )

    def publish_view(
        self,
        view: str,
        query: str,
        comment: str,
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a view. ``column_comments`` must list all its columns, in order."""
        if self.dry_run:
            log.info("%s would be: %s", self.name(view), query)
            return
        columns = ", ".join(
            f"{name} COMMENT {literal(text)}"
            for name, text in (column_comments or {}).items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(view)} {f'({columns})' if columns else ''} "
            f"COMMENT {literal(comment)} AS {query}"
        )

    def _adopted(self, table: str, layout: Layout) -> VersionedTable:
        """Return the versioned table to write to, first copying any unversioned Parquet data into a version."""
        versioned_table = self.versions(table)
        if (
            storage.has_files(self.spark, self.path(table))
            and not versioned_table.current()
        ):
            versioned_table.replace(self.read(table), layout)
        return versioned_table

    def _stored(
        self, table: str, version: Version, columns: Sequence[str]
    ) -> WriteResult:
        log.info(
            "Wrote %d rows to %s, now in version %d",
            version.rows_written,
            self.name(table),
            version.number,
        )
        self.register(table, version)
        return WriteResult(
            self.versions(table).read(version).selectExpr(*map(quoted, columns)),
            version.rows_written,
        )
