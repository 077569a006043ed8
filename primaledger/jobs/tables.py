"""Warehouse table maintenance: version history, diffs between versions, rollback and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.functions.formulas import quoted
from primaledger.jobs.loading import JobResult
from primaledger.operators.rows import alias_columns, union_by_name
from primaledger.sinks.warehouse import Warehouse
from primaledger.versions import KEEP_DAYS, KEEP_VERSIONS, Version

HISTORY_SCHEMA = "version int, operation string, written_at timestamp, rows_written long, n_folders int"


def _get_current_version(target: Warehouse, table: str) -> Version:
    current_version = target.versions(table).current()
    if not current_version:
        raise InputError(f"{table} has no versions in {target.location}")
    return current_version


def _get_version_history(target: Warehouse, table: str) -> DataFrame:
    versions = target.versions(table).history()
    rows = [
        (v.number, v.operation, v.written_at, v.rows_written, len(v.folders))
        for v in versions
    ]
    return target.spark.createDataFrame(rows, HISTORY_SCHEMA)


def show_history(target: Warehouse, table: str) -> JobResult:
    """List a table's versions."""
    return JobResult(target.read(table), _get_version_history(target, table))


def show_changes(
    target: Warehouse, table: str, version: int | None = None
) -> JobResult:
    """Show the rows added to and removed from a table since a given version, by default the previous one.

    ``n_gained`` is the net change in a row's occurrence count, and is negative for removed rows.
    """
    current_version = _get_current_version(target, table).number
    base_version = current_version - 1 if version is None else version
    signed_df = union_by_name(
        *(
            target.read(table, n).withColumn("n_gained", F.lit(sign))
            for n, sign in ((current_version, 1), (base_version, -1))
        )
    )
    columns = [quoted(name) for name in signed_df.columns if name != "n_gained"]
    changes = (
        signed_df.groupBy(*columns)
        .agg(*alias_columns(n_gained="sum(n_gained)"))
        .filter("n_gained != 0")
    )
    total_exprs = alias_columns(
        n_added="sum(greatest(n_gained, 0))", n_removed="sum(greatest(-n_gained, 0))"
    )
    return JobResult(changes, changes.agg(*total_exprs).fillna(0))


def restore(target: Warehouse, table: str, version: int) -> JobResult:
    """Restore a table to an earlier version. The restore creates a new version, so it can also be rolled back."""
    if target.dry_run:
        return JobResult(
            target.read(table, version), _get_version_history(target, table)
        )
    target.versions(table).restore(version)
    return show_history(target, table)


def compact(target: Warehouse, table: str) -> JobResult:
    """Compact a table's appends and deltas into one folder of full-size files without changing its rows.

    Don't compact a table that is a streaming source: the stream would treat the rewritten files as new rows.
    """
    _get_current_version(target, table)
    new_version = None if target.dry_run else target.versions(table).compact(fully=True)
    return show_history(target, table)._replace(
        rows_written=new_version.rows_written if new_version else 0
    )


def list_expired(
    target: Warehouse,
    table: str,
    keep_versions: int = KEEP_VERSIONS,
    keep_days: float = KEEP_DAYS,
) -> JobResult:
    """List a table's folders that are safe to delete because no retained version references them."""
    _get_current_version(target, table)
    expired_folders = target.versions(table).expired(keep_versions, keep_days)
    folders_df = target.spark.createDataFrame(
        [(folder,) for folder in expired_folders], "folder string"
    )
    return JobResult(folders_df, folders_df)
