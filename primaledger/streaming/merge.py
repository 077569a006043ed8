"""Exactly-once streaming writes to merge-on-read tables.

Filings may be restated years later, so no watermark could safely evict a key. The tables themselves therefore hold
the state. A batch never rewrites stored rows: it appends a delta and records its batch ID in the same atomic
commit, which is how replayed batches are detected. Compaction keeps the number of deltas small.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from primaledger import storage
from primaledger.concurrency import run_concurrently
from primaledger.errors import InputError
from primaledger.sinks.warehouse import Warehouse, sanitize_for_storage
from primaledger.versions import Layout, Version, VersionedTable, apply_query


def checkpoint_folder(target: Warehouse, stream_name: str) -> str:
    """Return a stream's checkpoint location, which is stored alongside its tables to keep them in sync."""
    return f"{target.location}/_streams/{stream_name}"


def keep_first_by_key(key_cols: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a merge query that deduplicates by key, keeping the first row. Null keys compare as equal."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return f"SELECT * EXCEPT (_place) FROM (SELECT *, {row_number} AS _place FROM {{rows}}) WHERE _place = 1"


def aggregate_by_key(key_cols: Sequence[str], agg_functions: Mapping[str, str]) -> str:
    """Build a merge query that groups by key and applies each column's aggregate function."""
    agg_exprs = (
        f"{function}({column}) AS {column}"
        for column, function in agg_functions.items()
    )
    return f"SELECT {', '.join((*key_cols, *agg_exprs))} FROM {{rows}} GROUP BY {', '.join(key_cols)}"


@dataclass(frozen=True)
class DeltaTable:
    """A warehouse table to which a single stream appends deltas."""

    target: Warehouse
    name: str
    layout: Layout

    @property
    def versions(self) -> VersionedTable:
        return self.target.versions(self.name)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        current = self.versions.current()
        return current.marks.get("batch", -1) if current else -1

    def add(self, batch_id: int, rows: Callable[[], DataFrame]) -> DataFrame:
        """Append a batch unless an earlier attempt already committed it, and return its stored delta."""
        version = (
            self.versions.current()
            if self.last_batch() == batch_id
            else self.append(rows(), batch=batch_id)
        )
        delta_df = self.versions.stored(version, version.folders[-1:])
        return delta_df if version.rows_written else delta_df.limit(0)

    def append(self, rows: DataFrame, **marks: int | str) -> Version:
        version = self.versions.append(
            sanitize_for_storage(rows), self.layout, in_full_files=True, **marks
        )
        self.target.register(self.name, version)
        return version

    def part(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the merged rows for the keys selected by ``key_filter``, which is applied before the merge."""
        return apply_query(
            self.layout.reading(),
            key_filter(self.versions.stored(self.versions.current())),
        )

    def compact(self) -> None:
        if version := self.versions.compact():
            self.target.register(self.name, version)

    def preview(self, rows: DataFrame) -> DataFrame:
        """Return the table as it would read if it contained only ``rows``, without writing anything."""
        return apply_query(self.layout.reading(), sanitize_for_storage(rows))


@dataclass(frozen=True)
class Stream:
    """A named stream and the ``tables`` it writes to."""

    name: str
    tables: Sequence[DeltaTable]

    def __post_init__(self):
        target = self.tables[0].target
        has_checkpoint = storage.exists(
            target.spark, checkpoint_folder(target, self.name)
        )
        for table in (table for table in self.tables if target.holds(table.name)):
            current = table.versions.current()
            if not (
                current
                and "batch" in current.marks
                and (has_checkpoint or current.marks["batch"] < 0)
            ):
                raise InputError(
                    f"{table.name} exists without its stream's progress, so input could count twice"
                )

    def follow(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Process all input since the last run, then stop. ``process_batch`` must commit each batch to every table."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_ids = {table.name: table.last_batch() for table in self.tables}
            if out_of_sync := [
                name
                for name, last_id in last_ids.items()
                if last_id not in (batch_id - 1, batch_id)
            ]:
                raise InputError(
                    f"{', '.join(out_of_sync)} and the stream's progress are out of step at batch {batch_id}"
                )
            if min(last_ids.values()) < batch_id:
                process_batch(batch_df, batch_id)
            run_concurrently(target.spark, *(table.compact for table in self.tables))

        target = self.tables[0].target
        writer = stream_df.writeStream.foreachBatch(run_batch).trigger(
            availableNow=True
        )
        writer.start(
            checkpointLocation=checkpoint_folder(target, self.name)
        ).awaitTermination()
