"""Aggregate corpus-wide counts into a fixed-shape table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def aggregate_count_table(
    df: DataFrame,
    add_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build an integer count table by calling ``add_counts(table, batch)`` on every batch of ``df``.

    Each task accumulates a partial table, and Spark sums the partial tables by row index. The data collected to
    the driver is bounded by ``shape``, regardless of corpus size.
    """
    count_cols = [f"count_{column}" for column in range(shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(shape, np.int64)
        for batch in batches:
            add_counts(local_counts, batch)
        nonzero_rows = np.flatnonzero(local_counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *(column[nonzero_rows] for column in local_counts.T)],
            ["row", *count_cols],
        )

    partial_counts = df.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["row", *count_cols])
    )
    row_indices, *sums = (
        partial_counts.groupBy("row").sum(*count_cols).toArrow().columns
    )
    table = np.zeros(shape, np.int64)
    table[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return table
