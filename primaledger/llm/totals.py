"""Skew-tolerant running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primaledger.storage import staged

_SLICES_PER_PARTITION = 4


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, hash_col: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_col`` over preceding rows with the same ``keys``, ordered by ``hash_col``.

    ``hash_col`` holds a 64-bit hash, so its top bits split every group into even slices regardless of skew. A row's
    result is the prefix sum within its slice plus the totals of the preceding slices, and is independent of the
    number of slices. Null keys form their own group. Ties on ``hash_col`` are broken by ``value_col``.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_bits = F.shiftright(
        hash_col, 64 - (n_partitions * _SLICES_PER_PARTITION).bit_length()
    )
    sliced = df.withColumn("slice", F.struct(*keys, top_bits.alias("top_bits")))

    group_window = Window.partitionBy(*(f"slice.{key}" for key in keys)).orderBy(
        "slice.top_bits"
    )
    slice_totals = sliced.groupBy("slice").agg(F.sum(value_col).alias("total"))
    slice_offsets = staged(
        slice_totals.select(
            "slice", (F.sum("total").over(group_window) - F.col("total")).alias("base")
        )
    )

    slice_window = (
        Window.partitionBy("slice")
        .orderBy(hash_col, value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("base") + F.sum(value_col).over(slice_window) - F.col(value_col)
    return (
        sliced.join(slice_offsets, "slice")
        .withColumn("before", prefix_sum)
        .drop("slice", "base")
    )
