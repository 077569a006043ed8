"""Skew-tolerant ranking, deduplication and forward fill that avoid processing a whole group in one task.

There are only six countries, and one company can account for much of a table, so a plain window over such a key
would sort much of the data in a single partition. ``order_by`` must break every tie that affects the result. Its
terms are columns, or column names with an optional `` DESC`` suffix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primaledger.storage import checkpoint_to_storage, staged

SortOrder = Sequence[Column | str]


def _parse_sort_order(order_by: SortOrder) -> SortOrder:
    return [
        F.desc(term[:-5]) if isinstance(term, str) and term.endswith(" DESC") else term
        for term in order_by
    ]


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    If ``k`` exceeds the threshold for that optimisation, all rows are ranked in parallel instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_all(df, keys, order_by).filter(F.col("rank_no") <= k)
        return ranked.withColumn("rank_no", F.col("rank_no").cast("int")).drop(
            "universe"
        )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_parse_sort_order(order_by))
    )
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    return top_k(df, keys, order_by, 1).drop("rank_no")


def rank_all(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_no``, and the group size as ``universe``.

    Range partitioning splits large groups into evenly sized slices, regardless of ties. A row's rank is its
    position in its slice plus the sizes of the group's preceding slices, so the only window runs over one row per
    slice. The sorted rows are checkpointed because both consumers must see the same partition boundaries.
    """
    order_by = _parse_sort_order(order_by)
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Struct equality treats null fields as equal, so wrapping the keys in a struct makes the join null-safe.
    indexed = checkpoint_to_storage(ordered.withColumns(position_columns)).withColumn(
        "_group", F.struct(*keys)
    )

    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("size").over(group_window.orderBy("_slice"))
    slice_offsets = (
        indexed.groupBy("_group", "_slice")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            "_group",
            "_slice",
            (cumulative_count - F.col("last_place")).alias("_shift"),
            F.sum("size").over(group_window).alias("universe"),
        )
    )
    rank = F.col("_place") + F.col("_shift")
    return indexed.join(slice_offsets, ["_group", "_slice"]).select(
        *df.columns, rank.alias("rank_no"), "universe"
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    block_size: int = 1_000,
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's previous non-null value, ordered by ``position_col``.

    Groups are split into blocks of ``block_size`` positions that are filled in parallel. Only each block's last
    non-null values are carried forward to later blocks. ``keys`` must not be null. The input is staged first
    because both steps read it.
    """
    block_keys = [*keys, "_block"]
    with_block_id = staged(
        df.selectExpr("*", f"{position_col} DIV {block_size} AS _block")
    )
    last_values = with_block_id.groupBy(*block_keys).agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(position_col))).alias(name)
            for name in columns
        )
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = last_values.select(
        *block_keys,
        *(
            F.last(name, True).over(prior_blocks_window).alias(f"_{name}")
            for name in columns
        ),
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {
        name: F.coalesce(F.last(name, True).over(block_window), f"_{name}")
        for name in columns
    }
    return (
        with_block_id.join(carried_values, block_keys)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )
