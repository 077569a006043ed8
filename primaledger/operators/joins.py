"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from primaledger.operators.rows import with_columns_evaluated_once


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the per-key attributes in ``lookup_df``, such as a file's layout or a country's total.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise it splits skewed keys across tasks, but only
    when both sides come directly from a shuffle. A lookup already aggregated by the join keys would skip that
    shuffle, so its keys are passed through a generator, which makes Spark discard their known partitioning.
    """
    return df.join(
        with_columns_evaluated_once(lookup_df, **{key: key for key in keys}),
        list(keys),
        how,
    )
