"""Entity resolution for insurers with multiple spellings, names and registration numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.functions.numbers import to_whole
from primaledger.functions.text import clean_name, trimmed
from primaledger.operators.components import connected_components
from primaledger.operators.joins import join_per_key
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    with_columns,
    alias_columns,
)
from primaledger.storage import checkpoint_to_storage


def name_variants(df: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Return the most frequent spelling, spelling count and row count for each company's ``clean_name``."""
    spellings = with_columns_evaluated_once(
        df.groupBy("empresa").count(), clean_name=clean_name("empresa", aliases)
    )
    return (
        spellings.filter("clean_name IS NOT NULL")
        .groupBy("clean_name")
        .agg(
            *alias_columns(
                usual_spelling=F.min_by(
                    "empresa", F.struct(-F.col("count"), "empresa")
                ),
                n_spellings=F.count("*"),
                n_rows=F.sum("count"),
            )
        )
    )


def insurer_links(balance_records: DataFrame) -> DataFrame:
    """Resolve each Argentine (company id, name) pair to an insurer.

    Pairs that share an id or a name, directly or transitively, belong to the same insurer. ``insurer_id`` is its
    lowest company id; ``n_ids`` and ``n_names`` count its distinct ids and names. Ids that share a name are linked
    only to the lowest one rather than pairwise, so the edge count never exceeds the number of (id, name) pairs.
    """
    raw_pairs = balance_records.select("cia_id", "cia_denominacion").distinct()
    cleaned = raw_pairs.select(
        *alias_columns(cia_id=to_whole("cia_id"), empresa=trimmed("cia_denominacion"))
    )
    pairs = checkpoint_to_storage(cleaned.distinct()).dropna()
    with_min_id = join_per_key(
        pairs,
        pairs.groupBy("empresa").agg(F.min("cia_id").alias("anchor")),
        ["empresa"],
    )

    components = connected_components(
        with_min_id.selectExpr("cia_id AS a", "anchor AS b")
    ).toDF("cia_id", "component")
    labelled = checkpoint_to_storage(
        with_columns(
            pairs.join(components, "cia_id", "left"),
            component="coalesce(component, cia_id)",
        )
    )
    insurers = labelled.groupBy("component").agg(
        *alias_columns(
            insurer_id="min(cia_id)",
            n_ids="count(DISTINCT cia_id)",
            n_names="count(DISTINCT empresa)",
        )
    )
    return join_per_key(labelled, insurers, ["component"]).drop("component")
