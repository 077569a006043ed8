"""Measure how well the vocabularies cover the provider's account labels, and suggest new mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.feeds import provider
from primaledger.functions.dates import first_year
from primaledger.functions.text import fold_case_and_accents, trimmed
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import top_k
from primaledger.operators.rows import with_columns_evaluated_once, alias_columns

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def count_labels(df: DataFrame, account_map: DataFrame) -> DataFrame:
    """Count loadable rows per account label, file and year, and map each label to its canonical account.

    Rows are aggregated first, so joins and cleaning run once per label and file rather than once per row.
    """
    label_counts = (
        df.filter(provider.is_usable())
        .groupBy("file_path", "feed", "anio", "cuenta")
        .count()
    )
    loadable = join_per_key(
        label_counts,
        provider.filter_accepted_files(provider.get_file_status(df)),
        ["file_path", "feed"],
    ).select(
        "feed",
        "pais",
        *alias_columns(
            anio=first_year("anio"),
            cuenta_source=trimmed("cuenta"),
            n_rows=F.col("count"),
        ),
    )
    return provider.with_mapped_accounts(loadable, account_map)


def mapping_coverage(label_counts: DataFrame) -> DataFrame:
    """Count mapped rows, unmapped rows and distinct unmapped labels per feed, country and year."""
    return label_counts.groupBy("feed", "pais", "anio").agg(
        F.expr("sum(IF(cuenta_code IS NULL, 0, n_rows)) AS n_mapped"),
        F.expr("sum(IF(cuenta_code IS NULL, n_rows, 0)) AS n_unmapped"),
        F.expr(
            "count(DISTINCT IF(cuenta_code IS NULL, cuenta_source, NULL)) AS n_unmapped_labels"
        ),
    )


def get_unmapped_labels(label_counts: DataFrame) -> DataFrame:
    """Return each feed's labels that have no canonical account, with their row counts."""
    unmapped = label_counts.filter("cuenta_source IS NOT NULL AND cuenta_code IS NULL")
    return unmapped.groupBy("feed", "cuenta_source").agg(
        F.sum("n_rows").alias("n_rows")
    )


def get_most_frequent_labels(labels: DataFrame, k: int = 20) -> DataFrame:
    """Return each feed's top ``k`` unmapped labels by row count."""
    ranked = top_k(labels, ["feed"], [F.desc("n_rows"), "cuenta_source"], k)
    return ranked.select("feed", "rank_no", "cuenta_source", "n_rows")


def suggest_mappings(
    labels: DataFrame, account_map: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Fuzzy-match each unmapped label to the closest entry in its feed's vocabulary, ignoring case and accents.

    Strings within a Levenshtein distance of ``max_edits`` differ in length by at most that much. Using length as
    a join key therefore prunes most comparisons without losing any matches.
    """
    entries = account_map.withColumn(
        "entry", fold_case_and_accents("source_key")
    ).selectExpr(
        "vocabulary AS feed",
        "entry",
        "source_key AS suggested_key",
        "cuenta_code AS suggested_code",
        f"explode(sequence(length(entry) - {max_edits}, length(entry) + {max_edits})) AS length",
    )
    candidates = (
        labels.withColumn("label", fold_case_and_accents("cuenta_source"))
        .withColumn("length", F.length("label"))
        .join(entries, ["feed", "length"], "left")
        .withColumn("distance", F.levenshtein("label", "entry", max_edits))
    )
    best_match = F.expr(
        "min(IF(distance >= 0, struct(distance, suggested_key, suggested_code), NULL)) AS nearest"
    )
    return (
        candidates.groupBy(*labels.columns)
        .agg(best_match)
        .select(
            *labels.columns,
            "nearest.suggested_key",
            "nearest.suggested_code",
            "nearest.distance",
        )
    )


def profile_raw_rows(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct files, companies, accounts and lines of business per provider feed and year."""
    metric_columns = {
        "n_files": "file_path",
        "n_companies": "empresa",
        "n_accounts": "cuenta",
        "n_lobs": "ramo",
    }
    cleaned = with_columns_evaluated_once(
        df,
        anio=first_year("anio"),
        **{column: trimmed(column) for column in metric_columns.values()},
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))
        for name, column in metric_columns.items()
    }
    return cleaned.groupBy("feed", "anio").agg(
        *alias_columns(n_rows="count(*)", **estimates)
    )
