"""Tests for the annual ledger aggregation and its partitioning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger import storage
from primaledger.ledger import regulators
from tests.compare import assert_rows


def make_synthetic_ledger(spark, n_companies: int) -> DataFrame:
    """Build a ledger with four one-peso rows per company: two for January, one for February and one undated."""
    column_exprs = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in regulators.LEDGER_SCHEMA.items()
    } | {
        "empresa": "concat('Andes ', id DIV 4)",
        "cuenta_code": "'gross_premiums'",
        "periodo": "get(array(DATE '2024-01-01', DATE '2024-01-01', DATE '2024-02-01'), int(id % 4))",
        "valor": "1D",
    }
    df = spark.range(4 * n_companies, numPartitions=1)
    return storage.staged(
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )


def test_partition_size_stays_bounded_as_ledger_grows(spark, setting, monkeypatch):
    monkeypatch.setattr(regulators, "INPUT_BYTES_PER_TASK", 8_000)
    setting("spark.sql.shuffle.partitions", 2)

    def get_max_partition_rows(n_companies: int) -> int:
        totals_df = regulators.aggregate_by_year(
            make_synthetic_ledger(spark, n_companies)
        )
        summary_df = totals_df.groupBy(
            "valor", "n_periodos", "periodo_inicio", "periodo_fin"
        ).count()
        assert_rows(
            summary_df, [(4.0, 2, date(2024, 1, 1), date(2024, 2, 1), n_companies)]
        )
        return max(
            n for _, n in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(40_000) < 2 * get_max_partition_rows(4_000)


def test_shuffles_once_without_map_side_aggregation(spark, capsys):
    regulators.aggregate_by_year(make_synthetic_ledger(spark, 1)).explain()
    post_shuffle, _, pre_shuffle = capsys.readouterr().out.partition("Exchange")
    assert (
        "HashAggregate" in post_shuffle
        and "Aggregate" not in pre_shuffle
        and "Exchange" not in pre_shuffle
    )


def test_input_bytes_counts_only_input_files_and_handles_special_characters(
    spark, tmp_path
):
    directory = tmp_path / "año 100%25 + [more]"
    spark.range(100, numPartitions=3).write.parquet(str(directory))
    input_files = sorted(directory.glob("part-*"))[:2]
    df = spark.read.parquet(*(storage.escaped(str(file)) for file in input_files))
    assert storage.input_bytes(df) == sum(file.stat().st_size for file in input_files)
    assert storage.input_bytes(spark.range(100)) == 0
