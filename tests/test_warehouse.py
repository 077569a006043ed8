import uuid
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from primaledger import storage
from primaledger.errors import InputError
from primaledger.operators.ranking import rank_all
from primaledger.sinks.files import read_csv, write_csv
from primaledger.sinks.warehouse import Warehouse
from tests.builders import frame
from tests.compare import assert_rows


def reopen_without_catalog(warehouse: Warehouse, **options) -> Warehouse:
    """Reopen the warehouse location under a new schema to simulate a later run without a metastore."""
    return Warehouse(
        warehouse.spark, warehouse.location, f"later_{uuid.uuid4().hex}", **options
    )


def test_append_creates_or_extends_table_and_replace_overwrites_it(spark, warehouse):
    def write(mode: str, *values: int):
        return warehouse.write(
            frame(spark, "n int", [(value,) for value in values]), "t", mode
        )

    write("append", 1)
    append_result = write("append", 1, 2)
    assert append_result.rows_written == 2
    assert_rows(append_result.table, [(1,), (1,), (2,)])
    assert_rows(write("replace", 3).table, [(3,)])
    assert write("replace").rows_written == 0
    with pytest.raises(ValueError, match="mode"):
        write("merge")


@pytest.mark.parametrize("partition_by", [(), ("pais",)])
def test_appends_to_existing_table_missing_from_catalog(spark, warehouse, partition_by):
    warehouse.write(
        frame(spark, "pais string, n int", [("AR", 1)]), "t", partition_by=partition_by
    )
    append_result = reopen_without_catalog(warehouse).write(
        frame(spark, "pais string, n int", [("CL", 2)]), "t", "append", partition_by
    )
    assert_rows(append_result.table, [("AR", 1), ("CL", 2)])


@pytest.mark.parametrize("partition_by", [(), ("pais",)])
def test_replace_is_atomic_and_retains_previous_version(spark, warehouse, partition_by):
    original_df = frame(spark, "n int, pais string", [(1, "AR")])
    warehouse.write(original_df, "t", partition_by=partition_by)
    with pytest.raises(Exception, match="made up for the test"):
        failing_df = spark.range(1).selectExpr(
            "int(raise_error('A failure made up for the test')) AS n", "'CL' AS pais"
        )
        warehouse.write(failing_df, "t", partition_by=partition_by)
    for reader in (warehouse, reopen_without_catalog(warehouse)):
        assert_rows(reader.read("t"), [(1, "AR")])

    warehouse.write(
        warehouse.read("t").selectExpr("n + 0.5D AS v", "'CL' AS pais"),
        "t",
        partition_by=partition_by,
    )
    assert_rows(warehouse.read("t"), [(1.5, "CL")])
    assert_rows(warehouse.read("t", version=1).select("n"), [(1,)])


def test_append_supports_schema_evolution(spark, warehouse):
    warehouse.write(frame(spark, "a int, b int", [(1, 2)]), "t")
    warehouse.write(frame(spark, "`c (new)` int, a int", [(4, 3)]), "t", "append")
    for reader in (warehouse, reopen_without_catalog(warehouse)):
        assert_rows(
            reader.read("t").select("a", "b", "c (new)"), [(1, 2, None), (3, None, 4)]
        )


def test_rejects_schema_registered_to_another_location(spark, warehouse, tmp_path):
    warehouse.write(frame(spark, "n int", [(1,)]), "t")
    with pytest.raises(InputError, match="belongs to"):
        Warehouse(spark, str(tmp_path), warehouse.schema)


def test_non_finite_numbers_are_stored_as_null_and_timestamps_as_dates(
    spark, warehouse
):
    rows = [
        (datetime(2025, 3, 31, 23, 59), value)
        for value in (float("nan"), float("-inf"), 0.1 + 0.2)
    ]
    stored_df = warehouse.write(
        frame(spark, "at timestamp_ntz, v double", rows), "t"
    ).table
    assert sorted(stored_df.collect(), key=str) == sorted(
        [(date(2025, 3, 31), v) for v in (0.1 + 0.2, None, None)], key=str
    )


def test_replace_partitions_overwrites_only_partitions_with_new_rows(spark, warehouse):
    warehouse.replace_partitions(
        frame(spark, "pais string, n int", [("AR", 1), ("CL", 2)]), "t", ["pais"]
    )
    result = warehouse.replace_partitions(
        frame(spark, "pais string, n int", [("CL", 3), ("PE", 4)]), "t", ["pais"]
    )
    assert_rows(result.table, [("AR", 1), ("CL", 3), ("PE", 4)])


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    input_df = spark.range(3000, numPartitions=3).selectExpr(
        "IF(id % 2 = 0, 'AR', 'CL') AS pais", "id"
    )
    ranked_df = inject_task_failures(
        rank_all(inject_task_failures(input_df), ["pais"], ["id"])
    )
    expected = [("CL" if n % 2 else "AR", n, n // 2 + 1, 1500) for n in range(3000)]
    for result in (
        warehouse.write(ranked_df, "a", "append"),
        warehouse.replace_partitions(ranked_df, "b", ["pais"]),
    ):
        assert result.rows_written == 3000
        assert_rows(result.table, expected)


def test_rejects_path_traversal_and_unknown_table_names(spark, warehouse):
    with pytest.raises(ValueError, match="valid name"):
        warehouse.write(frame(spark, "n int", []), "../elsewhere")
    with pytest.raises(InputError, match="has not been loaded"):
        warehouse.read("absent")


def test_csv_round_trip_preserves_special_characters_and_numeric_precision(
    spark, tmp_path
):
    texts = [
        " padded\t",
        'a "quoted", b\\',
        "two\nlines",
        "carriage\r\nreturn\r",
        "#hash",
        '"',
        "null",
        " ",
    ]
    numbers = [
        0.1 + 0.2,
        float("inf"),
        float("-inf"),
        5e-324,
        1.7976931348623157e308,
        -0.0,
        1.0,
        None,
    ]
    input_df = frame(
        spark, "t string, v double", [*zip(texts, numbers), ("", float("nan"))]
    )
    write_csv(input_df, str(tmp_path), "x")
    actual_rows = read_csv(spark, str(tmp_path), "x", input_df.schema).collect()
    assert sorted(map(tuple, actual_rows), key=str) == sorted(
        [*zip(texts, numbers), (None, None)], key=str
    )


def test_intermediate_results_are_staged_in_session_checkpoint_dir(spark):
    (file,) = storage.staged(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
