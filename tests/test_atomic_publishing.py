"""Tables and files are replaced at once or not at all. The stops are made up for the tests."""

import shutil
import uuid
from pathlib import Path

import pytest

from primaledger import storage
from primaledger.errors import InputError
from primaledger.jobs import tables
from primaledger.sinks.files import write_csv_file, write_lines
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.delimited import CsvFiles
from primaledger.versions import Layout, VersionedTable
from tests.builders import frame
from tests.compare import assert_rows
from tests.test_warehouse import reopen_without_catalog

OLD = [("AR", 1), ("CL", 2)]
NEW = [("CL", 3), ("PE", 4)]
WRITE_CASES = {
    "replace": (lambda target, df: target.write(df, "t", "replace", ["pais"]), NEW),
    "append": (lambda target, df: target.write(df, "t", "append"), OLD + NEW),
    "partitions": (
        lambda target, df: target.replace_partitions(df, "t", ["pais"]),
        OLD[:1] + NEW,
    ),
}


class SimulatedCrash(BaseException):
    """Simulated process crash. Extends ``BaseException`` to bypass ``except Exception`` handlers."""


def inject_crash(patch, target, func_name: str, after_call: bool = False) -> None:
    original_func = getattr(target, func_name)

    def crash(*args, **kwargs):
        if after_call:
            original_func(*args, **kwargs)
        raise SimulatedCrash

    patch.setattr(target, func_name, crash)


def create_countries_df(spark, rows):
    return frame(spark, "pais string, n int", rows)


@pytest.mark.parametrize("write, expected", WRITE_CASES.values(), ids=WRITE_CASES)
def test_write_is_atomic_on_crash_at_any_step(
    spark, warehouse, monkeypatch, write, expected
):
    snapshot_df = warehouse.write(
        create_countries_df(spark, OLD), "t", partition_by=["pais"]
    ).table
    for target, step, after_call in [
        (VersionedTable, "_write", True),
        (storage, "move", False),
        (storage, "move", True),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, target, step, after_call)
            write(warehouse, create_countries_df(spark, NEW))
        reopened = reopen_without_catalog(warehouse)
        assert_rows(
            reopened.read("t"),
            expected if (step, after_call) == ("move", True) else OLD,
        )

    assert_rows(snapshot_df, OLD)
    assert_rows(spark.table(warehouse.name("t")).select("pais", "n"), OLD)
    for reader in (warehouse, reopened):
        reader.read("t")
        assert_rows(spark.table(reader.name("t")).select("pais", "n"), expected)
    assert len(warehouse.versions("t").expired()) == 2


def test_crash_during_first_write_leaves_no_table(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, storage, "move")
        warehouse.write(create_countries_df(spark, OLD), "t", "append")
    assert not warehouse.holds("t")
    assert_rows(
        warehouse.write(create_countries_df(spark, NEW), "t", "append").table, NEW
    )


def test_slower_concurrent_writer_fails_on_commit_conflict(
    spark, warehouse, monkeypatch
):
    slow_writer = warehouse.versions("t")
    original_write = VersionedTable._write

    def write_after_concurrent_commit(*args):
        warehouse.write(create_countries_df(spark, NEW), "t")
        return original_write(slow_writer, *args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(OSError, match="1.json"):
        slow_writer.append(create_countries_df(spark, OLD), Layout())
    assert_rows(warehouse.read("t"), NEW)


def test_versions_can_be_compared_restored_compacted_and_expired(spark, warehouse):
    warehouse.write(create_countries_df(spark, [("MX", 0)]), "t", partition_by=["pais"])
    warehouse.write(create_countries_df(spark, OLD), "t", partition_by=["pais"])
    warehouse.publish_view(
        "v", f"SELECT pais, n FROM {warehouse.name('t')} WHERE pais != 'AR'", "A view"
    )
    edge_case_rows = [("a, {b}/c%", 5), (None, 6), ("007", 7)]
    warehouse.replace_partitions(
        create_countries_df(spark, edge_case_rows + NEW), "t", ["pais"]
    )
    warehouse.replace_partitions(
        create_countries_df(spark, [("CL", 8)]), "t", ["pais"], covering=["PE"]
    )
    assert_rows(
        tables.show_changes(warehouse, "t").table,
        [("CL", 3, -1), ("PE", 4, -1), ("CL", 8, 1)],
    )
    assert_rows(warehouse.read("v"), [edge_case_rows[0], edge_case_rows[2], ("CL", 8)])
    assert (
        "PartitionFilters: [isnotnull(pais"
        in warehouse.read("v")._jdf.queryExecution().executedPlan().toString()
    )

    assert_rows(tables.restore(warehouse, "t", 3).table, OLD[:1] + edge_case_rows + NEW)
    history = (
        tables.compact(warehouse, "t").summary.filter("version > 3").drop("written_at")
    )
    assert_rows(
        history,
        [(4, "replace partitions", 1, 3), (5, "restore 3", 0, 2), (6, "compact", 6, 1)],
    )

    assert tables.list_expired(warehouse, "t").table.isEmpty()
    expired_dirs = [
        Path(path.removeprefix("file:"))
        for path in warehouse.versions("t").expired(keep_days=0)
    ]
    assert sorted(path.name[:2] for path in expired_dirs) == ["v1", "v4"]
    for path in expired_dirs:
        shutil.rmtree(path)
    for version in (5, 6):
        assert_rows(warehouse.read("t", version), OLD[:1] + edge_case_rows + NEW)
    with pytest.raises(InputError, match="have been removed"):
        tables.restore(warehouse, "t", 4)


def test_unversioned_parquet_directory_is_readable_and_becomes_first_version(
    spark, warehouse
):
    create_countries_df(spark, OLD).write.partitionBy("pais").parquet(
        warehouse.path("t")
    )
    assert_rows(warehouse.read("t").select("pais", "n"), OLD)
    assert_rows(
        warehouse.write(create_countries_df(spark, NEW), "t", "append", ["pais"]).table,
        OLD + NEW,
    )
    assert spark.table(warehouse.name("t")).count() == 4


def numbers(spark, n: int):
    return spark.range(n, numPartitions=4).selectExpr(
        "-id AS place", "string(id) AS text"
    )


@pytest.mark.parametrize("store_can_join", [True, False])
def test_part_files_are_copied_only_if_concat_is_unsupported(
    spark, tmp_path, setting, monkeypatch, store_can_join
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    part_counts, copy = [], storage._copy_together
    monkeypatch.setattr(
        storage,
        "_copy_together",
        lambda *args: part_counts.append(len(args[2])) or copy(*args),
    )
    if not store_can_join:
        monkeypatch.setattr(
            storage, "_without_checksums", lambda _, file_system: file_system
        )
    write_lines(numbers(spark, 1_000), ["place"], str(tmp_path / "a [1].txt"))
    assert (tmp_path / "a [1].txt").read_text().split() == list(
        map(str, range(999, -1, -1))
    )
    assert part_counts == ([] if store_can_join else [8])


def test_failed_write_preserves_existing_file(spark, tmp_path, monkeypatch):
    file = tmp_path / "report.txt"
    file.write_text("old\n")
    with pytest.raises(Exception, match="made up"):
        write_lines(
            spark.range(3).selectExpr("id", "string(raise_error('made up')) AS text"),
            ["id"],
            str(file),
        )
    for after_call in (False, True):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, storage, "_join", after_call)
            write_lines(numbers(spark, 3), ["place"], str(file))
    assert file.read_text() == "old\n"

    with file.open() as old_handle:
        write_lines(numbers(spark, 3), ["place"], str(file))
        assert (old_handle.read(), file.read_text()) == ("old\n", "2\n1\n0\n")
    assert list(tmp_path.iterdir()) == [file]


def test_replaces_tables_and_files_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./data", tmp_path.as_uri()
    )
    target = Warehouse(
        spark, "viewfs://store/data/warehouse", f"mounted_{uuid.uuid4().hex}"
    )
    for rows in (OLD, NEW):
        table_df = target.write(
            create_countries_df(spark, rows), "t", "append", ["pais"]
        ).table
        write_csv_file(table_df, "viewfs://store/data/t.csv")
    assert_rows(
        CsvFiles.at(spark, ["viewfs://store/data/t.csv"]).table(["n"]),
        [(p, str(n)) for p, n in OLD + NEW],
    )
