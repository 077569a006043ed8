"""Tests that CSV files split into many byte ranges and blocks yield the same rows as a sequential read."""

import csv
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from primaledger.errors import InputError
from primaledger.feeds import argentina, ecuador
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import regulators
from primaledger.sources import blocks, delimited
from primaledger.sources.delimited import CsvExcerpt, CsvFiles
from primaledger.sources.schemas import AR_BALANCE_COLUMNS
from tests.builders import add_part, write_payloads, make_landed_rows
from tests.compare import assert_rows
from tests.test_text_files import parse_expected_argentine_rows, parse_with_python_csv

HEADER = ",".join(AR_BALANCE_COLUMNS)


@pytest.fixture
def cut_small(setting, monkeypatch):
    """Return a function that sets the byte range and block sizes used to split files."""

    def set_split_sizes(range_bytes: int, block_bytes: int) -> None:
        setting("spark.sql.files.maxPartitionBytes", range_bytes)
        setting("spark.sql.files.maxPartitionNum", 8)
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
        setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        monkeypatch.setattr(blocks, "MIN_RANGE_BYTES", 0)
        monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)

    return set_split_sizes


@pytest.fixture(params=["in folders", "in a table"])
def landing(request, spark, tmp_path):
    def land_csv_files(contents: dict[str, bytes]) -> CsvFiles:
        if request.param == "in folders":
            write_payloads(tmp_path, contents)
        else:
            add_part(tmp_path, "landed_files", make_landed_rows(contents))
        return LandingFolder(spark, tmp_path).csv(argentina.BALANCES_FEED)

    return land_csv_files


def generate_random_csv_files() -> dict[str, bytes]:
    rng = random.Random(8)
    # Synthetic fuzz input: stray and unclosed quotes, empty lines, records with too few or too many fields.
    tokens = [",", ",", '"', '"', '""', ',"', '",', "\n", "\n", "\r\n", "a", "ñ", " "]
    contents = {}
    for n in range(200):
        text = HEADER + "\n" + "".join(rng.choices(tokens, k=rng.randint(0, 120)))
        contents[f"d 50%/ar_balances/ñ+{n}.csv"] = text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        )
    return contents


def test_fuzzed_csv_parsing_is_independent_of_split_boundaries(landing, cut_small):
    cut_small(range_bytes=41, block_bytes=9)
    contents = generate_random_csv_files()
    files = landing(contents)
    assert files.has_straddlers and files.index.count() > 5 * len(contents)
    assert_rows(
        argentina.balance_records(files), parse_expected_argentine_rows(contents)
    )


def test_fuzzed_csv_excerpt_returns_matching_records_with_or_without_cached_parse(
    landing, cut_small, monkeypatch
):
    cut_small(range_bytes=1 << 20, block_bytes=9)
    monkeypatch.setattr(delimited, "MAX_PIECE_BYTES", 8)
    contents = generate_random_csv_files() | {
        "d/ar_balances/open.csv": f'{HEADER}\n1,"ñ'.encode()
    }
    files = landing(
        contents | {"d/ar_balances/return.csv": f"{HEADER}\n1,ñ\r".encode()}
    )
    excerpt = CsvExcerpt.scan(files.lines, ["ñ"])
    assert (
        0
        < excerpt.n_missed
        < excerpt.index.filter("starts_inside OR ends_inside").count()
    )

    expected_rows = [
        row for row in parse_expected_argentine_rows(contents) if "ñ" in str(row[1:])
    ]
    # Unlike Python's csv reader, this parser treats a carriage return without a line feed as data.
    expected_rows.append(
        ("d/ar_balances/return.csv", 1, "utf-8", "1", "ñ\r", *[None] * 6)
    )
    actual_rows = argentina.balance_records(excerpt).collect()
    # A record may also match the search text in an extra field that has no header column.
    assert Counter(tuple(row) for row in actual_rows if "ñ" in str(row[1:])) == Counter(
        map(tuple, expected_rows)
    )
    assert len(expected_rows) > 100 and len(actual_rows) < 1.05 * len(expected_rows)


def test_excerpt_scans_once_and_stores_only_matching_records(
    spark, tmp_path, cut_small, setting, monkeypatch
):
    cut_small(range_bytes=20_000, block_bytes=2_000)
    monkeypatch.setattr(delimited, "MAX_PIECE_BYTES", 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # The second half has no quotes, so any of its blocks could lie entirely inside a quoted field.
    rows = [
        (str(n), "other" if n % 100 else "(a.b)", f"x\n{n}" if n < 2_000 else "x")
        for n in range(4_000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "kind", "note"), *rows])
    excerpt = CsvExcerpt.scan(
        blocks.read_blocks(spark, [str(tmp_path / "a.csv")]), ["(a.b)"]
    )
    (tmp_path / "a.csv").write_text("")

    assert excerpt.has_straddlers and not excerpt.n_missed
    assert_rows(excerpt.table(["n"]), rows[::100])
    assert (
        sum(
            len(block.if_outside or ()) + len(block.if_inside or ())
            for block in excerpt.readings.collect()
        )
        < 200
    )


def test_large_file_is_split_across_tasks_in_bounded_blocks(landing, cut_small):
    cut_small(range_bytes=50_000, block_bytes=8_000)
    names = [f'Ñandú "{n}",\n{n}' for n in range(10_000)]
    # One field spans several ranges and looks like CSV records. The last byte alone forces Latin-1 for the whole file.
    names[5_000] = "7,looks like a record\n" * 8_000
    text = HEADER + "".join(
        '\n{},"{}"'.format(n, name.replace('"', '""')) for n, name in enumerate(names)
    )
    files = landing({"d/ar_balances/a.csv": text.encode() + b"\n\xf1"})
    assert files.lines.selectExpr("max(length(content))").first()[0] < 2 * 8_000

    actual_rows = (
        argentina.balance_records(files)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected_rows = [
        (n + 1, str(n), name.encode().decode("latin-1")) for n, name in enumerate(names)
    ]
    assert sorted(
        (row.line_no, row.cia_id, row.cia_denominacion) for row in actual_rows
    ) == [*expected_rows, (10_001, "ñ", None)]
    assert len({row.task for row in actual_rows}) > 4


def test_blocks_are_stable_across_passes_and_modified_file_raises(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr(blocks, "MIN_RANGE_BYTES", 0)
    text = "n,name\n" + "".join(f'{n},"a\n{n}"\n' for n in range(500))
    (tmp_path / "a.csv").write_text(text)
    files = CsvFiles.at(spark, [str(tmp_path / "a.csv")])
    # Simulate the change in default parallelism caused by executor loss.
    setting("spark.sql.leafNodeDefaultParallelism", 3)
    assert files.index.count() > 1
    assert_rows(files.table(["n"]), [(str(n), f"a\n{n}") for n in range(500)])

    (tmp_path / "a.csv").write_text(text.replace("499", "498"))
    with pytest.raises(PySparkException, match="has changed while"):
        files.table(["n"]).collect()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_spanning_blocks_need_no_extra_scan(spark, tmp_path, cut_small):
    cut_small(range_bytes=5_000, block_bytes=500)
    rows = [(str(n), f"año\n{n}\n" * (1 + n % 3) + ".") for n in range(1_000)]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("n", "note"), *rows])
    (tmp_path / "cut off.csv").write_text('n,note\n-1,"open')
    files = CsvFiles.at(spark, [str(tmp_path)])
    records_df = files.table(["n"])

    assert files.has_straddlers and not files.n_missed
    assert get_executed_plan(records_df).count("FileScan text") == 1
    assert_rows(records_df, [*rows, ("-1", "open")])


def test_small_files_are_read_without_join_or_extra_shuffle(landing, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    contents = generate_random_csv_files()
    files = landing(contents)
    records_df = argentina.balance_records(files)
    assert "Join" not in get_executed_plan(records_df)
    assert get_executed_plan(records_df).count("Exchange") == get_executed_plan(
        files.lines
    ).count("Exchange")
    assert_rows(records_df, parse_expected_argentine_rows(contents))


def test_parser_state_is_tracked_only_for_large_files(landing, cut_small):
    cut_small(range_bytes=5_000, block_bytes=1_000)
    large_csv = HEADER + "".join(f'\n{n},"ñ\n{n}"' for n in range(1_000))
    contents = generate_random_csv_files() | {
        "d/ar_balances/large.csv": large_csv.encode("utf-8-sig")
    }
    files = landing(contents)
    assert_rows(
        files.states.select("file_path").distinct(), [("d/ar_balances/large.csv",)]
    )
    assert_rows(
        argentina.balance_records(files), parse_expected_argentine_rows(contents)
    )


def test_file_gaining_blocks_between_passes_raises_instead_of_partial_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8)
    (tmp_path / "a.csv").write_text("n,name\n1,aaaaaaaaaaa\n")
    files = CsvFiles.at(spark, [str(tmp_path / "a.csv")])
    assert files.states.isEmpty()

    (tmp_path / "a.csv").write_text("n,name\n1,a\n2,b\n3,ccc\n")
    with pytest.raises(PySparkException, match="has changed while"):
        files.table(["n"]).collect()


def test_headers_and_search_terms_are_not_interpreted_as_sql(spark, tmp_path):
    # The headers with special characters are synthetic test data.
    (tmp_path / "a.csv").write_text(
        "n,it's,a\\b,${spark.master}\n1,2,3,${spark.master}\n5,6,7,8\n"
    )
    records_df = CsvExcerpt.scan(
        blocks.read_blocks(spark, [str(tmp_path / "a.csv")]), ["${spark.master}"]
    ).table(["n"])
    assert records_df.columns == ["n", "it's", "a\\b", "${spark.master}"]
    assert_rows(records_df, [("1", "2", "3", "${spark.master}")])


def export(tmp_path, ranking_csv: str) -> tuple[str, str]:
    directory_csv = 'expediente,ruc,nombre,tipo,provincia\n1,0990," Quito,\n""Uno"" ",S.A.,Pichincha\n9,01,Otra,,\n'
    write_payloads(
        tmp_path,
        {
            "ranking [1].csv": ranking_csv.encode(),
            "directory.csv": directory_csv.encode(),
        },
    )
    return str(tmp_path / "ranking [1].csv"), str(tmp_path / "directory.csv")


RANKING_CSV = (
    "expediente,anio,ciiu_n6,cod_segmento,situacion,activos,nueva,nota\n"
    + '8,2025,A0111.11,1,"quiebra\n5,2025,K6511.00,1,a record inside a field,1,1,1",x,x,1\n'
    * 300
    + '1,2025.0," K6511.00",4,"activa,\nsana",1e3,-inf,7\n'
    + "9,2025,K6512.01,1,a broker that mentions K6520,5,5,5\n" * 300
    + "2,2024,K6520.00,4,activa,0,,n/a\n"
    + "3,,K6512.02,4,activa,6,6,\n"
)


def test_ecuador_load_filters_insurers_during_scan_and_infers_metrics_from_their_rows(
    spark, tmp_path, warehouse, cut_small, monkeypatch
):
    cut_small(range_bytes=5_000, block_bytes=1_000)
    staged_dfs, original_staged = [], ecuador.staged
    monkeypatch.setattr(
        ecuador,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    result = regulators.load_ec_export(
        *export(tmp_path, RANKING_CSV), warehouse, "append"
    )

    matched_insurer_fields = (2025, 1, "0990", 'Quito,\n"Uno"', "Pichincha", "K6511.00")
    unmatched_insurer_row = (2024, 2, None, None, None, "K6520.00", "activos", 0.0)
    assert_rows(
        result.table,
        [
            (*matched_insurer_fields, "activos", 1000.0),
            (*matched_insurer_fields, "nueva", None),
            unmatched_insurer_row,
        ],
    )
    assert_rows(result.summary, [(3, 2, 2, 2)])
    assert [df.count() for df in staged_dfs] == [3]

    def read_extract(name: str) -> list[dict]:
        (file,) = (
            spark.read.format("binaryFile")
            .load(f"{warehouse.location}/extracts/{name}.csv")
            .collect()
        )
        return parse_with_python_csv(bytes(file.content), str)[1]

    assert sorted(
        record["situacion"] for record in read_extract("insurer_ranking")
    ) == ["activa", "activa", "activa,\nsana"]
    assert sorted(record["ruc"] for record in read_extract("company_directory")) == [
        "01",
        "0990",
    ]


@pytest.mark.parametrize(
    "ranking, message",
    [
        (RANKING_CSV.replace("K65", "K66"), "No usable input"),
        ("expediente,anio\n1,2025\n", "lacks the columns ciiu_n6"),
    ],
    ids=["no insurer", "no industry"],
)
def test_export_without_insurers_raises_input_error(
    tmp_path, warehouse, ranking, message
):
    with pytest.raises(InputError, match=message):
        regulators.load_ec_export(*export(tmp_path, ranking), warehouse)
    assert not warehouse.holds("scvs_ranking")
