import csv
import io
import json
import random
import re
import unicodedata

import pyarrow.parquet as pq

from primaledger.feeds import argentina, colombia
from primaledger.feeds.landing import LandingFolder
from primaledger.plans import files as queries
from primaledger.sources import blocks, groups, payloads
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.schemas import AR_BALANCE_COLUMNS, CO_IDENTIFIERS
from tests.builders import frame, write_payloads, make_landed_rows
from tests.compare import assert_rows


def files(spark, contents):
    return frame(spark, "landed_files", make_landed_rows(contents))


def make_csv_files(spark, contents) -> CsvFiles:
    return CsvFiles.of_payloads(files(spark, contents))


def read_stored_payloads(tables_dir: str, feed: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{tables_dir}/landed_files.parquet").to_pylist()
    return {row["file_path"]: row["payload"] for row in rows if row["feed"] == feed}


def parse_with_python_csv(payload: bytes, normalise_header) -> tuple[str, list[dict]]:
    """Return the payload's detected encoding and its records as parsed by Python's csv module."""
    content = payload.removeprefix(b"\xef\xbb\xbf")
    try:
        encoding, text = "utf-8", content.decode()
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    column_names = list(map(normalise_header, header))
    padded_records = (record + [""] * len(column_names) for record in records)
    return encoding, [
        {name: record[column_names.index(name)] or None for name in column_names}
        for record in padded_records
    ]


def parse_expected_argentine_rows(contents: dict[str, bytes]):
    for path, payload in contents.items():
        encoding, records = parse_with_python_csv(
            payload, lambda header: header.strip().lower()
        )
        for line_no, record in enumerate(records, 1):
            if set(AR_BALANCE_COLUMNS) <= set(record):
                yield path, line_no, encoding, *(
                    record[name] for name in AR_BALANCE_COLUMNS
                )


def parse_expected_colombian_rows(contents: dict[str, bytes]):
    def normalise_header(header: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", header)
            if not unicodedata.combining(c)
        )
        return re.sub(
            "^a_o$", "ano", re.sub("[ .-]", "_", unaccented.lower()).strip("_")
        )

    for path, payload in contents.items():
        for line_no, record in enumerate(
            parse_with_python_csv(payload, normalise_header)[1], 1
        ):
            if set(CO_IDENTIFIERS) <= set(record):
                identifiers = [record.pop(name) for name in CO_IDENTIFIERS]
                yield from (
                    (path, line_no, *identifiers, name, text)
                    for name, text in record.items()
                )


def test_parsing_of_fuzzed_csv_matches_python_csv_reader(spark):
    rng = random.Random(4)
    # Fuzz input: stray and unclosed quotes, empty lines, and records with too few or too many fields.
    tokens = [",", ",", ",", '"', '""', "\n", "\r\n", "a", "ñ", " ", "\\", "$1"]
    contents = {}
    for n in range(300):
        header = ",".join(
            f" {name.upper()}" for name in rng.sample(AR_BALANCE_COLUMNS, 8)
        )
        text = (
            rng.choice(["", "\r\n"])
            + header
            + ",cia_id\n"
            + "".join(rng.choices(tokens, k=60))
        )
        contents[f"d/ar_balances/{n}.csv"] = text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        )
    assert_rows(
        argentina.balance_records(make_csv_files(spark, contents)),
        parse_expected_argentine_rows(contents),
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_name = 'Andes "Sur",\n' * 50_000
    text = (
        ",".join(AR_BALANCE_COLUMNS)
        + '\n1,"'
        + long_name.replace('"', '""')
        + '"\n2,Norte\n'
    )
    records_df = argentina.balance_records(
        make_csv_files(spark, {"d/ar_balances/a.csv": text.encode()})
    )
    assert_rows(
        records_df.select("cia_id", "cia_denominacion"),
        [("1", long_name), ("2", "Norte")],
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, setting, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    text = ",".join(AR_BALANCE_COLUMNS) + "".join(
        f'\n\n{n},"Andes\n{n}"' for n in range(1, 20_001)
    )
    records_df = argentina.balance_records(
        make_csv_files(spark, {"d/ar_balances/a.csv": text.encode()})
    )
    rows = records_df.selectExpr(
        "line_no", "cia_id", "cia_denominacion", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, str(n), f"Andes\n{n}") for n in range(1, 20_001)
    ]
    assert len({row.task for row in rows}) > 2


def test_landed_ecuadorian_export_uses_declared_and_inferred_types(spark, tmp_path):
    text = "expediente,anio,ciiu_n6,nueva,texto\n" + "".join(
        f'{n},2025.0,7,{n}.5,"a\n{n}"\n' for n in range(35)
    )
    write_payloads(tmp_path, {"d/ec_ranking/a.csv": text.encode()})
    ranking_df = LandingFolder(spark, str(tmp_path)).table("ec_ranking")
    assert_rows(ranking_df, [(n, 2025, "7", n + 0.5, f"a\n{n}") for n in range(35)])


def test_landed_csv_files_match_python_csv_reader(spark, tables):
    assert_rows(
        queries.ar_csv_read(spark, tables),
        parse_expected_argentine_rows(read_stored_payloads(tables, "ar_balances")),
    )
    assert_rows(
        queries.co_csv_read(spark, tables),
        parse_expected_colombian_rows(read_stored_payloads(tables, "co_filings")),
    )


def test_colombian_headers_are_normalised_and_first_duplicate_column_is_kept(spark):
    header = ",".join(
        [
            "A_o",
            *CO_IDENTIFIERS[1:],
            "Emp. Industriales",
            "Aviación-Mes",
            "aviacion_mes",
            "Mes ",
            "Soat",
        ]
    )
    contents = {
        "d/co_filings/a.csv": f"{header}\n2023,8,,,,,,,,0,5,6,7\n".encode(),
        "d/co_filings/b.csv": b"a_o,mes\n1,2",
    }
    fields_df = colombia.read_filing_fields(make_csv_files(spark, contents)).select(
        "ano", "mes", "column_name", "field_text"
    )
    expected_amounts = {"emp__industriales": "0", "aviacion_mes": "5", "soat": None}
    assert_rows(
        fields_df, [("2023", "8", *entry) for entry in expected_amounts.items()]
    )
    rejects_df = make_csv_files(spark, contents).rejected(colombia.HEADERS)
    assert_rows(
        rejects_df,
        [("d/co_filings/b.csv", "missing_columns", ", ".join(CO_IDENTIFIERS[2:]))],
    )


def test_group_maps_skip_metadata_and_invalid_types(spark):
    document = r"""{"_meta": {"by": "x"}, "PE": {"Gone": "G"}, "PE": {}, "EC": ["a"], "MX": "{\"a\": \"b\"}",
        "AR": {"Andes": "Old", "Andes": " New ", "Sur": 5, "Norte": null, "Río": "Ñ"}, "CL": {"Andes": "G"}}"""
    contents = {
        "a": document.encode(),
        "b": b"",
        "c": b"[1]",
        "d": b'{"AR": {"x": "y"}} junk',
        "h": b'{"AR": {"x": "y"}},{}] junk',
        "i": b'{"AR": {"x": "y"}},{"end": ""}]',
        "f": b"{'AR': {'x': 'y'}}",
        "g": b'{"AR": {"x": "y", "z": NaN}}',
        "e": b'{"AR": {"\xf1": "y"}}',
    }
    mappings_df = groups.read_group_maps(
        files(
            spark,
            {f"d/group_config/{name}": payload for name, payload in contents.items()},
        )
    )
    assert_rows(
        mappings_df.drop("file_path"),
        [("AR", "Andes", " New "), ("AR", "Río", "Ñ"), ("CL", "Andes", "G")],
    )


def test_landed_group_maps_match_python_json_parser(spark, tables):
    documents = {
        path: json.loads(payload)
        for path, payload in read_stored_payloads(tables, "group_config").items()
        if payload[:1] == b"{"
    }
    expected = [
        (path, country, *entry)
        for path, document in documents.items()
        for country in document
        if not country.startswith("_")
        for entry in document[country].items()
    ]
    assert_rows(queries.group_map_read(spark, tables), expected)


def test_payload_validation_reports_first_failed_rule(spark):
    ole_signature = payloads.OLE_SIGNATURE
    padding = b"\xe1" * 10_000
    # Synthetic payloads: only the size, signature and markers matter.
    cases = {
        "d/ar_statements/cut": (payloads.ZIP_SIGNATURE, None),
        "d/ar_statements/empty": (b"", "bad_signature"),
        "d/pe_statements/fine": (ole_signature + padding[:4996], None),
        "d/pe_statements/small": (ole_signature + padding[:4995], "too_small"),
        "d/pe_statements/marked": (b"SGFECUB" + padding, "bad_signature"),
        "d/cl_statements/stub": (
            ole_signature + padding + b"No se encuentran datos",
            "no_data",
        ),
        "d/cl_statements/marked": (padding[:293] + b"SGFECUB" + padding, None),
        "d/cl_statements/late mark": (
            padding[:294] + b"SGFECUB" + padding,
            "bad_signature",
        ),
    }
    validated_df = payloads.validate(
        files(spark, {path: payload for path, (payload, _) in cases.items()})
    )
    assert_rows(
        validated_df.select("file_path", "reason"),
        [(path, reason) for path, (_, reason) in cases.items()],
    )
