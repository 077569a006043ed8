import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from primaledger.llm import queries, simple8b, token_files
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    stored,
)

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=8)


def load_reference_encoder(name: str = BYTE_LEVEL_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_values_with_bit_widths(runs: list[tuple[int, int]]) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.concatenate(
        [[], *(rng.integers(1 << width, size=n) for width, n in runs)]
    ).astype(np.uint32)


def reference_bit_pack(values: list[int]) -> list[int]:
    words = []
    while values:
        selector, count = next(
            (selector, count)
            for selector, count in enumerate(simple8b.VALUES_PER_WORD.tolist())
            if count <= len(values) and max(values[:count]) < 1 << 60 // count
        )
        words.append(
            selector << 60
            | sum(
                value << slot * (60 // count)
                for slot, value in enumerate(values[:count])
            )
        )
        values = values[count:]
    return words


@given(RUNS_STRATEGY)
@settings(deadline=None)
def test_packed_words_match_greedy_reference(runs):
    values = make_values_with_bit_widths(runs)
    words, _ = simple8b.pack(values, np.array([0, len(values)]))
    assert words.tolist() == reference_bit_pack(values.tolist())


@given(RUNS_STRATEGY)
@settings(deadline=None)
def test_ids_round_trip_in_full_and_per_block(runs):
    ids = make_values_with_bit_widths(runs)
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.IDS_PER_BLOCK)):
        assert (
            simple8b.decode(encoded, block, block + 1).tolist()
            == ids[start : start + simple8b.IDS_PER_BLOCK].tolist()
        )


def test_large_ids_are_escaped_without_reducing_values_per_word():
    ids = np.array([simple8b.ESCAPE - 1, simple8b.ESCAPE, 2**32 - 1, 7], np.uint32)
    encoded = simple8b.encode(ids)
    assert len(encoded.words) == 1 and simple8b.unpack(
        encoded.escape_words
    ).tolist() == [0, 2**32 - 1 - simple8b.ESCAPE]
    assert simple8b.decode(encoded).tolist() == ids.tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(map(chr, range(0x3100)))
    ]
    encoded = token_files.make_text_encoder(queries.resolve_tokenizer_path(name))(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(map(load_reference_encoder(name), texts))


def test_writes_edge_case_rows_in_id_order_and_supports_span_reads(
    spark, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    token_files.write(
        make_edge_case_corpus(spark),
        str(tmp_path),
        queries.resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        end_id=50256,
        shards=3,
    )

    encode = load_reference_encoder()
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (-1 if row[0] is None else row[0], row[1] or ""),
    )
    ids = [[*encode(text), 50256] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(rows, offsets, ids)
    ]
    assert (
        list(
            map(
                tuple, token_files.read(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )

    span = (
        token_files.read_span(spark, str(tmp_path), 100, 2_000)
        .orderBy("start")
        .collect()
    )
    assert [token for row in span for token in row.ids] == sum(ids, [])[100:2_000]


def test_empty_input_writes_empty_stream_and_overwrite_raises(spark, tmp_path):
    token_files.write(
        make_corpus(spark, []),
        str(tmp_path),
        queries.resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
    )
    assert token_files.read(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(
            make_corpus(spark, ["x"]),
            str(tmp_path),
            queries.resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        )


def test_sample_corpus_index_matches_reference(spark, tables):
    encode = load_reference_encoder()
    expected = []
    offset = 0
    for doc_id, row in sorted(stored(tables).items()):
        ids = np.array([*encode(row["text"]), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_stream_index(spark, tables), expected)
