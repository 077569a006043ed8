from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from primaledger.llm import bpe, queries, ragged
from primaledger.llm.chunk_cache import (
    SPLIT_PATTERN,
    ChunkCache,
    find_safe_split_offsets,
)
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    get_executed_plan,
    stored,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("   \n\t\r\x1c\x85  　'stlaae.,1²é©日の🌎́"), max_size=40
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(queries.resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks) -> bpe.Vocabulary:
    return bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
@settings(max_examples=500, deadline=None)
def test_chunking_preserves_split_pattern_matches(texts):
    data, offsets = ragged.to_byte_buffers(pa.array(texts, pa.string()))
    chunks = (
        ragged.binary_array(data, find_safe_split_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    split = regex.compile(SPLIT_PATTERN).findall
    assert sum(map(split, chunks), []) == sum(map(split, texts), [])


@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F)),
        max_size=6,
    )
)
@settings(deadline=None)
def test_token_ids_match_tiktoken_regardless_of_cache_state(vocabulary, library, texts):
    for cache in (
        ChunkCache(vocabulary.encode),
        ChunkCache(vocabulary.encode, capacity=20),
    ):
        for batch in (texts[:3], texts, texts[::-1]):
            assert cache(pa.array(batch, pa.string())).to_pylist() == list(
                map(library, batch)
            )


def test_encoding_matches_tiktoken_for_every_vocabulary_token(
    ranks, vocabulary, library
):
    texts = [token.decode(errors="ignore") for token in ranks]
    assert vocabulary.encode(texts).to_pylist() == list(map(library, texts))


def test_equal_ranks_merge_left_to_right_at_any_length(vocabulary, library):
    texts = [
        unit * n
        for unit in ("a", "ha", " ", "0", "é")
        for n in (3, 7, 64, 65, 1023, 1024, 1025, 20_001)
    ]
    assert vocabulary.encode(texts).to_pylist() == list(map(library, texts))


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
        b"abcd": 259,
    }
    assert bpe.Vocabulary(ranks).encode(["abcd", "abcde"]).to_pylist() == [
        [259],
        [97, 256, 100, 101],
    ]


def reference_digests(doc_id: int | None, text: str | None, encode) -> tuple:
    token_ids = encode(text or "")
    return (
        doc_id,
        len(token_ids),
        *(
            sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, token_ids)), text or "")
        ),
    )


def test_handles_edge_case_rows_and_empty_input(spark, library):
    result_df = queries.encode_and_decode(make_edge_case_corpus(spark)).drop("ids")
    assert_rows(
        result_df, [reference_digests(*row, library) for row in make_edge_case_rows()]
    )
    assert queries.encode_and_decode(make_corpus(spark, [])).count() == 0


def test_unknown_ids_decode_to_null_and_invalid_utf8_is_replaced(spark, ranks):
    codec = bpe.BytePairCodec(spark, queries.resolve_tokenizer_path(RANKS_FILE))
    cases = [
        ([ranks[b"a"]], b"a"),
        ([], b""),
        (None, None),
        ([1, None], None),
        ([-1], None),
        ([50_256], None),
    ]
    decoded_df = frame(spark, "ids array<int>, expected binary", cases).withColumn(
        "found", codec.decode("ids")
    )
    assert all(row.found == row.expected for row in decoded_df.collect())
    # These synthetic bytes are deliberately invalid UTF-8.
    round_trip_df = spark.sql("SELECT string(X'61FF') AS text").select(
        codec.decode(codec.encode("text"))
    )
    assert round_trip_df.first()[0] == "a�".encode()


def test_sample_corpus_is_encoded_once_without_shuffle(spark, tables, library):
    result_df = queries.byte_pair_round_trip(spark, tables)
    assert get_executed_plan(result_df).count(
        "makeValid"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert_rows(
        result_df,
        [
            reference_digests(doc_id, row["text"], library)
            for doc_id, row in stored(tables).items()
        ],
    )
