"""Store a corpus as a single Simple-8b encoded stream of token ids, ordered by ``doc_id``.

``<path>/segments`` has one row per segment of consecutive, complete documents: their ids and lengths, the
little-endian words and block offsets of ``simple8b.EncodedBlocks``, and the segment's offset within its shard.
``<path>/manifest`` holds each shard's offset in the stream. Both are written by Spark's Parquet committer, so any
file system is supported and task retries leave no partial output. The manifest is written last and serves as the
completion marker.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from primaledger.llm import ragged, simple8b, tasks
from primaledger.llm.chunk_cache import ChunkCache

SEGMENT_IDS = 1 << 18
SEGMENT_SCHEMA = """
    shard int, shard_offset long, n_ids long, doc_ids array<long>, lengths array<long>,
    words binary, offsets binary, escape_words binary, escape_offsets binary
"""
MANIFEST_SCHEMA = "shard int, shard_start long, n_ids long"

_STORAGE_DTYPES = {
    "words": "<u8",
    "offsets": "<u4",
    "escape_words": "<u8",
    "escape_offsets": "<u4",
}
# Readers load a whole row group into memory, so the writer must check the row group size after every segment.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class _Encoder:
    """Encode text as token ids with the ``tokenizers`` library, treating special tokens as ordinary text."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def whole_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def chunks(self, chunks: list[str]) -> pa.ListArray:
        """Encode each chunk. Alphabetic words need no pre-tokenization, and skipping it is four times faster."""
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        chunk.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
                if chunk.removeprefix(" ").isalpha()
                else self._ids(chunk)
            )
            for chunk in chunks
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def make_text_encoder(tokenizer_file: str):
    """Return a callable that encodes texts as token ids, using a ``ChunkCache`` if that cannot change the output."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_cacheable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )
    return (
        ChunkCache(_Encoder(definition).chunks)
        if is_cacheable
        else _Encoder(definition).whole_texts
    )


def _encode_segment(
    shard: int,
    shard_offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    encoded = simple8b.encode(ids)._asdict()
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "shard_offset": [shard_offset],
            "n_ids": [len(ids)],
            "doc_ids": ragged.list_array(doc_ids, list_offsets),
            "lengths": ragged.list_array(lengths, list_offsets),
            **{
                name: [encoded[name].astype(dtype).tobytes()]
                for name, dtype in _STORAGE_DTYPES.items()
            },
        }
    )


def write(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id``, and write the stream to ``path``, which must not exist yet.

    Null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text,
    and null ids sort first. Empty input produces files with no segments. If ``shards`` is not set, Spark chooses
    the number of shards.
    """
    spark = docs.sparkSession
    encoder = tasks.broadcast_model(spark, make_text_encoder(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            encoded = pa.concat_arrays(
                [
                    encoder.value(texts)
                    for texts in tasks.iter_text_batches(batch["text"])
                ]
            )
            shard = batch["shard"][0].as_py()
            lengths = ragged.get_list_lengths(encoded)
            for start, end in ragged.runs(lengths + 1, SEGMENT_IDS):
                ids = encoded[start:end].flatten().to_numpy().view(np.uint32)
                ids = np.insert(ids, np.cumsum(lengths[start:end]), end_id)
                yield _encode_segment(
                    shard,
                    shard_offset,
                    batch["doc_id"][start:end],
                    lengths[start:end] + 1,
                    ids,
                )
                shard_offset += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), tasks.sanitise_text("text").alias("text")
    )
    partitioned = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", F.spark_partition_id()
    )
    ordered.mapInArrow(encode_partition, SEGMENT_SCHEMA).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(f"{path}/segments")

    shard_sizes = (
        _read_segments(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "n_ids"
    ).write.parquet(f"{path}/manifest")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    manifest = (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest").drop("n_ids")
    )
    return (
        _read_segments(spark, path)
        .join(manifest, "shard")
        .withColumn("start", F.expr("shard_start + shard_offset"))
    )


def _deserialise_blocks(segment: pa.RecordBatch) -> simple8b.EncodedBlocks:
    return simple8b.EncodedBlocks(
        *(
            np.frombuffer(segment[name][0].as_py(), dtype)
            for name, dtype in _STORAGE_DTYPES.items()
        )
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def read(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``, including the end id.

    With ``as_bytes``, the ids are returned as little-endian uint32 bytes, the format that a trainer memory-maps.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_single_row_batches(batches):
            ids = simple8b.decode(_deserialise_blocks(segment))
            lengths = segment["lengths"].flatten()
            offsets = ragged.lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].flatten(),
                    "start": segment["start"][0].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": (
                        ragged.binary_array(ids.astype("<u4", copy=False), offsets)
                        if as_bytes
                        else ragged.list_array(ids.astype(np.int64), offsets)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return _read_segments_with_offsets(spark, path).mapInArrow(decode_documents, schema)


def read_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the stream range ``[start, end)`` as one row of ``start`` and ``ids`` per segment.

    Only the blocks that overlap the range are decoded.
    """

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_single_row_batches(batches):
            segment_start = segment["start"][0].as_py()
            local_start = max(start - segment_start, 0)
            local_end = min(end - segment_start, segment["n_ids"][0].as_py())
            first_block, offset_in_block = divmod(local_start, simple8b.IDS_PER_BLOCK)
            decoded = simple8b.decode(
                _deserialise_blocks(segment),
                first_block,
                -(-local_end // simple8b.IDS_PER_BLOCK),
            )
            ids = decoded[
                offset_in_block : offset_in_block + local_end - local_start
            ].astype(np.int64)
            yield pa.record_batch(
                {
                    "start": [segment_start + local_start],
                    "ids": ragged.list_array(ids, np.array([0, len(ids)])),
                }
            )

    overlapping = _read_segments_with_offsets(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_ids, {end})"
    )
    return overlapping.mapInArrow(decode_spans, "start long, ids array<long>")
