"""Read text files of any size as *blocks*: rows that each hold about a megabyte of complete lines, as raw bytes.

Each block has a ``file_path``, a ``file_size`` and a ``position`` that orders the blocks of a file, starting at 0.
Any byte-order mark is stripped. Blocks end at line breaks, so multi-byte characters are never split.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from primaledger.operators.rows import with_columns_evaluated_once, empty_dataframe

BLOCK_SCHEMA = "file_path string, file_size long, position long, content binary"
BLOCK_BYTES = 1 << 20
# Minimum input split size, even if that leaves cores idle.
MIN_RANGE_BYTES = 256 << 10


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to produce deterministic input splits.

    Spark sizes splits by the number of cores available when a query starts. If an executor were lost between two
    passes over a file, the passes would otherwise see different blocks.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    min_partitions = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
    session.conf.set("spark.sql.files.openCostInBytes", MIN_RANGE_BYTES)
    return session


def read_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or folders as blocks, processing input splits in parallel and without a shuffle.

    Every line is newline-terminated, so a file without a trailing newline gains one byte.
    """
    if not paths:
        return empty_dataframe(spark, BLOCK_SCHEMA)
    block_bytes = BLOCK_BYTES

    def iter_split_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, bytes]]:
        """Yield the split key and the concatenated lines for each input split in each batch."""
        for *split_columns, lines in (batch.columns for batch in batches):
            run_ends = {
                end
                for column in split_columns
                for end in pc.run_end_encode(column).run_ends.to_pylist()
            }
            for start, end in pairwise(sorted({0, *run_ends})):
                joined = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines),
                    pa.scalar(b"\n", lines.type),
                )
                yield tuple(column[start].as_py() for column in split_columns), joined[
                    0
                ].as_py() + b"\n"

    def rechunk(chunks: Iterator[bytes]) -> Iterator[bytes]:
        """Yield blocks whose boundaries depend only on the split's bytes, not on how Spark batched its lines."""
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk
            while end := buffer.find(b"\n", block_bytes) + 1:
                yield bytes(buffer[:end])
                del buffer[:end]
        if buffer:
            yield bytes(buffer)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, size, start), split_chunks in groupby(
            iter_split_chunks(batches), key=lambda item: item[0]
        ):
            # A line that begins exactly at a split boundary belongs to the previous split.
            position = start + (start > 0)
            for content in rechunk(chunk for _, chunk in split_chunks):
                block = {
                    "file_path": unquote(path),
                    "file_size": size,
                    "position": position,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([block])
                position += len(content)

    lines = _session_with_fixed_splits(spark).read.text(list(paths), lineSep="\n")
    lines_with_metadata = lines.selectExpr(
        *(f"_metadata.file_{field}" for field in ("path", "size", "block_start")),
        "binary(value)",
    )
    # The scan keeps the cloned session's settings, while the union binds the result to the caller's session.
    return empty_dataframe(spark, BLOCK_SCHEMA).union(
        lines_with_metadata.mapInArrow(build_blocks, BLOCK_SCHEMA)
    )


def of_payloads(files: DataFrame) -> DataFrame:
    """Split each row's file ``payload`` into blocks. An empty payload produces one empty block."""
    window = f"string(substr(payload, n * {BLOCK_BYTES} + 1, {BLOCK_BYTES}))"
    line_end = rf"nullif(octet_length(substring_index({window}, '\n', 1)), {BLOCK_BYTES}) + n * {BLOCK_BYTES} + 1"
    offsets = f"transform(sequence(0, int(length(payload) DIV {BLOCK_BYTES})), n -> IF(n = 0, 0, {line_end}))"
    files_with_offsets = with_columns_evaluated_once(
        files.select("file_path", "payload"),
        cuts=f"filter({offsets}, cut -> cut = 0 OR cut < length(payload))",
    )
    start = "IF(cut = 0 AND substr(payload, 1, 3) = X'EFBBBF', 3, cut)"
    content = f"substr(payload, {start} + 1, coalesce(get(cuts, n + 1), length(payload)) - {start})"
    block = f"struct(bigint(length(payload)) AS file_size, bigint(cut) AS position, {content} AS content)"
    return files_with_offsets.selectExpr(
        "file_path", f"inline_outer(transform(cuts, (cut, n) -> {block}))"
    )
