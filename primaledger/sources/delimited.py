"""Read CSV files of any size, each with its own header, encoding and column order.

``spark.read.csv`` uses one encoding and one header for all files. In multiline mode it also reads each file in a
single task, because a task that starts mid-file cannot tell whether it is inside a quoted field.

This reader's first pass speculatively parses every block of lines in both quote states (following Ge, Li, Eilebrecht,
Chandramouli and Kossmann, SIGMOD 2019). It stores how many records begin in the block, whether the block ends inside
quotes, whether it is valid UTF-8, and the record fragments at its boundaries. Window aggregates over this metadata
resolve each block's quote state, first record number and file encoding. The second pass joins the blocks to these
states, which Spark broadcasts if they are small enough, and parses each block independently. Records that span
blocks are reassembled from the stored fragments.

A single-block file's state is derived from the block itself. The state table therefore grows only with the large
files, regardless of the number of small ones, and a feed of small files is read without a join.

When records are filtered, the first pass also stores the matches from both parses, and the resolved state selects the
correct parse. The files are then scanned once, and non-matching records are never stored or shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.functions.formulas import literal
from primaledger.functions.text import null_if_empty, stripped
from primaledger.operators.headers import HeaderRules, exact_match_pattern, field
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    with_columns,
    alias_columns,
    empty_dataframe,
)
from primaledger.sources import blocks
from primaledger.storage import staged

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# Sanity limit on the number of columns in a table.
MAX_COLUMNS = 2_000
# A speculative parse that leaves a longer record fragment at a block boundary is probably wrong and is discarded.
# If it turns out to be correct, the block is read again.
MAX_PIECE_BYTES = 16 << 10

_BLOCK_KEY = ["file_path", "position"]
_FILE_COLUMNS = ("file_path", "encoding", "header", "at")
_BLOCK_COLUMNS = (*_FILE_COLUMNS, "position", "starts_inside", "first_line_no")
_QUOTE_STATES = ("outside", "inside")
_STATE_SCHEMA = """
    file_path string, position long, state struct<checksum: long, encoding: string, first_record: binary,
    is_last: boolean, is_padded: boolean, starts_inside: boolean, first_line_no: long>
"""
_FILE_CHANGED_ERROR = "raise_error(file_path || ' has changed while it was being read')"


def _fields(record: str) -> Column:
    """Split a record into unquoted field values."""
    pattern = literal(r'(?s)^"((?:[^"]++|"")*+)"?(.*)')
    quoted, trailing = (
        f"regexp_extract(field, {pattern}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({quoted}, '""', '"') || {trailing}, field)"""
    split = f"transform(regexp_extract_all(',' || {record}, {literal(f',({FIELD_PATTERN})')}, 1), field -> {unquoted})"
    return F.expr(f"""IF(contains({record}, '"'), {split}, split({record}, ','))""")


def _extract_records(text: str) -> Column:
    return F.regexp_extract_all(F.expr(text), F.lit(RECORD_PATTERN), 0)


def _decode_content(content: str) -> str:
    return f"IF(encoding = 'utf-8', string({content}), decode({content}, 'ISO-8859-1'))"


def _contains_any(record: str, texts: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether a record contains any of ``texts``, ignoring quotes."""
    pattern = "|".join(re.escape(text.replace('"', "")) for text in texts)
    return f"""replace({record}, '"') RLIKE {literal(pattern)}"""


def _filter_records_expr(state: str, search_terms: Sequence[str]) -> str:
    """Return SQL for the ``place`` and ``text`` of the matching records and boundary fragments in one quote state.

    The result is null if a fragment is too long. The file's encoding isn't known yet, so both encodings are searched.
    """
    is_fragment = (
        rf"endswith(found.text, '\n') OR found.place = 0 AND {state == 'inside'}"
    )
    boundaries = (
        f"IF(size({state}) = 0, array(), array_distinct(array(0, size({state}) - 1)))"
    )
    selected = fragments = (
        f"filter(transform({boundaries}, place -> struct(place, {state}[place] AS text)), found -> {is_fragment})"
    )
    if search_terms:
        variants = sorted(
            {*search_terms, *(term.encode().decode("latin-1") for term in search_terms)}
        )
        indexed = (
            f"transform({state}, (record, place) -> struct(place, record AS text))"
        )
        selected = f"filter({indexed}, found -> {is_fragment} OR {_contains_any('found.text', variants)})"
    return f"IF(forall({fragments}, piece -> length(piece.text) <= {MAX_PIECE_BYTES}), {selected}, NULL)"


def _with_block_stats(lines: DataFrame) -> DataFrame:
    """Add the block metadata that does not depend on the initial quote state."""
    first_record = F.encode(
        F.regexp_extract(F.decode("content", "ISO-8859-1"), RECORD_PATTERN, 0),
        "ISO-8859-1",
    )
    return with_columns(
        lines,
        first_record=F.when(F.col("position") == 0, first_record),
        block_size="length(content)",
        checksum="crc32(content)",
        is_utf8="is_valid_utf8(string(content))",
    )


def _parse_both_quote_states(
    lines: DataFrame, search_terms: Sequence[str]
) -> DataFrame:
    """Parse each block twice: starting outside quotes, and starting inside them by prepending an opening quote.

    Bytes are decoded as Latin-1, which is lossless. A record that includes its block's final line break is incomplete.
    A file's first block always starts outside quotes. A single-block file is parsed here only if there are search terms.
    """
    is_first = F.col("position") == 0
    defer_parsing = (
        is_first & (F.col("block_size") >= F.col("file_size")) & F.lit(not search_terms)
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            _with_block_stats(lines),
            text=F.when(defer_parsing, "").otherwise(F.decode("content", "ISO-8859-1")),
        ),
        outside=_extract_records("text"),
        inside=F.when(is_first, F.array()).otherwise(
            _extract_records("""'"' || text""")
        ),
    )
    return with_columns(
        parsed_df,
        n_if_outside="size(outside)",
        n_if_inside="size(inside) - 1",
        ends_in_return=F.col("text").endswith("\r\n"),
        **{
            f"open_if_{state}": rf"endswith(try_element_at({state}, -1), '\n') IS TRUE"
            for state in _QUOTE_STATES
        },
        **{
            f"if_{state}": _filter_records_expr(state, search_terms)
            for state in _QUOTE_STATES
        },
    ).drop("content", "text", *_QUOTE_STATES)


def _state_struct(
    is_utf8: str,
    first_record: str,
    n_bytes: str,
    is_last: str,
    starts_inside: str,
    n_before: str,
) -> Column:
    """Build the state needed to parse a block independently of the rest of its file. Arguments are SQL expressions."""
    return F.struct(
        *alias_columns(
            checksum="checksum",
            encoding=f"IF({is_utf8}, 'utf-8', 'latin-1')",
            first_record=first_record,
            is_last=is_last,
            # One extra byte, allowing for a stripped 3-byte BOM, means a trailing newline was added during the read.
            is_padded=f"{is_last} AND {n_bytes} - file_size IN (1, -2)",
            starts_inside=starts_inside,
            first_line_no=f"{n_before} - int({starts_inside})",
        )
    )


def _compute_block_states(parsed_df: DataFrame) -> DataFrame:
    """Compute each block's ``state`` for multi-block files. The windows process one small row per megabyte of input.

    A block either preserves its initial quote state, toggles it, or resets it to a fixed value. A block's initial
    state is therefore the value of the last reset, inverted once for every toggling block since.
    """
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parity_df = with_columns(
        parsed_df,
        flipped=F.count_if(F.expr("open_if_outside AND NOT open_if_inside")).over(
            preceding_window
        )
        % 2
        == 1,
        is_utf8=F.bool_and("is_utf8").over(file_window),
        first_record=F.max("first_record").over(file_window),
        is_last=F.col("position") == F.max("position").over(file_window),
        n_bytes=F.sum("block_size").over(file_window),
    )
    reset_state = F.expr(
        "IF(open_if_outside = open_if_inside, open_if_inside != flipped, NULL)"
    )
    starts_inside = F.coalesce(
        F.last(reset_state, True).over(preceding_window), F.lit(False)
    ) != F.col("flipped")
    n_before = F.coalesce(
        F.sum(F.expr("IF(starts_inside, n_if_inside, n_if_outside)")).over(
            preceding_window
        ),
        F.lit(0),
    )
    offsets_df = parity_df.withColumn("starts_inside", starts_inside).withColumn(
        "n_before", n_before
    )
    state = _state_struct(
        "is_utf8", "first_record", "n_bytes", "is_last", "starts_inside", "n_before"
    )
    return offsets_df.filter("position > 0 OR NOT is_last").select(
        *_BLOCK_KEY, state.alias("state")
    )


def _join_block_states(rows: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join blocks or their parse results to their states. A block absent from ``states_df`` is a single-block file."""
    default_state = _state_struct(
        "is_utf8",
        "first_record",
        "block_size",
        is_last="true",
        starts_inside="false",
        n_before="0L",
    )
    state = (
        F.when(F.expr("state IS NULL AND position = 0"), default_state)
        .when(F.expr("state.checksum = checksum"), F.col("state"))
        .otherwise(F.expr(_FILE_CHANGED_ERROR))
    )
    joined_df = with_columns_evaluated_once(
        rows.join(states_df, _BLOCK_KEY, "left"), state=state
    )
    flattened_df = joined_df.select(
        "*", "state.encoding", "state.starts_inside", "state.first_line_no"
    )
    return flattened_df.withColumn(
        "header", _fields(_decode_content("state.first_record"))
    )


def _resolve_parse(blocks_df: DataFrame) -> DataFrame:
    """Parse each block from its resolved quote state into ``place`` and ``text`` rows."""
    content = "substr(content, 1, block_size - int(state.is_padded))"
    records = _extract_records(
        f"""IF(starts_inside, '"', '') || {_decode_content(content)}"""
    )
    return blocks_df.select(
        *_BLOCK_COLUMNS,
        "state.is_last",
        F.posexplode_outer(records).alias("place", "text"),
    )


def _extract_record_fragments(parsed_df: DataFrame) -> DataFrame:
    """Number the parsed records and flag the complete ones. A block's first and last records may be fragments."""
    is_continuation = "(starts_inside AND place = 0)"
    return parsed_df.filter("place IS NOT NULL").selectExpr(
        *_FILE_COLUMNS,
        "position",
        "first_line_no + place AS line_no",
        f"IF({is_continuation}, substr(text, 2), text) AS record",
        rf"NOT ({is_continuation} OR endswith(text, '\n') AND NOT is_last) AS is_whole",
    )


@dataclass(frozen=True)
class CsvFiles:
    """Indexed CSV files: blocks of ``lines``, plus first-pass ``readings`` and ``states`` staged on shared storage.

    A file is decoded as UTF-8 if it is entirely valid UTF-8, and as Latin-1 otherwise. Its first record is the header
    and must end within the first block. Reading records takes one more scan, plus another only for ``n_missed`` blocks.
    """

    lines: DataFrame
    readings: DataFrame
    states: DataFrame
    has_straddlers: bool

    @classmethod
    def of_blocks(cls, lines: DataFrame) -> "CsvFiles":
        return cls(*cls._first_pass(lines))

    @classmethod
    def at(cls, spark: SparkSession, paths: Sequence[str]) -> "CsvFiles":
        """Index files or directories on any file system that Spark can read."""
        return cls.of_blocks(blocks.read_blocks(spark, paths))

    @classmethod
    def of_payloads(cls, files_df: DataFrame) -> "CsvFiles":
        """Index files stored as table rows. Blocks are repartitioned across the cluster before fields are split."""
        indexed = cls.of_blocks(blocks.of_payloads(files_df))
        return replace(indexed, lines=indexed.lines.repartition(*_BLOCK_KEY))

    @staticmethod
    def _first_pass(lines: DataFrame, search_terms: Sequence[str] = ()) -> tuple:
        extra_blocks = Observation()
        continuations = Observation()
        parsed_df = staged(
            _parse_both_quote_states(lines, search_terms).observe(
                extra_blocks, F.expr("count_if(position > 0) AS n")
            )
        )
        if not extra_blocks.get["n"]:
            return (
                lines,
                parsed_df,
                empty_dataframe(lines.sparkSession, _STATE_SCHEMA),
                False,
            )
        states_df = staged(
            _compute_block_states(parsed_df).observe(
                continuations, F.expr("count_if(state.starts_inside) AS n")
            )
        )
        return lines, parsed_df, states_df, continuations.get["n"] > 0

    @cached_property
    def index(self) -> DataFrame:
        """Each block's state, ``header`` and stored correct parse (``kept``), which is unusable if ``is_missed``."""
        is_open = "IF(starts_inside, open_if_inside, open_if_outside)"
        stored_parse = "IF(starts_inside, if_inside, if_outside)"
        return with_columns(
            _join_block_states(self.readings, self.states),
            kept=stored_parse,
            ends_inside=f"{is_open} AND NOT state.is_last",
            # A newline appended to the last block would end up in an unclosed field, or turn a trailing CR into CRLF.
            is_missed=f"{stored_parse} IS NULL OR state.is_padded AND (ends_in_return OR {is_open})",
        )

    @cached_property
    def n_missed(self) -> int:
        """The number of blocks to re-read: those with a fragment over ``MAX_PIECE_BYTES`` or ending a truncated file."""
        return self._relied_on().filter("is_missed").count()

    def headers(self, rules: HeaderRules) -> DataFrame:
        """Return the normalised ``header`` of each file that has the required columns."""
        return rules.accept(self.index.filter("position = 0")).select(
            "file_path", "header"
        )

    def rejected(self, rules: HeaderRules) -> DataFrame:
        """Return reject records for files missing required columns, such as empty files and error pages."""
        invalid_df = rules.locate(self.index.filter("position = 0")).filter(
            "missing != ''"
        )
        return invalid_df.selectExpr(
            "file_path", "'missing_columns' AS reason", "missing AS detail"
        )

    def records(self, rules: HeaderRules) -> DataFrame:
        """Return the records of each file that has the required columns, numbered from 1 in ``line_no``.

        ``fields`` holds a record's values, ``header`` the normalised names and ``at`` the requested columns' positions.
        Quoted fields may contain commas, doubled quotes and line breaks. Empty lines are skipped.
        """
        records_df = self._unsplit(rules)
        return records_df.filter("line_no > 0").select(
            *_FILE_COLUMNS, "line_no", _fields("record").alias("fields")
        )

    def table(self, required: Sequence[str]) -> DataFrame:
        """Return the records with a string column for every header name in any file. Empty and missing fields are null.

        Raises ``InputError`` if a file lacks a ``required`` column, since the files are treated as parts of one export.
        """
        rules = HeaderRules(
            {name: exact_match_pattern(name) for name in required}, stripped
        )
        headers_df = rules.locate(self.index.filter("position = 0"))
        grouped_by_name = headers_df.select(
            "file_path", "missing", F.posexplode("header").alias("place", "name")
        ).groupBy("name")
        error_expr = "max(IF(missing = '', NULL, file_path || ' lacks the columns ' || missing)) AS fault"
        columns = grouped_by_name.agg(
            F.min("place").alias("place"), F.expr(error_expr)
        ).take(MAX_COLUMNS + 1)
        if errors := [column.fault for column in columns if column.fault]:
            raise InputError(max(errors))
        if len(columns) > MAX_COLUMNS:
            raise InputError(f"The files have over {MAX_COLUMNS} columns")

        # Spark column names are case-insensitive, so deduplicate names that differ only by case, keeping the leftmost.
        names = {}
        for _, name in sorted(
            (column.place, column.name) for column in columns if column.name
        ):
            names.setdefault(name.lower(), name)
        names |= {name.lower(): name for name in required}
        names_by_key = {f"column_{i}": name for i, name in enumerate(names.values())}
        all_column_rules = HeaderRules(
            {key: exact_match_pattern(name) for key, name in names_by_key.items()},
            stripped,
            optional=tuple(names_by_key),
        )
        records_df = self.records(all_column_rules)
        return records_df.select(
            *(
                null_if_empty(field(key, "fields")).alias(name)
                for key, name in names_by_key.items()
            )
        )

    def _unsplit(self, rules: HeaderRules) -> DataFrame:
        """Return each raw ``record`` of the accepted files, reassembling those that span blocks."""
        records_df = (
            _extract_record_fragments(self._reading(rules))
            .filter("is_whole")
            .select(*_FILE_COLUMNS, "line_no", "record")
        )
        if not self.has_straddlers:
            return records_df
        fragments_df = _extract_record_fragments(self._kept_reading(rules)).filter(
            "NOT is_whole"
        )
        reassembled = F.expr(
            "array_join(sort_array(collect_list(struct(position, record))).record, '') AS record"
        )
        return records_df.union(
            fragments_df.groupBy(*_FILE_COLUMNS, "line_no").agg(reassembled)
        )

    def _reading(self, rules: HeaderRules) -> DataFrame:
        """Return the parse results used for records that fit within one block."""
        return _resolve_parse(
            rules.accept(_join_block_states(_with_block_stats(self.lines), self.states))
        )

    def _relied_on(self) -> DataFrame:
        """Return the index rows whose stored parse results are needed."""
        return self.index.filter("starts_inside OR ends_inside")

    def _kept_reading(self, rules: HeaderRules) -> DataFrame:
        """Return the correct parses stored by the first pass, re-parsing blocks flagged ``is_missed`` in full."""
        index_df = rules.accept(self._relied_on())
        stored_df = index_df.filter("NOT is_missed").selectExpr(
            *_BLOCK_COLUMNS, "state.is_last", "inline_outer(kept)"
        )
        stored_df = with_columns(
            stored_df, text=_decode_content("encode(text, 'ISO-8859-1')")
        )
        if not self.n_missed:
            return stored_df
        # Stage these rows separately so Spark knows they are small enough to broadcast and avoids shuffling the files.
        reparse_df = staged(
            index_df.filter("is_missed").select(*_BLOCK_COLUMNS, "state", "block_size")
        )
        verified_content = (
            f"IF(crc32(content) = state.checksum, content, {_FILE_CHANGED_ERROR})"
        )
        return stored_df.union(
            _resolve_parse(
                with_columns(
                    self.lines.join(reparse_df, _BLOCK_KEY), content=verified_content
                )
            )
        )


@dataclass(frozen=True)
class CsvExcerpt(CsvFiles):
    """CSV files filtered to records containing any search term in ``mentioning``. Record numbers are preserved.

    The first pass stores the matches in ``readings``, so the files are scanned again only for ``n_missed`` blocks.
    """

    mentioning: Sequence[str]

    @classmethod
    def scan(cls, lines: DataFrame, search_terms: Sequence[str]) -> "CsvExcerpt":
        """Scan blocks of ``lines`` once for records containing any of ``search_terms``."""
        if not search_terms:
            raise ValueError("An excerpt needs a text to look for")
        return cls(*cls._first_pass(lines, search_terms), search_terms)

    def _unsplit(self, rules: HeaderRules) -> DataFrame:
        return super()._unsplit(rules).filter(_contains_any("record", self.mentioning))

    def _reading(self, rules: HeaderRules) -> DataFrame:
        return self._kept_reading(rules)

    def _relied_on(self) -> DataFrame:
        return self.index
