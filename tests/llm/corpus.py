"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ri", "po", "sa"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "keit", "ör", "pf"],
    "cc": ["да", "ни", "ко", "ст", "ря", "ве", "жу", "мы"],
}
# Names that collide with the operators' output and temporary columns, including a case variant and a dotted name.
CLASHING_COLUMNS = "row key draw slice before base Score kept shard slot size_ value leader lines words line a.b".split()


def prose(seed: int, n_words: int = 80, language: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words
    ).capitalize()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS ",
    "12345 !!! ...",
    "it's   they'll\n\n\nWe'RE   no-break em 　 \x1c\x85 end  ",
    "Ñandú ÉCOLE straße 日本語のテキスト 🌎🌎 é \x00 <|endoftext|> x",
    "same line here\nsame line here\n \n \nsame line here\r\n",
    prose(1),
    prose(1),
    prose(2, 30_000),
    "ab" * 6_000,
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID with different text and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "a row without an id"),
    ]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, make_edge_case_rows()))


def stored(data_dir: str, table_name: str = "documents") -> dict[int, dict]:
    """Read an input Parquet table into a dict of rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
