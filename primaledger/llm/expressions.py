"""SQL fragments and row helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
TEXT = "coalesce(text, '')"
WORDS = f"regexp_extract_all({TEXT}, {WORD_PATTERN}, 0)"
WORD_COUNT = f"bigint(size({WORDS}))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``.

    Spark re-evaluates an expression inside a lambda for every element. Binding it to a name evaluates it once.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def long_array_sql(values) -> str:
    """Return SQL for an ``array<bigint>`` literal."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name collisions, and append ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and append ``result_cols``, replacing any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
