"""DataFrame helpers for reshaping, validation and profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primaledger.errors import InputError
from primaledger.functions.formulas import quoted, rounded


def require_columns(frame: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``frame`` unchanged, or raise ``InputError`` listing the missing required columns."""
    missing = [name for name in required if name not in frame.columns]
    if missing:
        raise InputError(f"Missing required columns: {', '.join(missing)}")
    return frame


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise as empty at planning time."""
    return spark.createDataFrame([], schema).limit(0)


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [
        F.expr(f"{c} AS `{name}`") if isinstance(c, str) else c.alias(name)
        for name, c in columns.items()
    ]


def with_columns(frame: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns like ``withColumns``, also accepting SQL expression strings."""
    return frame.withColumns(
        {name: F.expr(c) if isinstance(c, str) else c for name, c in columns.items()}
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column | str) -> DataFrame:
    """Like ``with_columns``, but avoid re-evaluating expensive columns in downstream filters and joins.

    Spark inlines a projected column's expression into every predicate that references it, then pushes those predicates
    toward the scan, which can turn a per-file evaluation into a per-cell one. Using a generator prevents this.
    """
    replaced_cols = [f"`{name}`" for name in frame.columns if name in columns]
    passthrough_cols = (
        F.expr(f"* EXCEPT ({', '.join(replaced_cols)})") if replaced_cols else "*"
    )
    return frame.select(
        passthrough_cols, F.inline(F.array(F.struct(*alias_columns(**columns))))
    )


def unnest(frame: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into one row per element, with the struct fields as columns.

    Plain ``inline`` makes Spark add a non-empty filter first, which evaluates the array two more times.
    """
    exploded_df = frame.selectExpr(
        "*", f"posexplode_outer({array_col}) AS (_position, _element)"
    )
    non_empty_df = exploded_df.filter("_position IS NOT NULL")
    return non_empty_df.selectExpr(
        f"* EXCEPT ({array_col}, _position, _element)", "_element.*"
    )


def union_by_name(frame: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        frame = frame.unionByName(other, allowMissingColumns=True)
    return frame


def get_loadable_rows(intake_df: DataFrame) -> DataFrame:
    """Return the data rows of a reader's output, in which each rejected file is a row with a ``reason``."""
    return intake_df.filter("reason IS NULL").drop("reason", "detail")


def get_rejected_files(intake_df: DataFrame) -> DataFrame:
    """Return the rejected files in a reader's output, with their rejection reasons."""
    return intake_df.filter("reason IS NOT NULL").select(
        "file_path", "reason", "detail"
    )


def melt(
    frame: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into name/value rows, dropping null values."""
    return frame.unpivot(
        list(id_cols), list(map(quoted, value_cols)), var_name, value_name
    ).filter(F.isnotnull(value_name))


def profile(
    frame: DataFrame,
    by: Sequence[str] = (),
    distinct: Mapping[str, str] | None = None,
    period: str | None = None,
    with_total: bool = False,
    **more: Column | str,
) -> DataFrame:
    """Compute the row count, exact distinct counts, min and max ``period``, and any extra aggregates in ``more``.

    ``with_total`` uses a rollup, which adds a grand total row with null grouping keys.
    """
    agg_exprs = {"n_rows": "count(*)"}
    agg_exprs |= {
        name: f"count(DISTINCT {column})" for name, column in (distinct or {}).items()
    }
    if period:
        agg_exprs |= {"first_period": f"min({period})", "last_period": f"max({period})"}
    return (frame.rollup(*by) if with_total else frame.groupBy(*by)).agg(
        *alias_columns(**agg_exprs, **more)
    )


def format_for_display(frame: DataFrame, digits: int = 2) -> DataFrame:
    """Format dates and timestamps as ISO date strings, and round floating-point columns to ``digits`` decimals."""
    formatted_cols = {}
    for name, data_type in frame.dtypes:
        if data_type in ("date", "timestamp", "timestamp_ntz"):
            formatted_cols[name] = F.date_format(name, "yyyy-MM-dd")
        elif data_type in ("float", "double"):
            formatted_cols[name] = rounded(f"`{name}`", digits)
    return with_columns(frame, **formatted_cols)
