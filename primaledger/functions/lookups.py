"""Small static lookup tables as column expressions, which avoid joins and also work on streaming DataFrames."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from primaledger.functions.formulas import literal


def lookup(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` for a null or unknown key."""
    value = F.try_element_at(F.expr(literal(dict(mapping))), key)
    return value if default is None else F.coalesce(value, F.lit(default))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` rule."""
    first_rule, *remaining_rules = rules
    case_expr = F.when(*first_rule)
    for rule in remaining_rules:
        case_expr = case_expr.when(*rule)
    return case_expr if default is None else case_expr.otherwise(default)
