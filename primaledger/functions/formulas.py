"""Build Spark SQL strings for null-propagating arithmetic.

An indicator table uses dozens of these formulas. A SQL string takes one JVM call instead of one per operator,
and those calls would otherwise dominate the time spent building the query plan.
"""


def literal(value: str | bytes | bool | int | float | list | dict) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case str():
            # Escape ${name}: Spark applies variable substitution before parsing, even inside string literals.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case bytes():
            return f"X'{value.hex()}'"
        case float():
            return f"{value!r}D"
        case list():
            return f"array({', '.join(map(literal, value))})"
        case dict():
            return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(expr: str) -> str:
    """Return ``expr``, or null if it is NaN or infinite."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def rounded(expr: str, scale: int = 4) -> str:
    """Round ``expr`` half-even to ``scale`` decimal places. Adding zero normalises ``-0.0`` to ``0.0``."""
    return f"(rint(({expr}) * 1e{scale}) / 1e{scale} + 0D)"


def millions(amount: str) -> str:
    """Convert an amount to millions, rounded to four decimal places."""
    return rounded(f"({amount}) / 1e6")


def ratio(numerator: str, denominator: str) -> str:
    """Divide ``numerator`` by ``denominator``, returning null unless the denominator is positive."""
    return f"try_divide({numerator}, greatest({denominator}, 0D))"


def share(part: str, total: str) -> str:
    """Return ``part / total`` rounded to four decimal places, or null if ``total`` is zero."""
    return rounded(f"try_divide({part}, {total})")


def clamp(expr: str, lower: float, upper: float) -> str:
    """Clamp ``expr`` to the bounds. Nulls are preserved explicitly because ``least`` and ``greatest`` skip them."""
    return f"IF(isnull({expr}), NULL, least(greatest({expr}, {literal(lower)}), {literal(upper)}))"


def null_if_out_of_range(expr: str, lower: float, upper: float) -> str:
    """Return ``expr``, or null if it is outside the inclusive bounds."""
    return (
        f"IF({expr} >= {literal(lower)} AND {expr} <= {literal(upper)}, {expr}, NULL)"
    )
