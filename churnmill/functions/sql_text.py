"""Helpers for building Spark SQL expression strings.

Projections over dozens of columns are written as SQL because a string reaches the JVM in one call, whereas the
``Column`` API makes several calls per operator.
"""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import DoubleType, FloatType, StructField

Scalar = str | int | float | bool | None

_PLAIN_TEXT = re.compile(r"[\w ,.()-]*")


def column_name(name: str) -> str:
    """Quote a column name for the DataFrame API, so it can contain dots, hyphens or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote(name: str) -> str:
    """Quote a SQL identifier, escaping ``${...}`` because Spark substitutes variables even inside backticks."""
    return (
        f"IDENTIFIER({string_literal(column_name(name))})"
        if "${" in name
        else column_name(name)
    )


def quote_all(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def struct_of(names: Iterable[str]) -> str:
    """Build a struct expression from columns, preserving their names."""
    return f"named_struct({', '.join(f'{string_literal(name)}, {quote(name)}' for name in names)})"


def string_literal(text: str) -> str:
    """Build an escaped string literal for use where SQL does not allow an expression."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal(value: Scalar) -> str:
    """Render a Python value as SQL. Doubles keep full precision, and strings are safe from SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def number(name: str) -> str:
    """Build an expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote(name)}), NULL)"


def null_if_missing(field: StructField) -> str:
    """Build an expression that normalizes missing values (null or NaN) to null in a column of any type."""
    name = quote(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else name
    )


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(exprs)})"


def double_array(names: Iterable[str]) -> str:
    """Build an expression that packs numeric columns into an array of doubles."""
    return f"CAST({array(f'double({quote(name)})' for name in names)} AS ARRAY<DOUBLE>)"


def case_when(
    expr: str, branches: Mapping[Scalar, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that matches ``expr`` against the keys of ``branches`` using null-safe equality."""
    cases = " ".join(
        f"WHEN {expr} <=> {literal(value)} THEN {result}"
        for value, result in branches.items()
    )
    return f"CASE {cases} ELSE {otherwise} END" if branches else otherwise
