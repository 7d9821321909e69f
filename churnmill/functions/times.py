"""Column expressions for ``timestamp_ntz`` values and calendar months, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmill.functions.sql_text import quote


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def year_month(timestamp_col: str) -> Column:
    """Format a timestamp column as ``YYYY-MM``, aliased to ``year_month``."""
    return F.expr(
        f"substring_index(string(date({quote(timestamp_col)})), '-', 2)"
    ).alias("year_month")


def month_number(timestamp_col: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by 1."""
    date_expr = f"date({quote(timestamp_col)})"
    return F.expr(f"12 * year({date_expr}) + month({date_expr}) - 1")


def format_year_month(column: str) -> Column:
    """Format a ``month_number`` column as ``YYYY-MM``, aliased to ``year_month``."""
    return F.expr(
        f"format_string('%04d-%02d', {quote(column)} DIV 12, {quote(column)} % 12 + 1)"
    ).alias("year_month")
