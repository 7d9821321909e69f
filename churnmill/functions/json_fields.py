"""Column expressions for extracting fields from potentially malformed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmill.functions.sql_text import quote

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. The result is never null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array followed by its own digest, which a message cannot forge, and the digest must parse as the second element.
    """
    digest = F.sha2(text, 256)
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')),
        "array<string>",
        _STRICT,
    )
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (F.get(items, 1) == digest), F.lit(False)
    )


def text_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract top-level JSON fields as a struct of strings, or null if the object is malformed."""
    schema = ", ".join(f"{quote(name)} string" for name in names)
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT))


def integer_field(text: Column, name: str) -> Column:
    """Extract a top-level JSON field as an integer, or null for strings, fractional values and malformed JSON."""
    value = F.from_json(text, f"{quote(name)} double", _STRICT)[name]
    int_value = value.try_cast("int")
    return F.when(is_json_object(text) & (int_value == value), int_value)
