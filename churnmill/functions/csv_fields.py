"""Column expressions for parsing CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

_PLAIN_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *+\z"
# Matches one field and its trailing comma. The capture group excludes any enclosing quotes.
_FIELD = r'\G(?:"(?=(?:[^"]++|"")*+",))?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving commas in double-quoted fields and stripping the enclosing quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def is_plain_number(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal number, allowing only an optional sign and surrounding spaces."""
    return text.rlike(_PLAIN_DECIMAL)


def typed_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type and alias it to the field's name. Empty or invalid values become null."""
    is_valid = (
        is_plain_number(text) if isinstance(field.dataType, NumericType) else text != ""
    )
    return F.when(is_valid, text.try_cast(field.dataType)).alias(field.name)
