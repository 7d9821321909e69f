"""Sanitize category values for use as column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements for characters that are problematic in column names.
REPLACEMENTS = {" ": "", "(": "-", ")": ""}


def clean_name(name: str) -> str:
    """``Bank transfer (automatic)`` becomes ``Banktransfer-automatic``; case, dots and accents stay."""
    return name.translate(str.maketrans(REPLACEMENTS))


def clean_name_column(name: Column) -> Column:
    """Apply the ``clean_name`` replacements to the values of a string column."""
    for char, replacement in REPLACEMENTS.items():
        name = F.replace(name, F.lit(char), F.lit(replacement))
    return name
