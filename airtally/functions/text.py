"""Conversions between typed values and the string representation stored in the tables."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_count(text: Column) -> Column:
    """Check whether the string consists of 1 to 12 ASCII digits."""
    return text.rlike(r"\A[0-9]{1,12}\z")


def parse_boolean(text: Column) -> Column:
    """Parse the exact strings `True` and `False` as booleans; return null for anything else."""
    return F.when(text.isin("True", "False"), text == "True")


def fields_as_text(
    struct_column: str, fields: Mapping[str, StructField]
) -> list[Column]:
    """Cast the given `fields` of `struct_column` to string columns, aliased by their mapping keys.

    Booleans become `True` or `False`, integers become digits, and nulls become empty strings.
    """
    columns = []
    for name, field in fields.items():
        string_expr = f"CAST({struct_column}.`{field.name}` AS STRING)"
        if field.dataType == BooleanType():
            string_expr = f"initcap({string_expr})"
        columns.append(F.expr(f"coalesce({string_expr}, '')").alias(name))
    return columns
