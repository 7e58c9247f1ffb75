"""Typed access to fields of a parsed JSON document (a VARIANT column).

A field can be missing (SQL null), JSON null (type ``VOID``) or hold a value
of some JSON type. These helpers read a field only when it has the declared
type, so a mistyped field becomes null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# JSON numbers parse as integers, decimals or doubles depending on their text.
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
DIGITS = r"^[0-9]+\z"


def path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def raw(doc: Column, name: str) -> Column:
    """The field as a variant; null when the key is absent."""
    return F.variant_get(doc, path(name), "variant")


def kind(doc: Column, name: str) -> Column:
    """JSON type of the field: ``STRING``, ``BIGINT``, ``VOID`` (null), ``OBJECT<...>``; null when absent."""
    return F.schema_of_variant(raw(doc, name))


def is_number_type(type_text: Column) -> Column:
    cond = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        cond = cond | type_text.startswith(prefix)
    return cond


def string_field(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(kind(doc, name) == "STRING", F.variant_get(doc, path(name), "string"))


def string_value(value: Column, text: Column) -> Column:
    """``text``, the text of the variant ``value``, when that is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", text)


def integer_value(value: Column, text: Column) -> Column:
    """``value``, whose text is ``text``, when it is a JSON integer in 64-bit range or a string of digits, else null."""
    t = F.schema_of_variant(value)
    return F.when(t.isin(*INTEGER_TYPES) | ((t == "STRING") & text.rlike(DIGITS)), text.try_cast("bigint"))


def number_value(value: Column) -> Column:
    """The variant as a double when it is a JSON number, else null."""
    return F.when(is_number_type(F.schema_of_variant(value)), F.variant_get(value, "$", "double"))
