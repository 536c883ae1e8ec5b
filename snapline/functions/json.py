"""JSON helpers for the warehouse's JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# to_json options: keep null fields as JSON null instead of dropping the key.
KEEP_NULLS = {"ignoreNullFields": "false"}


def json_fields(col: Column | str, fields: dict[str, T.DataType]) -> Column:
    """Parse JSON object text into a struct holding only ``fields``.

    One parse per column and row, skipping undeclared keys; a SQL NULL, the
    text ``null`` or a missing key gives null.
    """
    schema = T.StructType([T.StructField(k, v, True) for k, v in fields.items()])
    return F.from_json(col, schema)


def struct_to_json(col: Column | str) -> Column:
    """Struct or array of structs as JSON text with every key; SQL NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.to_json(c, KEEP_NULLS))


def string_to_json_literal(col: Column | str) -> Column:
    """A plain string as a quoted JSON string literal; SQL NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.to_json(c.cast("variant")))


def json_array_elements(col: Column | str, element: T.DataType) -> Column:
    """JSON array text as an array of ``element`` (null for JSON null or SQL NULL)."""
    return F.from_json(col, T.ArrayType(element, True))
