"""JSON records: compact objects with keys sorted by code point and nulls kept.

``to_json`` follows the order of a struct's fields, so the fields are sorted here, at every
level of nesting.  Dates print as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.
Floats and doubles are written as plain decimals (never with an exponent), which ``to_json``
cannot do, so records holding them are assembled from per-member fragments instead.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.values import DATE_FORMAT, TIMESTAMP_FORMAT, plain_number_text

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def sorted_value(c: Column, dtype: T.DataType) -> tuple[Column, T.DataType]:
    """The value with the fields of every nested struct sorted by name."""
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        parts = []
        for f in fields:
            inner, _ = sorted_value(c.getField(f.name), f.dataType)
            parts.append(inner.alias(f.name))
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*parts)), dtype
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(c, lambda e: sorted_value(e, dtype.elementType)[0]), dtype
    return c, dtype


def _has_float(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_float(dtype.valueType)
    return False


def _json_fragment(c: Column, dtype: T.DataType) -> Column:
    """The JSON text of one value, ``null`` included."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.coalesce(plain_number_text(c), F.lit("null"))
    if isinstance(dtype, T.StructType) and _has_float(dtype):
        return F.when(c.isNull(), F.lit("null")).otherwise(
            _object_text([(f.name, c.getField(f.name), f.dataType) for f in dtype.fields])
        )
    if _has_float(dtype):
        raise TypeError(f"plain-decimal JSON of {dtype.simpleString()} is not supported")
    # to_json renders structs, maps and arrays; wrapping in an array reuses its formatting
    # for atomic values, and the brackets are cut off again.
    wrapped = F.to_json(F.array(c), JSON_OPTIONS)
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def _object_text(members) -> Column:
    members = sorted(members, key=lambda m: m[0])
    parts = [F.lit("{")]
    for i, (name, c, dtype) in enumerate(members):
        parts.append(F.lit(("," if i else "") + _quoted(name) + ":"))
        parts.append(_json_fragment(c, dtype))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def _quoted(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)


def json_record(members) -> Column:
    """One compact JSON object from ``(key, column, type)`` members, keys in code point order.

    A type may be a ``DataType`` or its DDL text.
    """
    members = [(n, c, T.DataType.fromDDL(t) if isinstance(t, str) else t) for n, c, t in members]
    names = [m[0] for m in members]
    if len(set(names)) != len(names):
        raise ValueError(f"repeated JSON keys: {sorted(n for n in set(names) if names.count(n) > 1)}")
    if any(_has_float(m[2]) for m in members):
        return _object_text(members)
    ordered = sorted(members, key=lambda m: m[0])
    parts = [sorted_value(c, dtype)[0].alias(name) for name, c, dtype in ordered]
    return F.to_json(F.struct(*parts), JSON_OPTIONS)


def row_record(df, columns=None) -> Column:
    """The JSON record of each row: one member per column, named as the column."""
    from tablewright.functions.names import col

    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns) if columns is not None else list(fields)
    return json_record([(name, col(name), fields[name]) for name in columns])
