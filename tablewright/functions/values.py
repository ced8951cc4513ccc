"""Rendering of typed values as text, and forms of values that Spark can count and compare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def plain_number_text(c: Column) -> Column:
    """A float or double as plain decimal text with at least one fractional digit, no exponent.

    The number keeps all digits of its shortest decimal form, however large or small it is:
    ``26.3`` stays ``26.3`` and ``1E-12`` becomes ``0.000000000001``.  NaN and infinities have no
    decimal form and become null.
    """
    text = c.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    sign, first, rest, power = part(1), part(2), F.regexp_replace(part(3), "^0$", ""), part(4).try_cast("int")
    large = F.concat(
        sign, first, F.rpad(F.substring(rest, F.lit(1), power), power, "0"), F.lit("."),
        F.when(F.length(rest) > power, F.substring(rest, power + 1, F.length(rest))).otherwise("0"),
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    return (
        F.when(c == 0, "0.0")
        .when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("string"))
        .when(~text.contains("E"), text)
        .otherwise(F.when(power < 0, small).otherwise(large))
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as audit-log text: integers in plain decimal, dates ``yyyy-MM-dd``, strings as is.

    Timestamps use ``yyyy-MM-dd HH:mm:ss.SSS``, with microseconds where they are not zero; nested
    and semi-structured values become JSON.  Two different values never have the same text.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, _INTEGRAL) or isinstance(dtype, (T.DecimalType, T.BooleanType)):
        return c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.regexp_replace(F.date_format(c, TIMESTAMP_FORMAT + "SSS"), "000$", "")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.coalesce(plain_number_text(c), c.cast("string"))
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def countable(c: Column, dtype: T.DataType) -> Column:
    """A form of the value that ``count(DISTINCT ...)`` accepts, equal exactly when values are.

    Maps and semi-structured values cannot be grouped, so they are compared as JSON text.
    """
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return F.to_json(c)
    if isinstance(dtype, T.StructType) and _has_ungroupable(dtype):
        return F.to_json(c)
    if isinstance(dtype, T.ArrayType) and _has_ungroupable(dtype.elementType):
        return F.to_json(c)
    return c


def _has_ungroupable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_ungroupable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_ungroupable(dtype.elementType)
    return False
