"""Text to typed values, with the reason where a text doesn't fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a number or date looks like; spaces count, so ' 7' is no number.
_FORMS = {
    T.ByteType: r"^-?[0-9]+$",
    T.ShortType: r"^-?[0-9]+$",
    T.IntegerType: r"^-?[0-9]+$",
    T.LongType: r"^-?[0-9]+$",
    T.DoubleType: r"^-?[0-9]+(\.[0-9]+)?$",
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def parsed(text: Column, dtype: T.DataType) -> Column:
    """The value of a text, null for an empty one and for one that doesn't fit the type."""
    if isinstance(dtype, T.StringType):
        return text
    return F.when(text.rlike(_FORMS[type(dtype)]), text.try_cast(dtype))


def misfit(text: Column, dtype: T.DataType) -> Column:
    """Why a text is no value of the type: ``missing`` (null), ``format`` or ``range``; else null.

    An empty text is an empty value and fits.  Only integers can be out of range.
    """
    reason = F.when(text.isNull(), "missing")
    if isinstance(dtype, T.StringType):
        return reason
    bad = "range" if isinstance(dtype, T.IntegralType) else "format"
    return reason.when(text == "", F.lit(None)).when(~text.rlike(_FORMS[type(dtype)]), "format").when(text.try_cast(dtype).isNull(), bad)
