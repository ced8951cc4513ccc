"""Field-level audits: one log row for every field that an update changed.

Before and after images are paired by an inner equi-join on the key, so inserts, deletes and
rows moved to another key leave no trace, as with an update trigger.  All watched columns are
compared in one pass over the joined rows: each row builds an array holding a struct for every
changed field, and ``inline`` turns it into log rows.  Values are compared in their own type and
only then rendered as text.

By default a change to or from null is not logged (``old != new`` is unknown for null);
``null_safe=True`` logs it.  ``collation`` compares strings under a Spark collation, for
example ``UTF8_LCASE_RTRIM`` to ignore letter case and trailing spaces.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import bracketed, col
from tablewright.functions.values import value_text
from tablewright.plans.ordering import with_previous

LOG_COLUMNS = ["modified_at", "field", "old_value", "new_value"]


def _check_keys(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("an audit needs at least one key column")
    return keys


def timestamp_value(modified_at) -> Column:
    """A run's modification time as ``timestamp_ntz``: a column, a datetime, or text."""
    if isinstance(modified_at, Column):
        return modified_at.cast("timestamp_ntz")
    if modified_at is None:
        return F.localtimestamp()
    if isinstance(modified_at, datetime.datetime):
        modified_at = modified_at.isoformat(sep=" ")
    return F.lit(str(modified_at)).cast("timestamp_ntz")


def is_changed(old: Column, new: Column, dtype: T.DataType, null_safe: bool = False, collation: str | None = None) -> Column:
    """True when the field changed; null (never logged) when a side is null, unless null_safe."""
    if collation and isinstance(dtype, T.StringType):
        old, new = F.collate(old, collation), F.collate(new, collation)
    if null_safe:
        return ~old.eqNullSafe(new)
    return old != new


def change_entries(pairs, null_safe: bool = False, collation: str | None = None) -> Column:
    """An array of ``struct(field, old_value, new_value)``, one per changed pair.

    ``pairs`` holds ``(field label, old column, new column, type)``.
    """
    entries = [
        F.when(
            is_changed(old, new, dtype, null_safe, collation),
            F.struct(
                F.lit(label).alias("field"),
                value_text(old, dtype).alias("old_value"),
                value_text(new, dtype).alias("new_value"),
            ),
        )
        for label, old, new, dtype in pairs
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def _paired(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Inner join of the two images on the key; watched columns as ``_old_<c>``, ``_new_<c>``."""
    old = before.select(*[col(k) for k in keys], *[col(c).alias(f"_old_{c}") for c in columns])
    new = after.select(*[col(k) for k in keys], *[col(c).alias(f"_new_{c}") for c in columns])
    return old.join(new, keys, "inner")


def _watched(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None, exclude: Sequence[str] = ()) -> list[str]:
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c not in exclude]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return list(columns)


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row per key where a watched column has two non-null values that differ.

    Columns: the keys, then ``old_<c>`` and ``new_<c>`` for each watched column, nulls kept.
    """
    keys = _check_keys(keys)
    columns = _watched(before, keys, columns)
    joined = _paired(before, after, keys, columns)
    any_change = F.lit(False)
    for c in columns:
        any_change = any_change | (F.col(f"_old_{c}") != F.col(f"_new_{c}"))
    out = [col(k) for k in keys]
    for c in columns:
        out += [F.col(f"_old_{c}").alias(f"old_{c}"), F.col(f"_new_{c}").alias(f"new_{c}")]
    return joined.where(any_change).select(*out)


def field_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    modified_at=None,
    null_safe: bool = False,
    collation: str | None = None,
    bracket_names: bool = False,
) -> DataFrame:
    """One row per changed field: the keys, ``modified_at, field, old_value, new_value``."""
    keys = _check_keys(keys)
    columns = _watched(before, keys, columns)
    types = {f.name: f.dataType for f in before.schema.fields}
    joined = _paired(before, after, keys, columns)
    pairs = [
        (bracketed(c) if bracket_names else c, F.col(f"_old_{c}"), F.col(f"_new_{c}"), types[c])
        for c in columns
    ]
    return joined.select(
        *[col(k) for k in keys],
        timestamp_value(modified_at).alias("modified_at"),
        F.inline(change_entries(pairs, null_safe, collation)),
    )


def distinct_field_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None, modified_at=None
) -> DataFrame:
    """``field_changes`` without repeated rows, for keys that several rows of an image share.

    Each image is first reduced to the different values of every key and field, so rows that
    repeat a value are never paired with each other.  Nulls are not compared.
    """
    keys = _check_keys(keys)
    columns = _watched(before, keys, columns)

    def values(image: DataFrame, name: str) -> DataFrame:
        types = {f.name: f.dataType for f in image.schema.fields}
        cells = F.array(*[F.struct(F.lit(c).alias("field"), value_text(col(c), types[c]).alias(name)) for c in columns])
        return image.select(*[col(k) for k in keys], F.inline(cells)).where(F.col(name).isNotNull()).distinct()

    paired = values(before, "old_value").join(values(after, "new_value"), [*keys, "field"])
    return paired.where("old_value <> new_value").select(
        *[col(k) for k in keys], timestamp_value(modified_at).alias("modified_at"), "field", "old_value", "new_value"
    )


def audit_all_columns(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    exclude: Sequence[str] = (),
    bracket_names: bool = True,
    **options,
) -> DataFrame:
    """``field_changes`` over every column but the keys and exclusions, without repeated rows."""
    keys = _check_keys(keys)
    columns = _watched(before, keys, None, exclude)
    return field_changes(before, after, keys, columns, bracket_names=bracket_names, **options).distinct()


def image_changes(
    df: DataFrame,
    old: str,
    new: str,
    keys: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
    modified_at=None,
    null_safe: bool = False,
) -> DataFrame:
    """Changes between two struct columns holding the before and after image of each row.

    A row is audited only when the key fields are equal in both images.  Output: the
    ``carry`` columns, the keys (from the image), then the log columns.
    """
    keys = _check_keys(keys)
    image_type = df.schema[old].dataType
    types = {f.name: f.dataType for f in image_type.fields}
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(old).getField(k) == F.col(new).getField(k))
    pairs = [(c, F.col(old).getField(c), F.col(new).getField(c), types[c]) for c in columns]
    return df.where(same_key).select(
        *[col(c) for c in carry],
        *[F.col(new).getField(k).alias(k) for k in keys],
        timestamp_value(modified_at).alias("modified_at"),
        F.inline(change_entries(pairs, null_safe)),
    )


def history_changes(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
    modified_at: str | None = None,
    null_safe: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The log that successive updates would leave, from a table of row versions.

    Per key, versions are ordered by ``order_by`` and each is compared with the one just before
    it; a key's first version logs nothing, and so does a repeated delivery of a version.  The
    previous version comes from a global range-partitioned order, so one key with a great many
    versions is still spread over many tasks.  Output: the keys, the ``carry`` columns of the
    newer version, ``modified_at`` (its ``modified_at`` column), then field, old and new value.
    """
    keys = _check_keys(keys)
    types = {f.name: f.dataType for f in versions.schema.fields}
    needed = list(dict.fromkeys([*keys, *order_by, *columns, *carry] + ([modified_at] if modified_at else [])))
    prev = with_previous(
        versions.select(*[col(c) for c in needed]),
        [*keys, *order_by],
        carry=[*keys, *columns],
        prefix="_prev_",
        partitions=partitions,
    )
    same_key = F.col("_prev_exists")
    for k in keys:
        same_key = same_key & col(k).eqNullSafe(F.col(f"_prev_{k}"))
    pairs = [(c, F.col(f"_prev_{c}"), col(c), types[c]) for c in columns]
    stamp = col(modified_at) if modified_at else F.lit(None)
    return prev.where(same_key).select(
        *[col(k) for k in keys],
        *[col(c) for c in carry],
        stamp.cast("timestamp_ntz").alias("modified_at"),
        F.inline(change_entries(pairs, null_safe)),
    )


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null in any part or occur in two or more rows.

    Columns: the keys, ``row_count`` and ``has_null_key``.  Nulls group together.  The count
    combines map-side, so a key held by a third of the table shuffles one row per task.
    """
    keys = _check_keys(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | col(k).isNull()
    counted = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("row_count"))
    flagged = counted.select("*", has_null.alias("has_null_key"))
    return flagged.where((F.col("row_count") > 1) | F.col("has_null_key"))


def latest_versions(versions: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest version of each key by ``order_by`` (greatest wins), with ``columns``.

    ``max_by`` is a partial aggregate, so a key with a great many versions is reduced map-side.
    """
    keys = _check_keys(keys)
    newest = F.max_by(F.struct(*[col(c) for c in columns]), F.struct(*[col(c) for c in order_by]))
    return versions.groupBy(*[col(k) for k in keys]).agg(newest.alias("_newest")).select(
        *[col(k) for k in keys], *[F.col("_newest").getField(c).alias(c) for c in columns]
    )


def upsert_merge(
    snapshot: DataFrame, versions: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The snapshot with each key's newest version applied; keys only in versions are inserted.

    A newest version replaces the snapshot row whole, nulls included.
    """
    keys = _check_keys(keys)
    columns = _watched(snapshot, keys, columns)
    newest = latest_versions(versions, keys, order_by, columns).select(
        *[col(k) for k in keys], F.lit(True).alias("_has_version"), *[col(c).alias(f"_v_{c}") for c in columns]
    )
    merged = snapshot.select(*[col(k) for k in keys], *[col(c) for c in columns]).join(newest, keys, "full_outer")
    return merged.select(
        *[col(k) for k in keys],
        *[F.when(F.col("_has_version"), F.col(f"_v_{c}")).otherwise(col(c)).alias(c) for c in columns],
    )


def append_audit_log(changes: DataFrame, path: str) -> None:
    """Append changes to the lasting log; the first append creates it, earlier rows stay."""
    changes.write.mode("append").parquet(path)
