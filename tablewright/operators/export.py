"""JSON export: rows as compact JSON records, numbered in a stable order, in fixed-size chunks.

Numbering uses the global range order of ``plans.ordering``, never a window over the whole
table.  A chunk is ``size`` consecutive records; its payload, ``[`` + records + ``]``, is built
by one grouped aggregate whose groups are bounded by ``size``.  Records tie-break on their own
text, so the order is total and reruns give byte-identical chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.json import json_record
from tablewright.functions.names import col
from tablewright.plans.ordering import number_rows, number_within, with_previous
from tablewright.plans.partitioning import spread

DEFAULT_CHUNK_SIZE = 2000

# A document holds a whole chunk.  Writers buffer a row group and readers load up to 4,096 rows of one
# at a time, so document tables have few documents in each.
DOCUMENT_OPTIONS = {"parquet.block.row.count.limit": 16}


def select_rows(df: DataFrame, where: Column | None = None, order_by: Sequence | None = None, limit: int | None = None) -> DataFrame:
    """Rows to export: an optional filter, order and limit (an ordered limit is a top-k)."""
    if where is not None:
        df = df.where(where)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must not be negative")
        df = df.limit(limit)
    return df


def record_of(df: DataFrame, fields: Sequence[tuple[str, str]] | None = None, extra=()) -> Column:
    """The JSON record of each row.

    ``fields`` pairs a member name with a source column (default: every column, named as
    itself); ``extra`` adds ``(name, column, type)`` members such as constant nested objects.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if fields is None:
        fields = [(c, c) for c in df.columns]
    missing = [s for _, s in fields if s not in types]
    if missing:
        raise ValueError(f"no such source columns: {missing}")
    members = [(target, col(source), types[source]) for target, source in fields]
    return json_record([*members, *extra])


def rows_to_json(df: DataFrame, keep: Sequence[str] = (), fields=None, extra=(), name: str = "record") -> DataFrame:
    """``keep`` columns and the row's JSON record, one output row per input row.

    Rendering is CPU-bound, so an input held in fewer partitions than cores is spread first.
    """
    df = spread(df)
    return df.select(*[col(k) for k in keep], record_of(df, fields, extra).alias(name))


def top_records(records: DataFrame, order_col: str, n: int = 5, record: str = "record") -> DataFrame:
    """The first ``n`` records by ``order_col`` then record text, numbered from 1.

    The ordered limit plans as a top-k per task; only ``n`` rows reach the final numbering.
    """
    first = records.orderBy(col(order_col), col(record)).limit(n)
    w = Window.orderBy(col(order_col), col(record))
    return first.select(F.row_number().over(w).cast("int").alias("row_num"), col(order_col), col(record))


def assign_chunks(df: DataFrame, order: Sequence, size: int = DEFAULT_CHUNK_SIZE, partitions: int | None = None, computed=None) -> DataFrame:
    """Adds ``row_num`` (1 to N in ``order``) and ``chunk_id = (row_num - 1) div size``.

    ``computed`` columns are kept out of the shuffle and the checkpoint; see ``plans.ordering.ranged``.
    """
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    return with_chunk_id(number_rows(df, order, partitions, computed=computed), size)


def with_chunk_id(numbered: DataFrame, size: int) -> DataFrame:
    return numbered.withColumn("chunk_id", F.floor((F.col("row_num") - 1) / F.lit(size)).cast("long"))


def numbered_records(
    df: DataFrame, order_col: str, size: int = DEFAULT_CHUNK_SIZE, fields=None, extra=(), partitions: int | None = None
) -> DataFrame:
    """Each row's ``order_col``, JSON ``record``, ``row_num`` and ``chunk_id``, in ``order_col`` then record order.

    Rows move with their typed columns; the text orders them and is rendered again afterwards.
    """
    needed = dict.fromkeys([order_col, *(df.columns if fields is None else [source for _, source in fields])])
    rows = df.select(*[col(c) for c in needed])
    found = assign_chunks(rows, [col(order_col), "_record"], size, partitions, {"_record": record_of(df, fields, extra)})
    return found.select(col(order_col), F.col("_record").alias("record"), "row_num", "chunk_id")


def row_chunks(df: DataFrame, order_col: str, size: int = DEFAULT_CHUNK_SIZE, fields=None, extra=(), partitions: int | None = None) -> DataFrame:
    """The export of typed rows: ``chunk_id, record_count, payload``; see ``numbered_records``."""
    return chunk_payloads(numbered_records(df, order_col, size, fields, extra, partitions))


def chunk_payloads(numbered: DataFrame, group_by: Sequence[str] = (), record: str = "record") -> DataFrame:
    """One row per chunk: ``chunk_id, record_count, payload`` with records in row order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("row_num"), col(record).alias("r"))))
    body = F.array_join(F.transform(ordered, lambda e: e["r"]), ",")
    return numbered.groupBy(*[col(g) for g in group_by], "chunk_id").agg(
        F.count(F.lit(1)).cast("int").alias("record_count"),
        F.concat(F.lit("["), body, F.lit("]")).alias("payload"),
    )


def json_chunks(
    records: DataFrame,
    order_col: str,
    size: int = DEFAULT_CHUNK_SIZE,
    record: str = "record",
    partitions: int | None = None,
) -> DataFrame:
    """The export: ``chunk_id, record_count, payload`` in ``order_col`` then record-text order."""
    numbered = assign_chunks(records.select(col(order_col), col(record)), [col(order_col), col(record)], size, partitions)
    return chunk_payloads(numbered, record=record)


def new_or_changed(df: DataFrame, series: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows that say something new: the first of each series, and those that differ from the one before.

    Rows with the same ``series`` columns, nulls equal, are ordered by ``order_by``, then by all other
    columns, which are also those compared.  So of repeated rows at most one is left.  Series share one
    global order cut into ranges, so a long one is spread over many tasks.
    """
    compared = [c for c in df.columns if c not in series and c not in order_by]
    carried = [*series, *compared]
    local = with_previous(df, [col(c) for c in [*series, *order_by, *compared]], carried, "_before_")
    same = F.col("_before_exists")
    for c in carried:
        same &= col(c).eqNullSafe(col(f"_before_{c}"))
    return local.where(~same).select(*[col(c) for c in df.columns])


def grouped_chunks(df: DataFrame, group: str, order_col: str, size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Rows as chunks numbered from 0 within each value of ``group``: the group, ``chunk_id, record_count, payload``."""
    numbered = number_within(df, group, [col(order_col), "_record"], computed={"_record": record_of(df)})
    return chunk_payloads(with_chunk_id(numbered, size), [group], "_record")


def documents(chunks: DataFrame) -> DataFrame:
    """Each chunk's payload parsed into one semi-structured value ``raw_data``."""
    return chunks.select(F.parse_json("payload").alias("raw_data"))


def append_documents(chunks: DataFrame, path: str) -> None:
    """Append parsed chunks to the document table; the first append creates it."""
    documents(chunks).write.mode("append").options(**DOCUMENT_OPTIONS).parquet(path)
