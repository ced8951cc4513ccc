"""The export dictionary: one row per exported table naming JSON members for its columns.

Rows hold ``dataset, table_name, namespace, entity, batch_id, batch_run_id`` and ``mapping``,
an ordered list of ``struct(target_field, source_field)``.  Ids and mapping may also be held as JSON,
in text or as semi-structured values; ``typed_dictionary`` reads all forms.  The dictionary is metadata (one row
per table), so the one row of a table may be read on the driver to build the projection;
table data never is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.json import json_record
from tablewright.functions.names import col
from tablewright.operators.export import chunk_payloads, row_chunks, with_chunk_id
from tablewright.plans.ordering import number_within

# Members every mapped record carries, so no mapped field may take these names.
RESERVED_TARGETS = ("batch", "batchRun")

PROBLEMS = (
    "duplicate_table",
    "unknown_table",
    "no_mapping",
    "null_field",
    "unknown_source_field",
    "repeated_target_field",
    "reserved_target_field",
)


MAPPING_TYPE = "array<struct<target_field:string,source_field:string>>"


class MappingError(ValueError):
    """The dictionary cannot drive an export for the requested table."""


def typed_dictionary(dictionary: DataFrame, ids_as_json: bool = False) -> DataFrame:
    """The dictionary with ids as plain text and ``mapping`` as a list of structs, whatever holds them.

    Semi-structured values are read by path, and so is a mapping in JSON text.  Ids in text are plain
    unless ``ids_as_json``.  Members of a pair are found by their exact name; a missing one is null, and
    others are passed over.  A null mapping, SQL's or JSON's, stays null.
    """
    types = {f.name: f.dataType for f in dictionary.schema.fields}

    def read(name: str, kind: str, as_json: bool):
        value = F.col(name)
        if isinstance(types[name], T.VariantType):
            return F.variant_get(value, "$", kind)
        return F.variant_get(F.parse_json(value), "$", kind) if as_json and isinstance(types[name], T.StringType) else value

    found = {name: read(name, "string", ids_as_json) for name in ("batch_id", "batch_run_id") if name in types}
    return dictionary.withColumns({**found, "mapping": read("mapping", MAPPING_TYPE, True)})


def mapping_for(dictionary: DataFrame, table_name: str) -> DataFrame:
    """The single dictionary row whose ``table_name`` equals the name exactly.

    Raises ``MappingError`` unless exactly one row matches.
    """
    matched = typed_dictionary(dictionary).where(F.col("table_name") == F.lit(table_name))
    found = len(matched.take(2))
    if found != 1:
        raise MappingError(
            f"{'no' if found == 0 else 'more than one'} dictionary row for table {table_name!r}"
        )
    return matched


def mapping_fields(dictionary: DataFrame) -> DataFrame:
    """One row per mapped field: ``table_name, batch_run_id, position, target_field, source_field``."""
    return typed_dictionary(dictionary).select(
        "table_name", "batch_run_id", F.posexplode("mapping").alias("pos", "pair")
    ).select(
        "table_name",
        "batch_run_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.target_field").alias("target_field"),
        F.col("pair.source_field").alias("source_field"),
    )


def mapping_problems(dictionary: DataFrame, table_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per dictionary row and problem: ``table_name, batch_run_id, problem``.

    ``table_columns`` names the known tables and their columns; names match exactly.
    """
    dictionary = typed_dictionary(dictionary)
    known = F.create_map(
        *[x for name, cols in table_columns.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    ) if table_columns else F.create_map().cast("map<string,array<string>>")
    shared = dictionary.groupBy("table_name").agg(F.count(F.lit(1)).alias("_rows"))
    rows = dictionary.join(shared, dictionary["table_name"].eqNullSafe(shared["table_name"]), "left").select(
        dictionary["*"], shared["_rows"]
    )
    columns = F.element_at(known, F.col("table_name"))
    pairs = F.coalesce(F.col("mapping"), F.array().cast(dictionary.schema["mapping"].dataType))
    targets = F.filter(F.transform(pairs, lambda p: p["target_field"]), lambda t: t.isNotNull())
    checks = [
        ("duplicate_table", F.col("_rows") > 1),
        ("unknown_table", columns.isNull()),
        ("no_mapping", F.col("mapping").isNull() | (F.size("mapping") == 0)),
        ("null_field", F.exists(pairs, lambda p: p["target_field"].isNull() | p["source_field"].isNull())),
        (
            "unknown_source_field",
            columns.isNotNull()
            & F.exists(pairs, lambda p: p["source_field"].isNotNull() & ~F.array_contains(columns, p["source_field"])),
        ),
        ("repeated_target_field", F.size(F.array_distinct(targets)) < F.size(targets)),
        ("reserved_target_field", F.exists(pairs, lambda p: p["target_field"].isin(*RESERVED_TARGETS))),
    ]
    found = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return rows.select("table_name", "batch_run_id", F.explode(found).alias("problem"))


def check_mapping_row(row: Row, columns: Sequence[str]) -> list[tuple[str, str]]:
    """The ``(target, source)`` pairs of one dictionary row; raises if it cannot drive an export."""
    pairs = [(p["target_field"], p["source_field"]) for p in (row["mapping"] or [])]
    if not pairs:
        raise MappingError(f"dictionary row for {row['table_name']!r} maps no fields")
    if any(t is None or s is None for t, s in pairs):
        raise MappingError(f"dictionary row for {row['table_name']!r} has a null field name")
    unknown = [s for _, s in pairs if s not in columns]
    if unknown:
        raise MappingError(f"source fields {unknown} are no columns of {row['table_name']!r}")
    targets = [t for t, _ in pairs]
    repeated = sorted({t for t in targets if targets.count(t) > 1})
    if repeated:
        raise MappingError(f"target fields {repeated} are repeated")
    reserved = [t for t in targets if t in RESERVED_TARGETS]
    if reserved:
        raise MappingError(f"target fields {reserved} clash with the batch members")
    return pairs


def batch_members(row: Row):
    """The ``batch`` and ``batchRun`` objects every mapped record carries, ids as strings."""
    kind = T.StructType([T.StructField("id", T.StringType())])
    return [
        ("batch", F.struct(F.lit(row["batch_id"]).cast("string").alias("id")), kind),
        ("batchRun", F.struct(F.lit(row["batch_run_id"]).cast("string").alias("id")), kind),
    ]


def mapped_json_chunks(df: DataFrame, dictionary: DataFrame, table_name: str, order_col: str | None = None, size: int = 2000) -> DataFrame:
    """The dictionary-driven export of one table: ``chunk_id, record_count, payload``.

    Records are ordered by ``order_col``, by default the first pair's source column, then by their text.
    """
    row = mapping_for(dictionary, table_name).first()
    pairs = check_mapping_row(row, df.columns)
    return row_chunks(df, order_col or pairs[0][1], size, pairs, batch_members(row))


def mapped_exports(tables: Mapping[str, DataFrame], rows: Sequence[Row], size: int = 2000) -> DataFrame:
    """The dictionary-driven exports of several tables in one job.

    ``rows`` are valid dictionary rows and ``tables`` holds the DataFrame of each named table.
    All records are numbered in one range-partitioned pass.  Each table's rows fill a column of
    their own, null for the other tables, so one order sorts every table at once and rows move with
    their types.  Output: ``table_name, chunk_id, record_count, payload``, chunks numbered per table.
    """
    if not rows:
        raise MappingError("no dictionary rows to export")
    images, orders, record = [], [], None
    for i, row in enumerate(rows):
        df = tables[row["table_name"]]
        pairs = check_mapping_row(row, df.columns)
        image = F.struct(*[col(c) for c in dict.fromkeys(source for _, source in pairs)]).alias(f"_row{i}")
        images.append(df.select(F.lit(row["table_name"]).alias("table_name"), image))
        member = F.col(f"_row{i}").getField
        text = json_record([*[(target, member(source), df.schema[source].dataType) for target, source in pairs], *batch_members(row)])
        orders.append(member(pairs[0][1]))
        is_table = F.col("table_name") == row["table_name"]
        record = F.when(is_table, text) if record is None else record.when(is_table, text)
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), images)
    numbered = number_within(union, "table_name", [*orders, "_record"], computed={"_record": record})
    return chunk_payloads(with_chunk_id(numbered, size), ["table_name"], "_record")


def import_documents(documents: DataFrame, dictionary: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """Exported documents of one table back as typed rows: ``batch_id, batch_run_id`` and its columns.

    ``documents`` holds one array of mapped records in ``raw_data`` per row.  Each member returns to the
    column that its pair in the dictionary names, in that column's type in ``schema``; columns that no pair
    names are null.  Repeated records stay.  The array's type is built from the dictionary, so each
    document is read once, whole, without a schema being guessed.
    """
    row = mapping_for(dictionary, table_name).first()
    pairs = check_mapping_row(row, schema.names)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    members = [f"{quoted(target)}:{schema[source].dataType.simpleString()}" for target, source in pairs]
    record = ",".join(["batch:struct<id:string>", "batchRun:struct<id:string>", *members])
    records = documents.select(F.explode(F.variant_get("raw_data", "$", f"array<struct<{record}>>")).alias("r"))
    member = {source: F.col("r").getField(target) for target, source in pairs}
    return records.select(
        F.col("r.batch.id").alias("batch_id"),
        F.col("r.batchRun.id").alias("batch_run_id"),
        *[member.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields],
    )
