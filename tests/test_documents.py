"""Dictionaries in every form, and exported documents read back as the rows they came from."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators import mapping as M
from tablewright.operators.export import append_documents

PLAIN = f"table_name string, batch_id string, batch_run_id string, mapping {M.MAPPING_TYPE}"
# Made-up dictionary: names with spaces and quotes, a null member, an empty and a null mapping.
ROWS = [
    ("t", "B \"1\"", "R1", [("the id", "id"), ("x.y", "name"), ("when", "at"), ("Day", "day"), ("pay", "pay")]),
    ("half", " b", "r", [("only", None), ("only", None)]),
    ("none", "b", "r", []),
    ("null", "b", "r", None),
]


def in_form(df, form):
    text = df.withColumn("mapping", F.to_json("mapping", {"ignoreNullFields": "false"}))
    return {"typed": df, "text": text, "variant": text.withColumn("mapping", F.parse_json("mapping"))}[form]


@pytest.mark.parametrize("form", ["typed", "text", "variant"])
def test_all_forms_of_a_dictionary_give_the_same(spark, form):
    dictionary = in_form(spark.createDataFrame(ROWS, PLAIN), form)
    assert sorted(M.typed_dictionary(dictionary).collect(), key=str) == sorted(spark.createDataFrame(ROWS, PLAIN).collect(), key=str)
    assert M.mapping_fields(dictionary).count() == 7
    assert M.mapping_for(dictionary, "t").first().mapping[1].target_field == "x.y"
    found = {(r.table_name, r.problem) for r in M.mapping_problems(dictionary, {n: ["id"] for n in ("half", "none", "null")}).collect()}
    assert {("half", "null_field"), ("half", "repeated_target_field"), ("none", "no_mapping"), ("null", "no_mapping")} <= found


def test_ids_and_pairs_as_json(spark):
    held = [("t", '"a \\"b\\" \\u00e9"', '"2"', '[{"source_field":"s","more":1,"target_field":"t"},{"Target_Field":"x"}]'), ("u", "null", None, "null")]
    text = spark.createDataFrame(held, "table_name string, batch_id string, batch_run_id string, mapping string")
    variant = text.select("table_name", *[F.parse_json(c).alias(c) for c in ("batch_id", "batch_run_id", "mapping")])
    for form in (text, variant):
        found = {r.table_name: r for r in M.typed_dictionary(form, ids_as_json=True).collect()}
        assert (found["t"].batch_id, found["t"].batch_run_id) == ('a "b" é', "2")
        assert [tuple(p) for p in found["t"].mapping] == [("t", "s"), (None, None)]
        assert found["u"].batch_id is None and found["u"].mapping is None


@pytest.mark.parametrize("form", ["typed", "variant"])
def test_documents_return_as_their_rows(spark, scratch, form):
    at = datetime.datetime(2024, 1, 2, 3, 4, 5, 678000)
    rows = [(1, " Zoë \"x\", ", at, at.date(), 1.25, 7), (1, " Zoë \"x\", ", at, at.date(), 1.25, 7), (2**62, None, None, None, None, None), (3, "", at, None, -1e-7, 1)]
    df = spark.createDataFrame(rows, "id long, name string, at timestamp_ntz, day date, pay double, unmapped int")
    dictionary = in_form(spark.createDataFrame(ROWS, PLAIN), form)
    append_documents(M.mapped_json_chunks(df, dictionary, "t", size=3), f"{scratch}/documents")
    back = M.import_documents(spark.read.parquet(f"{scratch}/documents"), dictionary, "t", df.schema)
    assert back.columns == ["batch_id", "batch_run_id", *df.columns]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted((('B "1"', "R1", *r[:5], None) for r in rows), key=repr)
