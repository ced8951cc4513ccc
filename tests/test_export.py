"""JSON records, chunking and the dictionary-driven export."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tablewright.jobs import export as jobs
from tablewright.operators import export as E
from tablewright.operators import mapping as M
from tablewright.plans.ordering import ranged


def test_record_format(spark):
    # Made-up row with a quote, a backslash, a newline, a control character and accents.
    row = [(2, 'q"\\\n\té\u0001', datetime.date(2024, 1, 2), datetime.datetime(9999, 12, 31), None, 26.3)]
    df = spark.createDataFrame(row, "b bigint, a string, d date, t timestamp_ntz, n int, x double")
    record = E.rows_to_json(df).first().record
    assert record == (
        '{"a":"q\\"\\\\\\n\\té\\u0001","b":2,"d":"2024-01-02","n":null,'
        '"t":"9999-12-31 00:00:00.000","x":26.3}'
    )
    assert json.loads(record)["a"] == row[0][1]


def test_plain_decimals(spark):
    df = spark.createDataFrame([(1.0,), (12345678.5,), (0.25,), (None,)], "v double")
    got = [r.record for r in E.rows_to_json(df).collect()]
    assert got == ['{"v":1.0}', '{"v":12345678.5}', '{"v":0.25}', '{"v":null}']


def test_nested_members_sorted(spark):
    df = spark.createDataFrame([(1, 2)], "z int, a int")
    rec = E.rows_to_json(df, fields=[("z", "z"), ("a", "a")], extra=[("m", F.struct(F.lit(1).alias("y"), F.lit(2).alias("b")),
                                                                        "struct<y:int,b:int>")])
    assert rec.first().record == '{"a":2,"m":{"b":2,"y":1},"z":1}'


def _sizes(chunks):
    return [r.record_count for r in chunks.orderBy("chunk_id").collect()]


@pytest.mark.parametrize("n, sizes", [(0, []), (1, [1]), (2000, [2000]), (2001, [2000, 1])])
def test_chunk_sizes(spark, n, sizes):
    df = spark.range(n).select(F.col("id").alias("k"))
    chunks = E.json_chunks(E.rows_to_json(df, keep=["k"]), "k", 2000)
    assert _sizes(chunks) == sizes


def test_chunks_round_trip_with_ties_and_nulls(spark):
    # Made-up rows: tied keys, a null key, repeated rows and a newline inside a string.
    rows = [(None, "n"), (1, "b"), (1, "a"), (1, "a"), (2, "x\ny"), (0, "é")]
    df = spark.createDataFrame(rows, "k long, s string")
    chunks = E.json_chunks(E.rows_to_json(df, keep=["k"]), "k", 2, partitions=3).orderBy("chunk_id").collect()
    records = [rec for c in chunks for rec in json.loads(c.payload)]
    assert [(r["k"], r["s"]) for r in records] == [(None, "n"), (0, "é"), (1, "a"), (1, "a"), (1, "b"), (2, "x\ny")]
    assert [c.record_count for c in chunks] == [2, 2, 2]


def test_numbering_has_no_single_partition_exchange(spark, sf001):
    df = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    numbered = E.assign_chunks(E.rows_to_json(df, keep=["VEHICLE_ID"]), ["VEHICLE_ID", "record"])
    assert "SinglePartition" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_top_records(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (1,)], "k int")
    got = E.top_records(E.rows_to_json(df, keep=["k"]), "k", 3).collect()
    assert [(r.row_num, r.k) for r in got] == [(1, 1), (2, 1), (3, 2)]


def test_documents_parse(spark, scratch):
    chunks = spark.createDataFrame([(0, 1, '[{"a":1.0}]')], "chunk_id long, record_count int, payload string")
    E.append_documents(chunks, f"{scratch}/docs")
    E.append_documents(chunks, f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs").select(F.to_json("raw_data").alias("j")).collect()
    assert [json.loads(d.j) for d in docs] == [[{"a": 1}], [{"a": 1}]]


DICT_SCHEMA = (
    "dataset string, table_name string, namespace string, entity string, batch_id string, batch_run_id string, "
    "mapping array<struct<target_field:string,source_field:string>>"
)


def _dictionary(spark, rows):
    return spark.createDataFrame(rows, DICT_SCHEMA)


def test_mapping_errors(spark):
    df = spark.createDataFrame([(1, "P", datetime.datetime(1998, 10, 3))], "o_orderkey long, o_orderstatus string, o_orderdate timestamp_ntz")
    good = [("id", "o_orderkey"), ("note", "o_orderstatus"), ("placed", "o_orderdate")]
    rows = [
        ("d", "orders", None, None, "B", "R1", good),
        ("d", "twice", None, None, "B", "R1", good),
        ("d", "twice", None, None, "B", "R2", good),
        ("d", "unknown", None, None, "B", "R1", [("id", "nope")]),
        ("d", "repeat", None, None, "B", "R1", [("id", "o_orderkey"), ("id", "o_orderstatus")]),
        ("d", "reserved", None, None, "B", "R1", [("batch", "o_orderkey")]),
    ]
    dictionary = _dictionary(spark, rows)
    chunks = M.mapped_json_chunks(df.withColumn("o_orderstatus", F.lit(None).cast("string")), dictionary, "orders")
    payload = json.loads(chunks.first().payload)
    assert json.dumps(payload[0], separators=(",", ":")) == (
        '{"batch":{"id":"B"},"batchRun":{"id":"R1"},"id":1,"note":null,"placed":"1998-10-03 00:00:00.000"}'
    )
    for name in ("missing", "twice", "unknown", "repeat", "reserved"):
        with pytest.raises(M.MappingError):
            M.mapped_json_chunks(df, dictionary, name)


def test_mapping_problems(spark):
    rows = [
        ("d", "t", None, None, "B", "1", [("a", "x"), ("a", None)]),
        ("d", "t", None, None, "B", "2", []),
        ("d", "u", None, None, "B", "3", [("batchRun", "y")]),
    ]
    got = sorted(tuple(r) for r in M.mapping_problems(_dictionary(spark, rows), {"t": ["x"]}).collect())
    assert got == [
        ("t", "1", "duplicate_table"), ("t", "1", "null_field"), ("t", "1", "repeated_target_field"),
        ("t", "2", "duplicate_table"), ("t", "2", "no_mapping"),
        ("u", "3", "reserved_target_field"), ("u", "3", "unknown_table"),
    ]


CASES = [
    (jobs.rows_to_json, jobs.EMPLOYEE_RECORDS_SQL),
    (jobs.vehicle_top_rows, jobs.VEHICLE_TOP_ROWS_SQL),
    (jobs.assign_export_chunks, jobs.ASSIGN_EXPORT_CHUNKS_SQL),
    (jobs.json_chunks_all, jobs.JSON_CHUNKS_ALL_SQL),
    (jobs.static_json_export, jobs.STATIC_JSON_EXPORT_SQL),
    (jobs.mapping_for_table, jobs.MAPPING_FOR_TABLE_SQL),
    (jobs.mapping_fields, jobs.MAPPING_FIELDS_SQL),
    (jobs.mapping_dictionary_check, jobs.MAPPING_DICTIONARY_CHECK_SQL),
    (jobs.mapped_json_export, jobs.MAPPED_JSON_EXPORT_SQL),
    (jobs.mapped_export_all, jobs.MAPPED_EXPORT_ALL_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_documents_job_parses_chunks(spark, sf001):
    docs = jobs.append_json_documents(spark, sf001).select(F.to_json("raw_data").alias("j")).collect()
    chunks = jobs.static_json_export(spark, sf001).orderBy("chunk_id").collect()
    assert sorted(json.dumps(json.loads(d.j), sort_keys=True) for d in docs) == sorted(
        json.dumps(json.loads(c.payload), sort_keys=True) for c in chunks
    )


def test_mapping_for_table_fails_on_two_rows(spark, sf001):
    dictionary = spark.read.parquet(f"{sf001}/mapping_dictionary.parquet")
    with pytest.raises(M.MappingError):
        M.mapping_for(dictionary, "employee_new")
    with pytest.raises(M.MappingError):
        M.mapping_for(dictionary, "Vehicle_Volume")


def test_record_text_stays_out_of_the_checkpoint(spark, sf001):
    volume = spark.read.parquet(f"{sf001}/vehicle_volume.parquet")
    local = ranged(volume, ["VEHICLE_ID", "record"], computed={"record": E.record_of(volume)})
    stored = local._jdf.queryExecution().optimizedPlan().collectLeaves().head().output()
    names = [stored.apply(i).name() for i in range(stored.size())]
    assert "record" in local.columns and "record" not in names and "VEHICLE_SALES_VOLUME" in names
