"""Daily loads of CSV extracts into one lasting table.

Below one folder lie the table's states (``rows``), the audit log (``log``) and the lines set aside
(``quarantine``), each with a part for every load.  A load's state is written last and is its entry
in the ledger: a load that is in it is finished, and repeating it does nothing.  A load that broke
off is repeated from the same earlier state and skips the parts that were complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.audit import field_changes, latest_versions, upsert_merge
from tablewright.session import ensure_checkpoint_dir
from tablewright.sinks.versions import latest_version, write_once
from tablewright.sources.csv import checked_values


def load_records(records: DataFrame, load: str, tables: str, schema: T.StructType, key: str, modified_at=None) -> DataFrame:
    """Merges one load into the table below ``tables`` and returns the table's newest state.

    ``records`` come from ``read_csv_records`` with the columns of ``schema``; ``load`` names the
    load, and names must grow from load to load.  Lines with a field that is missing or doesn't fit
    its type, or without a key, go to the quarantine with their reasons.  The others insert new
    keys and replace known ones; if a key repeats, the last line by file name and number wins.  Keys
    missing from a load stay.  Changed fields of known keys go to the log.
    """
    spark = records.sparkSession
    rows, newest = f"{tables}/rows", latest_version(spark, f"{tables}/rows", "load=")
    latest = newest and newest.rsplit("load=", 1)[1]
    if latest and load < latest:
        raise ValueError(f"load {load!r} comes after the later load {latest!r}")
    if load == latest:
        return spark.read.parquet(newest)
    ensure_checkpoint_dir(spark)
    no_key = F.when(F.col("row").getField(key).isNull() & (F.size("misfits") == 0), F.array(F.lit(f"{key}: missing")))
    reasons = F.concat(F.transform("misfits", lambda m: F.concat(m["column_name"], F.lit(": "), m["reason"])), F.coalesce(no_key, F.array().cast("array<string>")))
    checked = checked_values(records, schema).select("file_name", "line_no", "line", "row", F.array_join(reasons, ", ").alias("reason")).checkpoint()
    write_once(checked.where("reason <> ''").select("file_name", "line_no", "line", "reason"), f"{tables}/quarantine/load={load}")
    columns = [f.name for f in schema.fields if f.name != key]
    good = checked.where("reason = ''").select("file_name", "line_no", "row.*")
    before = spark.read.parquet(newest) if newest else spark.createDataFrame([], schema)
    after = latest_versions(good, [key], ["file_name", "line_no"], columns)
    write_once(field_changes(before, after, [key], columns, modified_at=modified_at), f"{tables}/log/load={load}")
    write_once(upsert_merge(before, good, [key], ["file_name", "line_no"]), f"{rows}/load={load}")
    return spark.read.parquet(f"{rows}/load={load}")
