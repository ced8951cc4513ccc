"""Exact deduplication by sorting documents by content.

Rows are range-partitioned by content: the text without white space, compared by its first
characters and then by a hash, so the sampled splitters stay short however long the texts are.
Each range is sorted externally by Spark, which brings equal texts together, and one pass over
it compares neighbours in full.  The order ends with the rule that picks the survivor (most
characters, then smallest id); this also lets a group that holds a third of all rows spread
over many ranges.  Every range reports one row for each run of equal texts, and runs of one
text from several ranges are joined by its SHA-256 digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.llm.words import SPACE_PATTERN, SPACES
from tablewright.session import ensure_checkpoint_dir

HEAD_CHARS = 24


def content_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in content order with the digest of their text; written to the shared folder.

    Columns: ``id``, ``digest``, ``n_chars`` and, on the last row of every run of equal texts
    in a range, ``run_rows``, ``best_id`` and ``best_chars``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace("text", SPACE_PATTERN, "")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keyed = rows.select(
        "id", "text", F.length("text").cast("long").alias("n_chars"), bare.alias("bare")
    ).select("id", "text", "n_chars", F.substring("bare", 1, HEAD_CHARS).alias("head"), F.xxhash64("bare").alias("hash"))
    order = [F.col("head"), F.col("hash"), F.col("n_chars").desc(), F.col("id").asc_nulls_last()]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "n_chars", "hash", "text")
    id_type = docs.schema[id_col].dataType
    schema = StructType(
        [
            StructField("id", id_type),
            StructField("digest", StringType()),
            StructField("n_chars", LongType()),
            StructField("run_rows", LongType()),
            StructField("best_id", id_type),
            StructField("best_chars", LongType()),
        ]
    )
    return ordered.mapInArrow(_compare_neighbours, schema).checkpoint()


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over a sorted range; holds the texts of one hash value, one as a rule."""
    delete = SPACES.encode()
    hash_now, runs, held = None, {}, None
    for batch in batches:
        ids, chars = batch.column("id"), batch.column("n_chars").to_pylist()
        digests = []
        out = {"run_rows": [None] * len(ids), "best_id": [None] * len(ids), "best_chars": [None] * len(ids)}
        for i, (value, text) in enumerate(zip(batch.column("hash").to_pylist(), batch.column("text").cast(pa.binary()))):
            bare = text.as_py().translate(None, delete)
            if value != hash_now:
                hash_now, runs = value, {}
            run = runs.get(bare)
            if run is None:
                run = runs[bare] = hashlib.sha256(bare).hexdigest()
            digests.append(run)
        # A run's first row is its best one; a run cut by a batch is reported in parts.
        start = 0
        for i in range(len(digests)):
            if i + 1 == len(digests) or digests[i + 1] != digests[i]:
                out["run_rows"][i] = i + 1 - start
                out["best_id"][i] = ids[start].as_py()
                out["best_chars"][i] = chars[start]
                start = i + 1
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(digests, pa.string()),
                batch.column("n_chars"),
                pa.array(out["run_rows"], pa.int64()),
                pa.array(out["best_id"], ids.type),
                pa.array(out["best_chars"], pa.int64()),
            ],
            names=["id", "digest", "n_chars", "run_rows", "best_id", "best_chars"],
        )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document: which row stays for its text, and how many rows share the text.

    Texts are equal if they are identical without white space (space, controls 9 to 13).  The
    row with the most characters stays, then the smallest id; a null id comes last.  Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Null and empty texts are equal to each other.  Rows that repeat an id and its text are one
    document listed twice: each row counts for ``group_size`` and all say ``kept`` if one does.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = content_runs(docs, id_col, text_col)
    best = F.struct((-F.col("best_chars")).alias("less"), F.col("best_id").isNull().alias("none"), F.col("best_id").alias("id"))
    groups = (
        rows.where("run_rows is not null")
        .groupBy("digest")
        .agg(F.sum("run_rows").alias("group_size"), F.min(best).alias("best"))
        .where("group_size > 1")
        .select("digest", "group_size", F.col("best.id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"))
    )
    several = F.col("group_size").isNotNull()
    return rows.select("id", "digest", "n_chars").join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.when(several, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~several | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select("keep_id", "text_sha256").distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.length(text).alias("n"), F.sha2(F.regexp_replace(text, SPACE_PATTERN, ""), 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256"))
    # Rows that repeat an id and its text are left: the longest of them stays.
    return keyed.join(kept, same, "left_semi").groupBy("digest").agg(F.max_by("row", "n").alias("row")).select("row.*")
