"""Groups of similar documents by an exact join on parity sketches.

Sets of word shingles that are similar share a block of their sketches (see ``shingles``), so
documents meet on blocks.  Blocks that one set alone has are dropped while they stream by.
What meets is compared in two steps, because near copies of one text meet in all pairs:

1. Every set is compared with the smallest one of each of its blocks: first with the one that
   it shares most blocks with, which joins most of a group of near copies with one comparison
   for each copy, then with those that are still in other components.
2. Where a block still holds sets of several components, their sketches are compared.  Pairs
   that differ in no more bits than similar sets may differ in shingles are candidates.  Each
   block first names just enough of them to connect all, the closest ones, to be compared in
   full.  Where one of those fails, the block then names all that are still apart.

No link between different texts is lost: a pair is left out only if it cannot be similar or if
both are in one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.graph import components
from tablewright.llm.shingles import SKETCH_BITS, ShingleSets, Similarity
from tablewright.llm.storage import stored
from tablewright.llm.words import blocks

GROUP_ROWS = 2048  # larger groups are compared in parts of this size, each with each


def shingle_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set`` (a digest; null for an empty set) of ``docs``."""

    @F.arrow_udf("struct<n:bigint,set:bigint>")
    def measured(column: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(column):
            sets = ShingleSets.of(block, words_each)
            parts.append(pa.StructArray.from_arrays([pa.array(sets.sizes), pa.array(sets.digests()[0], mask=sets.sizes == 0)], names=["n", "set"]))
        return pa.concat_arrays(parts)

    return docs.select("doc_id", measured("text").alias("of")).select("doc_id", F.col("of.n").alias("n_shingles"), "of.set")


def meetings(docs: DataFrame, words_each: int, similarity: Similarity) -> DataFrame:
    """``key``, ``set`` and ``low`` (the smallest set of the key) where several sets share a key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for block in blocks(batch.column("text")):
                sets = ShingleSets.of(block, words_each)
                digests = sets.digests()[0]
                found, first = sets.keys(similarity)
                # Copies within a batch have the same keys: one is enough.
                new = np.zeros(len(digests), bool)
                new[np.unique(digests, return_index=True)[1]] = True
                new &= ~np.isin(digests, seen)
                seen = np.concatenate([seen, digests[new]])
                keep = np.repeat(new, np.diff(first))
                yield pa.RecordBatch.from_pydict({"key": found[keep], "set": np.repeat(digests, np.diff(first))[keep]})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key and set; the last one waits for its successor."""
        last, low, open_key = None, None, False
        for batch in batches:
            key, sets = (batch.column(c).to_numpy() for c in ("key", "set"))
            if last is not None:
                key, sets = np.append(last[0], key), np.append(last[1], sets)
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])
            key, sets = key[fresh], sets[fresh]
            begins = np.ones(len(key), bool)
            begins[1:] = key[1:] != key[:-1]
            begins[0] = not open_key
            firsts = np.maximum.accumulate(np.where(begins, np.arange(len(key)), -1))
            lows = np.where(firsts >= 0, sets[np.maximum(firsts, 0)], low if low is not None else 0)
            several = ~begins
            several[:-1] |= ~begins[1:]
            last, open_key, low = (key[-1:], sets[-1:]), bool(~begins[-1]), lows[-1]
            several[-1] = False
            yield pa.RecordBatch.from_pydict({"key": key[several], "set": sets[several], "low": lows[several]})
        if last is not None and open_key:
            yield pa.RecordBatch.from_pydict({"key": last[0], "set": last[1], "low": np.array([low], np.int64)})

    dealt = docs.select("text").mapInArrow(keys, "key long, set long").repartition("key").sortWithinPartitions("key", "set")
    return dealt.mapInArrow(shared, "key long, set long, low long")


def linked(pairs: DataFrame, contents: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= similarity.percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    side = lambda name: contents.select(F.col("set").alias(name), F.col("codes").alias(f"codes_{name}"), F.size("codes").alias(f"n_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    fits = (100 * F.least("n_a", "n_b") >= similarity.percent * F.greatest("n_a", "n_b"))
    return joined.where(fits).where(similar("codes_a", "codes_b")).select("a", "b")


def joined_by(labels: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that join what the labels say is joined."""
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b"))


def smallest_compared(met: DataFrame, contents: DataFrame, similarity: Similarity) -> DataFrame:
    """Components after every set has been compared with the smallest one of each of its keys.

    Comparing moves whole sets, so pairs that are in one component by then are left out.
    """
    pairs = met.where("set <> low").groupBy(F.col("low").alias("a"), F.col("set").alias("b")).agg(F.count("*").alias("keys"))
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("keys", "a")).alias("a")).select("a", "b")
    labels = components(stored(linked(closest, contents, similarity), "shingle-links"))
    of = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    apart = (
        pairs.join(closest, ["a", "b"], "left_anti")
        .join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    )
    more = stored(linked(apart.select("a", "b"), contents, similarity), "shingle-links")
    return labels if more.isEmpty() else components(joined_by(labels).union(more))


def unsettled_pairs(met: DataFrame, contents: DataFrame, labels: DataFrame, similarity: Similarity, connecting: bool) -> DataFrame:
    """``key``, ``a`` and ``b``: pairs of different components with close sketches and a common key.

    ``connecting`` leaves out pairs that others of the key connect, so that a key has fewer
    pairs than sets.
    """
    labelled = met.join(labels, F.col("set") == F.col("node"), "left").select("key", "set", F.coalesce("component", "set").alias("component"))
    # Two sets that are alone with a key have been compared in full, as the smallest one is with all.
    # Of keys with the same sets one is enough.
    members = labelled.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), F.min("set").alias("low"), F.bit_xor(F.xxhash64("set")).alias("mark")
    )
    open_keys = members.where("x <> y and n > 2").groupBy("n", "low", "mark").agg(F.min("key").alias("key"))
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("set"), parts).cast("int")
    rows = (
        labelled.join(open_keys.select("key", parts.alias("parts"), "n"), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set", "component")
        .join(contents.select("set", "sketch", F.size("codes").alias("n")), "set")
    )

    def close(table: pa.Table) -> pa.Table:
        sets, component, n, own = (table.column(c).to_numpy().copy() for c in ("set", "component", "n", "own"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(sets), -1)
        quick, sure = (np.ascontiguousarray(part) for part in np.split(sketch, [SKETCH_BITS[0] // 64], axis=1))
        crossing, found = table.column("i")[0] != table.column("j")[0], []
        for x in range(len(sets)):
            most = (100 - similarity.percent) * (n[x + 1 :] + n[x]) // (100 + similarity.percent)
            fits = component[x + 1 :] != component[x]
            if crossing:
                fits &= own[x + 1 :] != own[x]
            rest = np.flatnonzero(fits)
            for part in (quick, sure):
                apart = np.bitwise_count(part[x + 1 + rest] ^ part[x]).sum(1, dtype=np.int64)
                near = apart <= most[rest]
                rest, apart = rest[near], apart[near]
            if connecting and len(rest):
                rest = rest[np.argsort(apart, kind="stable")]
                joined, closest = np.unique(component[x + 1 + rest], return_index=True)
                rest = rest[closest]
                component[np.isin(component, joined)] = component[x]
            found.append(np.stack([np.full(len(rest), sets[x]), sets[x + 1 + rest]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"key": np.full(len(a), table.column("key")[0].as_py()), "a": np.minimum(a, b), "b": np.maximum(a, b)})

    return rows.groupBy("key", "i", "j").applyInArrow(close, "key long, a long, b long")


def near_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to.

    Documents are linked if their sets of ``words_each``-word shingles (capitals A to Z count as
    small letters) have an intersection of at least ``percent`` hundredths of their union.  A
    text with fewer words has one shingle; null, empty and blank texts have none and are linked
    with nothing.  Repeated rows share a component; a null id is ignored where another is there.
    Other columns are ignored and an empty table gives no rows.
    """
    similarity = Similarity(percent)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = stored(shingle_sets(docs, words_each), "shingle-sets")
    met = stored(meetings(docs, words_each, similarity), "shingle-meetings")

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = ShingleSets.of(block, words_each)
                codes = pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(found.codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.digests()[0]), codes, pa.array(found.sketches(), pa.binary())], names=["set", "codes", "sketch"])

    holders = met.select("set").distinct().join(sets, "set").groupBy("set").agg(F.min("doc_id").alias("holder")).select("holder").distinct()
    held = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    contents = stored(held.select("text").mapInArrow(content, "set long, codes array<long>, sketch binary"), "shingle-contents")
    # A set has one holder, and so one row, unless ids repeat or are null.
    if not contents.groupBy("set").count().where("count > 1").isEmpty():
        contents = stored(contents.dropDuplicates(["set"]), "shingle-contents")

    labels = smallest_compared(met, contents, similarity)
    tried = stored(unsettled_pairs(met, contents, labels, similarity, connecting=True), "shingle-candidates")
    second = stored(linked(tried.select("a", "b").distinct(), contents, similarity), "shingle-links")
    if not second.isEmpty():
        labels = components(joined_by(labels).union(second))
    doubtful = tried.join(second, ["a", "b"], "left_anti").select("key").distinct().checkpoint()
    if not doubtful.isEmpty():
        apart = unsettled_pairs(met.join(doubtful, "key", "left_semi"), contents, labels, similarity, connecting=False)
        third = stored(linked(apart.select("a", "b").distinct(), contents, similarity), "shingle-links")
        if not third.isEmpty():
            labels = components(joined_by(labels).union(third))

    grouped = sets.join(labels, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns.

    Rows without an id can't be told apart; they stay if one of them has no similar document.
    """
    groups = near_groups(docs, id_col=id_col, text_col=text_col, **options)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["first_id"]), "left_semi")
