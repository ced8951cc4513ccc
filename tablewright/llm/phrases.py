"""Word pairs and triples that occur together more often than their parts would.

Phrases are counted by partitioning (Savasere, Omiecinski and Navathe).  A phrase that occurs
``support`` times in all occurs ``support / shards`` times, rounded up, in one shard at least.
So each shard is mined completely at that lowered support, by hashes alone, and the phrases that
pass in any shard are the candidates.  A second pass counts the candidates exactly, by their
words, in all shards.

A shard is a share of the input's partitions and as large as the corpus makes it; Spark spreads
its counts over as many tasks as they need.  The candidates go to the second pass as a bit for
each hash, in a table of bounded size; a phrase that passes by chance is counted too and then
dropped for its true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.words import BLOCK_BYTES, Words, blocks, mix, span_hashes

SUPPORT = 10
SHARDS = 5  # so that a phrase must occur twice in a shard
MOST_WORDS = 3
REPORTED = 2000
COVERED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
MOST_BITS = 28
BITS_EACH = 8  # of the table, for each candidate
SALTS = 64
READ_BYTES = BLOCK_BYTES // 2  # the arrays take about a hundred times as much
NO_LANG = "und"


def is_break(data: np.ndarray) -> np.ndarray:
    """Which bytes end a piece of text: ``.,;:!?`` and the controls 10 to 13."""
    marks = np.zeros(256, bool)
    marks[[*b".,;:!?", 10, 11, 12, 13]] = True
    return marks[data]


def between_words(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data == 9) | is_break(data)


class Phrases:
    """All runs of up to ``MOST_WORDS`` words inside pieces of texts, each distinct one once.

    ``keys``: a hash of each phrase and its language; ``counts``; ``at`` and ``sizes``: its first
    word in the column and its number of words.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words = words = Words(texts, lower=True, gaps=between_words)
        hashes = words.hashes()
        piece = np.cumsum(is_break(words.data))[words.starts] if len(words) else np.zeros(0, np.int64)
        rows = words.rows
        codes = langs.fill_null(NO_LANG).dictionary_encode()
        names = codes.dictionary.cast(pa.large_string())
        offsets = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1]
        raw = np.frombuffer(names.buffers()[2] or b"", np.uint8)
        seeds = span_hashes(raw, offsets[:-1], offsets[1:])[codes.indices.to_numpy()]
        self.langs, self.rows = langs, rows
        keys, at, sizes = [], [], []
        for size in range(1, MOST_WORDS + 1):
            found, first = words.windows(hashes, size)
            inside = piece[first] == piece[first + size - 1]
            first = first[inside]
            keys.append(mix(found[inside] + seeds[rows[first]] * np.uint64(2 * size + 1)))
            at.append(first)
            sizes.append(np.full(len(first), size))
        self.keys, first, self.counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        self.at, self.sizes = np.concatenate(at)[first], np.concatenate(sizes)[first]

    def texts(self, which: np.ndarray) -> pa.Array:
        """The words of some phrases, with one space between them."""
        words, at, sizes = self.words, self.at[which], self.sizes[which]
        lengths = words.ends - words.starts
        # All words once more, each with a space behind it, so that a phrase is one span.
        spans = np.cumsum(lengths + 1)
        source = np.arange(int(spans[-1]) if len(spans) else 0) + np.repeat(words.starts - spans + lengths + 1, lengths + 1)
        joined = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if len(source) else words.data[:0]
        joined[spans - 1] = 32
        starts, ends = spans[at] - lengths[at] - 1, spans[at + sizes - 1] - 1
        sums = np.concatenate([[0], np.cumsum(ends - starts)])
        flat = joined[np.arange(int(sums[-1])) + np.repeat(starts - sums[:-1], ends - starts)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(sums.astype(np.int64)), pa.py_buffer(flat)).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        start, langs = 0, batch.column("lang")
        for block in blocks(batch.column("text"), READ_BYTES):
            yield Phrases(block, langs.slice(start, len(block)))
            start += len(block)


def _candidates(docs: DataFrame, support: int) -> np.ndarray:
    """A table of bits: those of all phrases frequent in some shard are set."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for phrases in _blocks(batches):
            shards = pa.array(np.full(len(phrases.keys), shard, np.int8))
            yield pa.RecordBatch.from_arrays([shards, pa.array(phrases.keys.view(np.int64)), pa.array(phrases.counts)], names=["shard", "key", "found"])

    local = docs.mapInArrow(mine, "shard byte, key long, found long").groupBy("shard", "key").agg(F.sum("found").alias("found"))
    frequent = stored(local.where(F.col("found") >= -(-support // SHARDS)).select("key"), "candidates")
    bits = min(MOST_BITS, max(10, (BITS_EACH * frequent.count()).bit_length()))
    place = F.shiftrightunsigned("key", 64 - bits)
    cells = frequent.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (bits - 6), np.int64)
    found = cells.toArrow()
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return table


def phrase_counts(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """Exact counts of all phrases of up to three words that occur ``support`` times in a language.

    Columns: ``lang``, ``phrase``, ``words``, ``found``.  The phrase null with 0 words holds the
    number of all words of the language.
    """
    docs = docs.select("text", "lang")
    table = _candidates(docs, support)
    shift = np.uint64(64 - (len(table) * 64).bit_length() + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _blocks(batches):
            place = phrases.keys >> shift
            which = np.flatnonzero(table.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            langs = phrases.langs.take(pa.array(phrases.rows[phrases.at[which]]))
            yield pa.RecordBatch.from_arrays(
                [langs, phrases.texts(which), pa.array(phrases.sizes[which], pa.int8()), pa.array(phrases.counts[which])], names=["lang", "phrase", "words", "found"]
            )
            totals = np.diff(phrases.words.first)
            yield pa.RecordBatch.from_arrays(
                [phrases.langs, pa.nulls(len(totals), pa.string()), pa.array(np.zeros(len(totals)), pa.int8()), pa.array(totals)],
                names=["lang", "phrase", "words", "found"],
            )

    found = docs.mapInArrow(count, "lang string, phrase string, words byte, found long").withColumn("lang", F.coalesce("lang", F.lit(NO_LANG)))
    return found.groupBy("lang", "phrase", "words").agg(F.sum("found").alias("found")).where((F.col("words") == 0) | (F.col("found") >= support))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = SUPPORT, reported: int = REPORTED) -> DataFrame:
    """The phrases of two or three words that stand out most, for each language.

    A phrase is cut behind each of its words but the last.  With ``a`` occurrences of the phrase,
    ``l`` and ``r`` of its parts, it scores a million times a * a / (l * r), rounded down, at the
    cut that gives least.  Phrases of which half stand inside one longer phrase are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``.  Rows without a language count as ``und``; null and empty texts hold no phrases;
    repeated rows count each time; other columns are ignored; an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), support), "phrases")
    known = counts.where("words > 0").select("lang", "phrase", "found")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("found").alias("a"), F.split("phrase", " ").alias("parts"))
    joined = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    inside = [(s, n) for n in range(2, MOST_WORDS) for s in range(1, MOST_WORDS - n + 2)]
    longer = (
        phrases.where(F.col("words") == MOST_WORDS)
        .select("lang", F.explode(F.array(*[joined(s, n) for s, n in inside])).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    cuts = phrases.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("found").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("found").alias("r"))
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .withColumn("score", F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each language are found in shares first, so that no task sorts all its phrases.
    few = (
        scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
        .where(F.col("rank") <= reported)
    )
    totals = counts.where("words = 0").select("lang", F.col("found").alias("n"))
    return (
        few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= reported)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
