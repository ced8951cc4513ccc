"""Ranked lexical search the other way round: documents stream past an index of the items.

The items' terms form an inverted index small enough for every task.  One pass over the
documents counts how many hold each of these terms; a second one scores each document for all
items that share a term with it and keeps, for each item, a bounded list of its best documents.
The lists of all tasks are then merged.  So documents are never shuffled, and what moves is a
few rows for each item and task.

Items come in blocks of at most ``ITEMS_EACH`` whose index holds at most ``POSTINGS_EACH``
entries, one item at least; each block takes its own two passes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablewright.llm.words import BLOCK_BYTES, Words, blocks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BEST = 10
ITEMS_EACH = 4096
POSTINGS_EACH = 1_000_000
CELLS = 1 << 21  # scores held at a time: documents times items
MERGES = 64  # lists of an item that are merged side by side
NO_ID = np.iinfo(np.int64).max


def between_terms(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither ASCII letters or digits nor part of a character beyond ASCII."""
    letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
    return ~(letter | ((data - np.uint8(48)) < 10) | (data >= 128))


class ItemIndex:
    """For each term, by its hash, the items that hold it and how often."""

    def __init__(self, texts: list[str]):
        counts = [Counter(TERM.findall(t.translate(TO_LOWER))) for t in texts]
        terms = sorted({term for c in counts for term in c})
        hashes = Words(pa.array(terms, pa.string()), gaps=between_terms).hashes()
        order = np.argsort(hashes)
        self.items, self.hashes = len(texts), hashes[order]
        number = {terms[t]: n for n, t in enumerate(order.tolist())}
        postings = sorted((number[term], item, times) for item, c in enumerate(counts) for term, times in c.items())
        term, self.item, self.times = np.array(postings, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(terms) + 1))

    def occurrences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and count of each indexed term in a column of texts, and all documents' lengths."""
        words = Words(column, lower=True, gaps=between_terms)
        lengths = np.diff(words.first)
        if not len(self.hashes):
            return *np.zeros((3, 0), np.int64), lengths
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        keys, counts = np.unique(words.rows[known] * len(self.hashes) + at[known], return_counts=True)
        return keys // len(self.hashes), keys % len(self.hashes), counts, lengths


class BestDocuments:
    """The highest-scoring documents of each item so far, ``BEST`` at most."""

    def __init__(self, items: int):
        self.item, self.score, self.id = np.zeros((3, 0), np.int64)
        self.least = np.zeros(items, np.int64)  # what a document must score to be among an item's best

    def add(self, item: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Takes in scores above 0; of equal scores the smaller id is the better one."""
        near = score >= self.least[item]
        item, score, ids = np.append(self.item, item[near]), np.append(self.score, score[near]), np.append(self.id, ids[near])
        order = np.lexsort((ids, -score, item))
        opens = np.flatnonzero(np.diff(item[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(opens, np.diff(opens, append=len(order)))
        lowest = order[place == BEST - 1]
        self.least[item[lowest]] = score[lowest]
        order = order[place < BEST]
        self.item, self.score, self.id = item[order], score[order], ids[order]


def _document_counts(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each indexed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(index.hashes) + 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                _, term, _, lengths = index.occurrences(block)
                totals[:-2] += np.bincount(term, minlength=len(index.hashes))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["term", "found"])

    totals = np.zeros(len(index.hashes) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, found long").groupBy("term").agg(F.sum("found").alias("found")).collect():
        totals[row.term] = row.found
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _scored(docs: DataFrame, index: ItemIndex, names: pa.Array, item_type: str) -> DataFrame:
    """For each item the best documents of every task."""
    with_terms, all_terms, holding = _document_counts(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(index.items)
        for batch in batches:
            ids, start = batch.column("doc_id").fill_null(NO_ID).to_numpy(), 0
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                doc, term, times, lengths = index.occurrences(block)
                damping = 25 + 75 * lengths * with_terms // max(all_terms, 1)
                gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
                sizes = index.first[term + 1] - index.first[term]
                done = np.concatenate([[0], np.cumsum(np.bincount(doc, sizes, len(block)).astype(np.int64))])
                at = 0
                while at < len(block):
                    # As many documents as keep both the table of scores and its summands small.
                    stop = max(at + 1, min(at + CELLS // index.items, int(np.searchsorted(done, done[at] + CELLS, "right")) - 1))
                    stop = min(stop, len(block))
                    part = slice(*np.searchsorted(doc, [at, stop]))
                    entries = np.arange(done[stop] - done[at]) + np.repeat(index.first[term[part]] - np.cumsum(sizes[part]) + sizes[part], sizes[part])
                    cells = np.repeat((doc[part] - at) * index.items, sizes[part]) + index.item[entries]
                    scores = np.zeros((stop - at) * index.items, np.int64)
                    np.add.at(scores, cells, np.repeat(gains[part], sizes[part]) * index.times[entries])
                    hits = np.flatnonzero(scores)
                    best.add(hits % index.items, scores[hits], ids[start + at + hits // index.items])
                    at = stop
                start += len(block)
        found = pa.array(np.where(best.id == NO_ID, 0, best.id), mask=best.id == NO_ID)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(best.item)), found, pa.array(best.score)], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, f"item_id {item_type}, doc_id long, score long")


def best_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ten documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, in lower case.  A rare
    term weighs more, and each further occurrence in a document adds less, the longer the
    document the less.  All arithmetic but the logarithm is on integers, so reruns agree.

    Items are ranked by id: repeated rows count once, different texts of an id together.  Items
    without terms and those that match nothing have no rows.  Documents whose text is null match
    nothing; repeated rows are ranked each, and documents without an id come last among equal
    scores.  Other columns are ignored; empty tables give no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = (
        items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
        .groupBy("item_id")
        .agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    )
    kind, parts = queries.schema["item_id"].dataType, []
    for names, texts in _item_blocks(queries):
        parts.append(_scored(docs, ItemIndex(texts), pa.array(names, to_arrow_type(kind)), kind.simpleString()))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    found = reduce(DataFrame.union, parts)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # An item's lists are merged in shares first, so that no task gets those of all tasks.
    shares = found.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(MERGES)))
    few = shares.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "share").orderBy(*order))).where(F.col("rank") <= BEST)
    return (
        few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
        .where(F.col("rank") <= BEST)
        .select("item_id", "rank", "doc_id", "score")
    )


def _item_blocks(queries: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, in blocks whose index has a bounded size."""
    names, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        postings = len(row.text) // 2 + 1  # a term and what parts it from the next take two characters
        if names and (len(names) == ITEMS_EACH or size + postings > POSTINGS_EACH):
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row.item_id)
        texts.append(row.text)
        size += postings
    if names:
        yield names, texts
