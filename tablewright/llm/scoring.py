"""Probability of texts under a hidden Markov model of words.

A text is a sequence of words and an end.  Each token belongs to a class: words by their last
three bytes, which carry most of their grammar, and the end by itself.  Hidden states emit
classes, and a class emits its words by their frequency:

    P(text) = P(its classes | hidden Markov model) * product of P(word | class)

The first factor is exact: the forward recursion runs over the whole text and is scaled at each
token.  Its model starts from the frequency of each class and is trained by Baum-Welch on all
training documents until their likelihood settles: every task adds up the expected counts of its
documents, and Spark sums them.  The second factor needs the count of every word in the corpus.  Words that make up more
than a set share of all tokens, which limits how many there can be, are looked up in a table
that goes to every task; all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.language import is_held_out
from tablewright.llm.storage import stored
from tablewright.llm.words import BLOCK_BYTES, Words, blocks

STATES = 8
CLASSES = 1024  # the last one is the end
SEGMENT = 64  # tokens that are trained on together
SETTLED = 1e-4  # gain in log-likelihood for each token that ends the training
COMMON_SHARE = 2.0**-19  # so at most 2^19 words are common
SMOOTHING = 0.1
READ_BYTES = 2 * BLOCK_BYTES
TOKEN_BYTES = BLOCK_BYTES  # of classes, two for each token


def word_classes(words: Words) -> np.ndarray:
    """The class of each word, from its last three bytes."""
    code = np.zeros(len(words), np.uint64)
    for back in range(1, 4):
        there = words.ends - back >= words.starts
        code = code * np.uint64(256) + np.where(there, words.data[np.maximum(words.ends - back, 0)], 0)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % (CLASSES - 1)


def with_ends(words: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, each text closed by its end, and where each text starts."""
    return np.insert(classes, words.first[1:], CLASSES - 1), words.first + np.arange(len(words.first))


@dataclass(frozen=True)
class HiddenModel:
    """Probabilities of the first state of a text and of a later segment, of moves, of classes."""

    start: np.ndarray
    later: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> HiddenModel:
        """From expected counts in the order of the fields, flattened."""
        start, later, moves, emits = np.split(np.asarray(counts, float), np.cumsum([STATES, STATES, STATES**2]))
        emits = emits.reshape(STATES, CLASSES)
        share = lambda x: x / x.sum(-1, keepdims=True)
        return HiddenModel(
            share(start + 0.01), share(later + 0.01), share(moves.reshape(STATES, STATES) + 0.01), share(emits + 0.5 * share(emits.sum(0) + 0.1) + 1e-4)
        )

    def expected_counts(self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """One Baum-Welch step over segments; ``opens`` marks those that open a text.

        The last number is the log-likelihood of the segments.
        """
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, opens = starts[order], sizes[order], opens[order]
        active = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1), "right").tolist()
        emits = np.ascontiguousarray(self.emits.T)
        seen = [emits[tokens[starts[:n] + t]] for t, n in enumerate(active)]
        state, forward, scales = np.where(opens[:, None], self.start, self.later), [], []
        for t, emitted in enumerate(seen):
            state = (state[: len(emitted)] @ self.moves if t else state) * emitted
            scales.append(state.sum(1, keepdims=True))
            state = state / scales[-1]
            forward.append(state)
        moves, back, shares = np.zeros((STATES, STATES)), np.ones((len(sizes), STATES)), [None] * len(seen)
        for t in range(len(seen) - 1, -1, -1):
            back = back if t == len(seen) - 1 else np.concatenate([ahead @ self.moves.T, np.ones((len(seen[t]) - len(ahead), STATES))])
            back = back[: len(seen[t])]
            shares[t] = forward[t] * back
            ahead = back * seen[t] / scales[t]
            if t:
                moves += forward[t - 1][: len(ahead)].T @ ahead
        every = np.concatenate(shares)
        classes = np.concatenate([tokens[starts[:n] + t] for t, n in enumerate(active)])
        uses = [np.bincount(classes, every[:, s], CLASSES) for s in range(STATES)]
        return np.concatenate([shares[0][opens].sum(0), every.sum(0), (moves * self.moves).ravel(), *uses, [np.log(np.concatenate(scales)).sum()]])

    def log_likelihood(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each text, by the scaled forward recursion."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1), "right").tolist()
        emits, scales, state = np.ascontiguousarray(self.emits.T), np.ones(len(tokens)), None
        for t, n in enumerate(active):
            at = starts[:n] + t
            state = (state[:n] @ self.moves if t else np.repeat(self.start[None], n, 0)) * emits[tokens[at]]
            scale = state.sum(1)
            scales[at] = scale
            state /= scale[:, None]
        return np.add.reduceat(np.log(scales), first[:-1])


def segments(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and whether it opens a text, of the pieces of ``SEGMENT`` tokens of all texts."""
    sizes = np.diff(first)
    pieces = -(-sizes // SEGMENT)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(first[:-1], pieces) + place * SEGMENT
    return starts, np.minimum(np.repeat(first[1:], pieces) - starts, SEGMENT), place == 0


def first_model(uses: np.ndarray) -> HiddenModel:
    """States that tend to stay and emit classes by their ``uses`` in the corpus, each in a fixed random shape."""
    shape = np.random.default_rng(7).uniform(0.3, 1.7, (STATES, CLASSES))
    return HiddenModel.from_counts(np.concatenate([np.ones(2 * STATES), (np.eye(STATES) * 20 + 1).ravel(), ((uses + 0.1) * shape).ravel()]))


def token_classes(training: DataFrame) -> DataFrame:
    """``tokens``: the classes of each text and its end, as 16-bit numbers."""

    @F.arrow_udf("binary")
    def read(column: pa.Array) -> pa.Array:
        out = []
        for block in blocks(column, READ_BYTES):
            words = Words(block, lower=True)
            tokens, first = with_ends(words, word_classes(words))
            data = tokens.astype("<u2").tobytes()
            out += [data[2 * a : 2 * b] for a, b in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    return training.select(read("text").alias("tokens"))


def corpus_round(texts: DataFrame, model: HiddenModel) -> tuple[HiddenModel, float]:
    """One Baum-Welch step over all texts, and their log-likelihood before it.

    Each task returns one set of counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in blocks(batch.column("tokens"), TOKEN_BYTES):
                parts = block.to_pylist()
                tokens = np.frombuffer(b"".join(parts), "<u2").astype(np.int64)
                found = model.expected_counts(tokens, *segments(np.cumsum([0, *map(len, parts)]) // 2))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "n": total})

    summed = texts.mapInArrow(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    *counts, likelihood = summed.sort_values("place")["n"].to_numpy()
    return HiddenModel.from_counts(counts), likelihood


def trained_model(training: DataFrame, uses: np.ndarray) -> HiddenModel:
    """Baum-Welch on all training texts until a round gains less than ``SETTLED`` for each token."""
    model, before = first_model(uses), -math.inf
    if not uses.any():
        return model
    texts = stored(token_classes(training), "token-classes")
    while True:
        model, likelihood = corpus_round(texts, model)
        if likelihood - before < SETTLED * uses.sum():
            return model
        before = likelihood


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``class`` and number of uses ``n`` in the training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), READ_BYTES):
                words = Words(block, lower=True)
                found, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "class": word_classes(words)[at].astype(np.int32), "n": n})

    counted = training.select("text").mapInArrow(count, "word long, class int, n long")
    return counted.groupBy("word", "class").agg(F.sum("n").alias("n"))


def score_texts(spark: SparkSession, rows: DataFrame, training: DataFrame) -> DataFrame:
    """``rows`` (any columns, and ``text``) without the text and with the fields of a score.

    Both frames have a ``text`` that is never null.
    """
    counts = stored(word_counts(training), "word-counts")
    n_texts = training.count()
    classes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    total, distinct = int(classes["n"].sum()) + n_texts, int(classes["v"].sum()) + (n_texts > 0)
    common = counts.where(F.col("n") > math.floor(COMMON_SHARE * total)).select("word", "n").toArrow()
    keys = common.column("word").to_numpy()
    order = np.argsort(keys)
    keys, uses = np.append(keys[order], np.iinfo(np.int64).max), np.append(common.column("n").to_numpy()[order], 0)

    class_uses = np.zeros(CLASSES)
    class_uses[classes["class"]], class_uses[-1] = classes["n"], n_texts
    model = trained_model(training, class_uses)
    inside = np.full(CLASSES, math.log10(SMOOTHING))  # a class never seen emits one unknown word
    inside[classes["class"]] = np.log10(classes["n"] + SMOOTHING * (classes["v"] + 1))
    shared = spark.sparkContext.broadcast((keys, uses, model, inside))

    @F.arrow_udf("struct<n_words:bigint,n_common:bigint,common:double,hidden:double,rare:array<bigint>>")
    def read(column: pa.Array) -> pa.Array:
        keys, uses, model, inside = shared.value
        parts = []
        for block in blocks(column, READ_BYTES):
            words = Words(block, lower=True)
            hashes, kinds = words.hashes().view(np.int64), word_classes(words)
            at = np.searchsorted(keys, hashes)
            known = keys[at] == hashes
            known &= uses[at] > 0
            tokens, first = with_ends(words, kinds)
            hidden = model.log_likelihood(tokens, first) / math.log(10) - words.per_row(inside[kinds])
            rare = np.concatenate([[0], np.cumsum(~known)])[words.first]
            arrays = [
                pa.array(np.diff(words.first)),
                pa.array(words.per_row(known.astype(np.int64))),
                pa.array(words.per_row(np.where(known, np.log10(uses[at] + SMOOTHING), 0.0))),
                pa.array(hidden),
                pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~known])),
            ]
            parts.append(pa.StructArray.from_arrays(arrays, names=["n_words", "n_common", "common", "hidden", "rare"]))
        return pa.concat_arrays(parts)

    others = [c for c in rows.columns if c != "text"]
    read_rows = stored(rows.select(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("at"), read("text").alias("read")), "scored-texts")
    rare = read_rows.select("at", F.explode("read.rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    summed = rare.groupBy("at").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare"))
    words = F.col("read.common") + F.coalesce("rare", F.lit(0.0))
    end, whole = math.log10(n_texts + SMOOTHING), math.log10(total + SMOOTHING * (distinct + 1))
    n_tokens = F.col("read.n_words") + 1
    return read_rows.join(summed, "at", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (F.col("read.n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words + end - n_tokens * whole).alias("base_score"),
        (words + F.col("read.hidden")).alias("score"),
    )


def document_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all documents by a model of nine tenths of them.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (smoothed frequencies alone) and ``score``,
    both as log10 probabilities.  Capitals A to Z count as small letters.

    Null and empty texts are an end alone.  Repeated rows are scored, and trained on, each time;
    other columns are ignored and an empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), is_held_out(id_col, 10).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    return score_texts(docs.sparkSession, rows, rows.where("not held_out").select("text"))
