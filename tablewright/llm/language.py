"""Language identification with a string kernel.

Two windows of text are as similar as the share of byte n-grams (one to four bytes) that both
hold; how often an n-gram occurs does not matter.  A few labelled windows serve as landmarks:
by the Nyström method a window is described by its similarity to them, and kernel ridge
regression learns one score for each language against the rest.  As the kernel is a product of
presence vectors, landmarks and regression fold into one weight for each n-gram and language,
so a batch of windows is scored by one matrix product.  A document's score is the mean over its
windows, which cover its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import BLOCK_BYTES, blocks

WINDOW = 1024  # bytes
BUCKETS = 1 << 14  # n-grams are hashed
LONGEST = 4
UNKNOWN = "und"

# Bounds of the labelled sample: documents of a language, and windows of a document.
SAMPLE_DOCUMENTS = 256
SAMPLE_WINDOWS = 6
LANDMARKS = 320
RIDGE = 0.05
SHARPNESS = 5.0
STRANGERS = 0.001  # share of held-out labelled texts that are less like their language than the limit

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def presence(data: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Which n-grams occur in each row, scaled to length one; ``row`` says where each byte belongs."""
    found = np.zeros((rows, BUCKETS), np.float32)
    folded = _FOLD[data]
    code = folded.copy()
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = code[:-1] * np.uint32(256) + folded[n - 1 :]
        inside = row[: len(code)] == row[n - 1 :]
        bucket = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)
        found[row[: len(code)][inside], bucket[inside]] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: one column for each of ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, windows: np.ndarray) -> np.ndarray:
        return windows @ self.weights + self.bias


def fit(windows: list[bytes], labels: list[str]) -> LanguageModel:
    """Ridge regression on the similarities to landmarks, which are spread over the languages."""
    languages = tuple(sorted(set(labels)))
    rows = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    data = np.frombuffer(b"".join(windows), np.uint8)
    bounds = np.searchsorted(rows, np.arange(0, len(windows) + 256, 256))
    batch = lambda k: presence(data[bounds[k] : bounds[k + 1]], rows[bounds[k] : bounds[k + 1]] - 256 * k, min(256, len(windows) - 256 * k))
    of = {x: [i for i, label in enumerate(labels) if label == x] for x in languages}
    each = max(1, LANDMARKS // len(languages))
    chosen = [i for x in languages for i in of[x][:: max(1, len(of[x]) // each)][:each]]
    landmarks = presence(
        np.frombuffer(b"".join(windows[i] for i in chosen), np.uint8), np.repeat(np.arange(len(chosen)), [len(windows[i]) for i in chosen]), len(chosen)
    )
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    safe = values > 1e-6 * values.max()
    root = vectors[:, safe] / np.sqrt(values[safe])
    features = np.concatenate([batch(k) @ landmarks.T for k in range(-(-len(windows) // 256))]).astype(np.float64) @ root
    targets = np.array([[1.0 if label == x else -1.0 for x in languages] for label in labels])
    # Every language weighs the same, however many windows it has.
    weight = np.array([len(windows) / len(languages) / len(of[label]) for label in labels])[:, None]
    center, middle = (features * weight).mean(0), (targets * weight).mean(0)
    x, y = features - center, targets - middle
    solved = np.linalg.solve(x.T @ (x * weight) + RIDGE * len(windows) / len(chosen) * np.eye(x.shape[1]), x.T @ (y * weight))
    return LanguageModel(languages, (landmarks.T @ (root @ solved)).astype(np.float32), (middle - center @ solved).astype(np.float32))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel | None:
    """A model from a bounded sample of ``labelled``; None without any label.

    Each language gives at most ``SAMPLE_DOCUMENTS`` documents, picked by a hash of id and text, and
    a document at most ``SAMPLE_WINDOWS`` windows, spread over its text.  Repeated rows count once.
    """

    @F.arrow_udf("array<binary>")
    def windows(column: pa.Array) -> pa.Array:
        out = []
        for text in column.cast(pa.binary()).to_pylist():
            starts = range(0, max(1, len(text)), WINDOW)
            out.append([text[a : a + WINDOW] for a in starts[:: -(-len(starts) // SAMPLE_WINDOWS)]])
        return pa.array(out, pa.list_(pa.binary()))

    rows = labelled.select(F.col(label_col).alias("label"), F.xxhash64(id_col, text_col).alias("drawn"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = rows.groupBy("label", F.pmod("drawn", F.lit(SAMPLE_DOCUMENTS)).alias("cell")).agg(F.min("drawn").alias("drawn")).select("label", "drawn")
    # Rows of a cell that were picked together are equal; one is left before anything reaches the driver.
    sample = rows.join(F.broadcast(picked), ["label", "drawn"]).select("label", "drawn", windows("text").alias("windows")).distinct()
    found = sample.toPandas().sort_values(["label", "drawn"])
    pairs = [(bytes(w), label) for label, ws in zip(found["label"], found["windows"]) for w in ws]
    return fit(*map(list, zip(*pairs))) if pairs else None


def identify(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``likeness`` of each text as a struct.

    The score compares the known languages with each other.  ``likeness`` is the regression value
    of the best one, which is low for a text in none of them.  A text that is null or has no letter
    is ``und`` with score 0 and no likeness, and so is all text without a model.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double,likeness:double>")
    def predicted(column: pa.Array) -> pa.Array:
        names, scores, likeness = [], [], []
        for block in blocks(column, BLOCK_BYTES // 4):
            texts = block.fill_null("").cast(pa.binary()).to_pylist()
            letters = [any(c.isalpha() for c in t.decode()) for t in texts]
            if not model or not any(letters):
                names += [UNKNOWN] * len(texts)
                scores += [0.0] * len(texts)
                likeness += [None] * len(texts)
                continue
            counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
            firsts = np.cumsum(counts) - counts
            lengths = np.array([len(t) for t in texts])
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            row = np.repeat(firsts, lengths) + place // WINDOW
            data, total = np.frombuffer(b"".join(texts), np.uint8), sum(counts)
            cuts = np.searchsorted(row, np.arange(0, total + 256, 256))
            decided = np.concatenate(
                [model.decide(presence(data[a:b], row[a:b] - 256 * k, min(256, total - 256 * k))) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            )
            means = np.add.reduceat(decided.astype(np.float64), firsts) / np.array(counts)[:, None]
            odds = np.exp(SHARPNESS * (means - means.max(1, keepdims=True)))
            best = means.argmax(1)
            names += [model.languages[i] if some else UNKNOWN for i, some in zip(best, letters)]
            scores += [float(x) if some else 0.0 for x, some in zip(1 / odds.sum(1), letters)]
            likeness += [float(x) if some else None for x, some in zip(means.max(1), letters)]
        arrays = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(likeness, pa.float64())]
        return pa.StructArray.from_arrays(arrays, names=["lang_pred", "score", "likeness"])

    return predicted(text)


def is_held_out(id_col: str, parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def document_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Four fifths of the documents with a label train the model; the others are held out.
    Repeated rows get the same answer, other columns are ignored, an empty table gives no rows.
    """
    model = train(docs.where(~is_held_out(id_col, 5)), id_col, text_col, label_col)
    found = docs.select(F.col(id_col).alias("doc_id"), is_held_out(id_col, 5).alias("held_out"), identify(F.col(text_col), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a language that their labels teach.

    A text with a label is in a known language if it has a letter.  Any other must be as much like
    one as nearly all labelled texts are to a model that was not trained on them; without such
    texts, or with labels of one language only, there is nothing to measure that by and a letter is
    enough.
    """
    held_out, labelled = is_held_out(id_col, 5), F.col(label_col).isNotNull()
    likeness = lambda model: identify(F.col(text_col), model)["likeness"]
    others = train(docs.where(~held_out), id_col, text_col, label_col)
    measured = docs.where(held_out & labelled).select(likeness(others).alias("likeness"))
    limit = measured.agg(F.percentile_approx("likeness", STRANGERS, 100_000)).first()[0]
    least = F.when(labelled, float("-inf")).otherwise(float("-inf") if limit is None else limit)
    return docs.where(likeness(train(docs, id_col, text_col, label_col)) >= least)
