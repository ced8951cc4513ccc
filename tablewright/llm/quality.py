"""Quality rules that judge every line before they judge the document.

A line is removed if it holds too many symbols for prose, if it is a menu (words without a
letter or digit between the others, or a short line without an end), if it is mostly shouted,
if it repeats an earlier line, or if it holds a stock phrase of web pages and licences.  A
document is rejected when it loses too many of its words that way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import Words, blocks, is_space, mix, span_hashes

# Stock phrases of web pages and licences, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "click here to",
    "subscribe to our",
    "permission is hereby granted",
    "licensed under the",
)
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_words long"
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?:;\"')"]] = True
_END[128:] = True  # ends of other scripts, and closing quotes


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, as shares of the line's characters or words."""

    marks: float = 0.15  # punctuation and symbols among the characters of words
    bare_marks: float = 0.2  # words without a letter or digit
    shouted: float = 0.6  # capitals among ASCII letters, in lines of at least five words
    menu_words: int = 4  # a line of so few words needs an end mark or a neighbour that has one
    lost: float = 0.4  # a document that loses a greater share of its words is rejected


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """1 for the first of several equal keys, 2 for the others, 0 for keys that stand alone."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order][1:] == keys[order][:-1]
    shared = again.copy()
    shared[:-1] |= again[1:]
    out = np.zeros(len(keys), np.int8)
    out[order] = shared.astype(np.int8) + again
    return out


def judge(texts: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], list[str]]:
    """The counts and verdicts of a block of texts, and each text without its failing lines."""
    words = Words(texts)
    data, n_rows = words.data, len(texts)
    n_words = np.diff(words.first)
    row_keys = mix(np.arange(1, n_rows + 1))

    keys, at = words.windows(words.hashes(), 5)
    repeated = at[_repeats(keys ^ row_keys[words.rows[at]]) > 0]
    cover = np.zeros(len(words) + 6, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + 5, -1)
    in_repeat = np.cumsum(cover)[: len(words)] > 0

    # Lines: a newline ends one, and so does the end of a text.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    stops = np.where(data[ends - 1] == 10, ends - 1, ends)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    some = last > first
    starts, ends, stops, first, last = (x[some] for x in (starts, ends, stops, first, last))
    row = np.searchsorted(words.offsets, starts, "right") - 1
    line_words = last - first
    same = _repeats(span_hashes(data, starts, stops) ^ row_keys[row]) == 2

    marks = _MARK[data]
    chars = _sums(words.ends - words.starts, first, last)
    bare = _sums(marks, words.starts, words.ends) == words.ends - words.starts
    final = _END[data[words.ends[last - 1] - 1]] if len(last) else np.zeros(0, bool)
    letters = _sums(_LETTER[data], starts, ends)
    fails = same.copy()
    fails |= _sums(marks, starts, ends) > rules.marks * chars + 3
    fails |= _sums(bare, first, last) > rules.bare_marks * line_words + 1
    fails |= (_sums(_CAPITAL[data], starts, ends) > rules.shouted * letters) & (line_words >= 5)
    ended = np.zeros(n_rows, bool)
    ended[row[final]] = True
    fails |= (line_words <= rules.menu_words) & ~final & ended[row]
    lowered = data.tobytes().lower()
    for phrase in BOILERPLATE:
        found = lowered.find(phrase.encode())
        while found >= 0:
            line = int(np.searchsorted(starts, found, "right")) - 1
            whole = found + len(phrase) <= ends[line]  # a phrase may also seem to go on in the next text
            fails[line] |= whole
            found = lowered.find(phrase.encode(), int(ends[line]) if whole else found + 1)

    lost = np.bincount(row[fails], line_words[fails], n_rows).astype(np.int64)
    n_repeat = words.per_row(in_repeat)
    base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    # Every byte of a character but its first is between 128 and 191.
    counted = {
        "n_words": n_words,
        "word_chars": _sums((data & 192) != 128, words.offsets[:-1], words.offsets[1:])
        - _sums(is_space(data), words.offsets[:-1], words.offsets[1:]),
        "n_symbols": _sums(_SYMBOL[data], words.offsets[:-1], words.offsets[1:]),
        "n_dup_lines": np.bincount(row[same], minlength=n_rows),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.lost * n_words),
        "lost_words": lost,
    }
    raw = data.tobytes()
    left = [[] for _ in range(n_rows)]
    for i in np.flatnonzero(~fails):
        left[row[i]].append(raw[starts[i] : stops[i]])
    return counted, [b"\n".join(x).decode() for x in left]


def line_quality(text: Column, rules: LineRules = LineRules(), with_text: bool = False) -> Column:
    """Verdict of the line rules as a struct with the fields of ``FIELDS``.

    ``with_text`` adds ``clean_text``, the lines that passed.  A null or empty text has no
    words; it fails, with all counts 0.  Texts are read whole, whatever their length.
    """
    fields = FIELDS + (", clean_text string" if with_text else "")

    @F.arrow_udf(f"struct<{fields.replace(' long', ':long').replace(' boolean', ':boolean').replace(' string', ':string')}>")
    def verdicts(column: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(column):
            counted, clean = judge(block, rules)
            arrays = [pa.array(v if v.dtype == bool else v.astype(np.int64)) for v in counted.values()]
            names = list(counted)
            if with_text:
                arrays, names = [*arrays, pa.array(clean, pa.string())], [*names, "clean_text"]
            parts.append(pa.StructArray.from_arrays(arrays, names=names))
        return pa.concat_arrays(parts) if parts else pa.array([], _struct_type(with_text))

    return verdicts(text)


def _struct_type(with_text: bool) -> pa.DataType:
    fields = [(x.split()[0], pa.int64() if x.split()[1] == "long" else pa.bool_()) for x in FIELDS.split(", ")]
    return pa.struct(fields + [("clean_text", pa.string())] * with_text)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, the counts and whether it is kept.

    Columns other than id and text are ignored, repeated rows are judged alike and an empty
    table gives no rows.
    """
    verdict = docs.select(F.col(id_col).alias("doc_id"), line_quality(F.col(text_col)).alias("verdict"))
    return verdict.select("doc_id", "verdict.*")
