"""SentencePiece ids, ranked search and collocations against the library or brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tablewright.llm import phrases, pieces, search

SCHEMA = "doc_id long, text string, lang string, score long, term string, phrase string, ids string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: prose with common phrases, odd characters, blanks, nulls, ties and a long text."""
    draw = random.Random(3)
    words = "The cat sat on-a mat, über der Brücke. Über 12 x2 new york city; new york".split()
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "\n\t", ".,;", "▁ ▁a", "a\x00b  c", "日本語 😀 é́", "cat", "Cat!", "a" * 3000, " ".join(draw.choice(words) for _ in range(20_000))]
    found = [(i, t, (None, "en", "de")[i % 3], i, "t", "p", "i") for i, t in enumerate(texts)]
    return [*found, found[4], found[4], (None, "cat mat", "en", 0, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ids_and_texts_equal_those_of_the_library(library):
    draw = random.Random(7)
    texts = ["".join(draw.choice("ab \n\tTthe is▁é日-=0") for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randint(0, 0x2FF), draw.randint(0x4E00, 0x9FFF), 32])) for _ in range(draw.randint(0, 60))) for _ in range(800)]
    texts += ["", None, " " * 700, "ab" * 3000, "=" * 999, "".join(draw.choice("acgt") for _ in range(9000))]
    model = pieces.PieceModel.load(MODEL)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert model.encode(pa.array(texts[:50]), ends=False).to_pylist() == library.encode(texts[:50])
    assert model.decode(ids).to_pylist() == [library.decode(i) for i in ids.to_pylist()]
    # Lists that no text gives: lone bytes, begin and end inside, the unknown piece.
    lists = [[draw.choice([draw.randint(0, 260), draw.randint(0, 31999), 28705, 1]) for _ in range(draw.randint(0, 12))] for _ in range(1500)]
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(i) for i in lists]


def test_encoded_tables(docs, rows, library):
    texts = {r[0]: r[1] or "" for r in rows}
    back = pieces.decoded(pieces.encoded(docs.drop("ids"), MODEL), MODEL, text_col="again").collect()
    assert len(back) == len(rows)
    assert all(r.again == (r.text or "").replace("▁", " ") for r in back)
    for r in pieces.round_trips(docs, MODEL).collect():
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def ranked(rows, items):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    found = [(r[0], Counter(terms(r[1]))) for r in rows]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    documents, length = len(found), sum(n for *_, n in found)
    holding = Counter(t for _, c, _ in found for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c, n in found:
            m = 100 - 75 + 75 * n * documents // length
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out |= {(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:10], 1)}
    return out


@pytest.mark.parametrize("items_each, cells", [(search.ITEMS_EACH, search.CELLS), (2, 50)])
def test_best_documents(spark, docs, rows, monkeypatch, items_each, cells):
    monkeypatch.setattr(search, "ITEMS_EACH", items_each)
    monkeypatch.setattr(search, "CELLS", cells)
    items = [(1, "cat cat New York"), (2, "über 12"), (3, None), (4, "nowhere"), (5, "x2"), (5, "mat"), (5, "mat"), (6, "a"), (None, "city")]
    found = search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = ranked(rows, {1: items[0][1], 2: items[1][1], 4: "nowhere", 5: "mat x2", 6: "a", None: "city"})
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def phrase_table(rows, support, reported):
    totals, counts = Counter(), defaultdict(Counter)
    for r in rows:
        lang = r[2] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(r[1])):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= support and " " in p}
        best = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * b >= 50 * a for q, b in often.items()):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((1000000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            best.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, n, p.decode(), -a, x, y, totals[lang], -s) for n, (s, a, p, x, y) in enumerate(sorted(best)[:reported], 1)]
    return sorted(out)


@pytest.mark.parametrize("support, reported", [(10, 2000), (3, 7)])
def test_collocations(docs, rows, support, reported):
    found = phrases.collocations(docs, support=support, reported=reported)
    assert sorted(map(tuple, found.collect())) == phrase_table(rows, support, reported)


def test_scores_of_very_frequent_phrases_are_exact(spark, monkeypatch):
    counts = [("en", "a b", 2, 3 * 10**12 + 7), ("en", "a", 1, 3 * 10**12 + 11), ("en", "b", 1, 5 * 10**12 + 1), ("en", None, 0, 9 * 10**12)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words byte, found long"))
    found = phrases.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert found.score == 1000000 * counts[0][3] ** 2 // (counts[1][3] * counts[2][3])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert pieces.round_trips(nothing, MODEL).count() == 0
    assert search.best_documents(nothing, items).count() == 0
    assert search.best_documents(nothing, items.limit(0)).count() == 0
    assert phrases.collocations(nothing).count() == 0
