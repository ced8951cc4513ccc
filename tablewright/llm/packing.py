"""Packing token sequences into as few training sequences as possible.

Documents longer than a sequence are cut; the pieces are packed by linear grouping: the long
pieces are sorted, cut into groups of equal cardinality and rounded up to the longest of their
group, which leaves few distinct sizes.  For these, configurations (which sizes share a
sequence) are chosen one after another, each filling a sequence best and used as often as the
groups allow.  The real pieces then take the places of the rounded ones, and short pieces go
where they fit best.

Spark hashes the pieces into packs of some thousand; each is packed by itself, which costs at
most one part-filled sequence a pack.  Only ids and lengths are packed, never tokens.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tablewright.llm.words import Words, blocks
from tablewright.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
PACK_PIECES = 8192
GROUPS = 64
LONG_SHARE = 8  # pieces over an eighth of a sequence are grouped
CACHED_WORDS = 500_000

_encoders: dict[int, Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]] = {}


def word_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Turns a column of texts into the ids of all of them and the number of ids of each.

    For BPE tokenizers that lower-case and drop white space.  They never join words, so each
    distinct word is encoded once a process, and plain words can go straight to the BPE model.
    """
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer, known, stems = Tokenizer.from_str(definition), {}, {}
        model = tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x180)}
        packed = lambda ids: array("I", ids).tobytes()

        def general(word: bytes) -> bytes:
            return packed(tokenizer.encode(word.decode(), add_special_tokens=False).ids)

        def encode_word(word: bytes) -> bytes:
            stem = word.rstrip(b".,!?;:")
            if stem.isalpha():
                text = stem.lower().decode()
            # Letters up to U+017F have lead bytes up to 0xC5; of them only U+0130 changes by rules of its own.
            elif stem and max(stem) <= 0xC5 and (text := stem.decode()).isalpha() and "\u0130" not in text:
                text = text.lower().translate(latin)
            else:
                return general(word)
            ids = stems.get(text)
            if ids is None:
                ids = stems[text] = packed([t.id for t in model.tokenize(text)])
            if len(stem) == len(word):
                return ids
            end = word[len(stem) :]
            if end not in known:
                known[end] = general(end)
            return ids + known[end]

        def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = Words(column)
            _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            raw, ids = words.data.tobytes(), []
            if len(known) + len(stems) + len(first) > CACHED_WORDS:
                known.clear()
                stems.clear()
            for start, end in zip(words.starts[first].tolist(), words.ends[first].tolist()):
                word = raw[start:end]
                found = known.get(word)
                if found is None:
                    found = known[word] = encode_word(word)
                ids.append(found)
            flat = np.frombuffer(b"".join(ids), "<u4")
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            begins = np.cumsum(sizes) - sizes
            lengths = sizes[which]
            places = np.cumsum(lengths) - lengths
            return flat[np.arange(lengths.sum()) + np.repeat(begins[which] - places, lengths)], words.per_row(lengths)

        _encoders[key] = encode
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, most: int = SEQUENCE_TOKENS, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: length and CRC-32 of each piece of at most ``most`` tokens.

    A null text is empty: one piece that holds the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("array<struct<length:int,ids_crc32:bigint>>")
    def cut(column: pa.Array) -> pa.Array:
        encode, end = word_encoder(definition), np.array([end_id], "<u4")
        lengths, checks, offsets = [], [], [0]
        for block in blocks(column):
            ids, counts = encode(block)
            for stop, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
                whole = np.append(ids[stop - count : stop], end)
                for at in range(0, len(whole), most):
                    piece = whole[at : at + most]
                    lengths.append(len(piece))
                    checks.append(zlib.crc32(piece))
                offsets.append(len(lengths))
        pieces = pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(checks, pa.int64())], names=["length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)

    return docs.withColumn("pieces", cut(F.col(text_col)))


def configuration(sizes: Sequence[int], left: Sequence[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best, among ``left`` and with the largest one.

    Sums that can be reached are the set bits of an integer.
    """
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for i in range(len(sizes) - 1, first - 1, -1):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            more = reached | (reached << sizes[i]) & within
            if more == reached:
                break
            steps.append((i, reached))
            reached = more
    best, chosen = reached.bit_length() - 1, [0] * len(sizes)
    chosen[first] = 1
    for i, before in reversed(steps):
        # The steps are undone from the largest size on; one is part of the sum if the rest was reached before it.
        if best >= sizes[i] and before >> (best - sizes[i]) & 1:
            chosen[i] += 1
            best -= sizes[i]
    return chosen


def pack(lengths: Sequence[int], capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """The sequence, from 0, that each of ``lengths`` (1 to ``capacity``) goes to."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    place, room = [0] * len(lengths), []
    full = sum(1 for i in order if lengths[i] == capacity)
    for n, i in enumerate(order[:full]):
        place[i] = n
        room.append(0)
    long = [i for i in order[full:] if lengths[i] > capacity // LONG_SHARE]
    if long:
        step = -(-len(long) // GROUPS)
        groups = [long[at : at + step] for at in range(0, len(long), step)]
        sizes = [lengths[group[0]] for group in groups]
        while any(groups):
            left = [len(group) for group in groups]
            chosen = configuration(sizes, left, capacity)
            for _ in range(min(n // c for n, c in zip(left, chosen) if c)):
                room.append(capacity)
                for group, count in zip(groups, chosen):
                    for _ in range(count):
                        i = group.pop()
                        place[i] = len(room) - 1
                        room[-1] -= lengths[i]
    # Best fit: open sequences by the room they have left; set bits mark rooms that occur.
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    marks = 0
    for sequence, free in enumerate(room):
        by_room[free].append(sequence)
        marks |= 1 << free
    for i in order[full + len(long) :]:
        fits = marks >> lengths[i]
        if fits:
            free = lengths[i] + (fits & -fits).bit_length() - 1
            sequence = by_room[free].pop()
            if not by_room[free]:
                marks ^= 1 << free
        else:
            free, sequence = capacity, len(room)
            room.append(capacity)
        place[i] = sequence
        by_room[free - lengths[i]].append(sequence)
        marks |= 1 << (free - lengths[i])
    return place


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece: where it starts in its document and where it lies in which sequence.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``.  Null and empty texts are packed as their end id.  Repeated rows are packed
    each time.  Columns other than id and text are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = token_pieces(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), tokenizer_file, end_id, most)
    pieces = cut.select("doc_id", F.posexplode_outer("pieces").alias("piece", "of")).select("doc_id", "piece", "of.*").checkpoint()
    packs = max(1, -(-pieces.count() // PACK_PIECES))
    # The row's place spreads repeated rows over the packs too; the checkpoint keeps it the same.
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(packs)))
    kinds = {f.name: f.dataType for f in dealt.schema}
    schema = StructType([StructField(n, kinds[n]) for n in ("doc_id", "piece", "length", "ids_crc32", "pack")]).add("sequence", IntegerType()).add("offset", LongType())

    def arrange(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        sequence, sizes = np.array(pack(lengths, most), np.int64), np.array(lengths, np.int64)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        offsets = np.empty_like(sizes)
        offsets[order] = before - np.repeat(before[opens], np.diff(opens, append=len(order)))
        columns = [table.column(f.name) for f in schema.fields[:5]]
        return pa.Table.from_arrays([*columns, pa.array(sequence, pa.int32()), pa.array(offsets, pa.int64())], names=schema.names)

    return dealt.groupBy("pack").applyInArrow(arrange, schema).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * most).alias("start"),
        F.col("length").cast("long"),
        "ids_crc32",
        (F.shiftleft(F.col("pack").cast("long"), 32) + F.col("sequence")).alias("sequence_id"),
        "offset",
    )
