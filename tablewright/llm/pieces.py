"""SentencePiece BPE: texts to ids and back, on arrays.

A text is put together from characters; again and again the neighbours that form the piece of the
best score are joined, leftmost first, until no two neighbours form a piece.  Here all distinct
words of a block of texts are joined at once.  Their symbols lie in one flat array; each round
finds the best rank of every word, joins the neighbours of that rank from the left, and
closes the gaps.  Words without a joint left leave the array.

A round stops in a word behind the first joint that offers one of the same or a better rank, so
the result is that of joining one pair at a time.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import BLOCK_BYTES, blocks, span_hashes

SPACE = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
NEVER = np.iinfo(np.int32).max
SLOT_BITS = 18

_models: dict[str, "PieceModel"] = {}

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


def _slot(keys: np.ndarray) -> np.ndarray:
    """Where a hash table with 2^``SLOT_BITS`` slots keeps each key."""
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, as many as ``sizes`` says, one after another."""
    begins = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - begins, sizes)


class PieceModel:
    """A BPE model file of SentencePiece with byte fallback and texts taken as they are."""

    def __init__(self, definition: bytes):
        parts: dict[int, list] = {}
        for number, value in _fields(definition):
            parts.setdefault(number, []).append(value)
        trainer, normalizer = dict(_fields(parts[2][0])), dict(_fields(parts[3][0]))
        if trainer.get(3) != 2 or not trainer.get(35):
            raise ValueError("only BPE models with byte fallback are supported")
        if normalizer.get(2) or not normalizer.get(3, 1) or normalizer.get(4, 1) or not normalizer.get(5, 1) or trainer.get(24):
            raise ValueError("only models that keep texts unchanged and put a space before them are supported")
        pieces = [dict(_fields(p)) for p in parts[1]]
        names = [p[1].decode() for p in pieces]
        kinds = np.array([p.get(3, NORMAL) for p in pieces])
        if np.isin(kinds, (USER_DEFINED, UNUSED)).any():
            raise ValueError("models with user-defined or unused pieces are not supported")
        scores = np.array([np.frombuffer(p.get(2, bytes(4)), "<f4")[0] for p in pieces])
        self.begin, self.end = names.index("<s>"), names.index("</s>")
        self.byte_ids = np.zeros(256, np.int64)
        surfaces = [name.replace(SPACE, " ").encode() for name in names]
        for i in np.flatnonzero(kinds == BYTE):
            surfaces[i] = bytes([int(names[i][3:5], 16)])
            self.byte_ids[surfaces[i][0]] = i
        for i in np.flatnonzero(kinds == CONTROL):
            surfaces[i] = b""
        for i in np.flatnonzero(kinds == UNKNOWN):
            surfaces[i] = trainer.get(44, " ⁇ ".encode())
        self.control, self.is_byte = kinds == CONTROL, kinds == BYTE
        self.led_by_space = np.array([k == NORMAL and s[:1] == b" " for k, s in zip(kinds, surfaces)])
        self.sizes = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(surfaces), np.uint8)

        # Symbols are the pieces by their ids, then characters that only occur inside pieces.
        symbols = {names[i]: int(i) for i in np.flatnonzero(kinds == NORMAL)}
        ranks = np.unique(-scores, return_inverse=True)[1]
        whole = list(symbols.items())
        for char in sorted({c for name, _ in whole for c in name} - symbols.keys()):
            symbols[char] = len(names) + len(symbols)
        self.count = len(names) + len(symbols) + 1
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        self.ids = len(names)
        joints = {}
        for name, i in whole:
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is not None and right is not None:
                    joints[left * self.count + right] = i
        # Joints lie in the order of their slots; a slot's joints start where ``slots`` says.
        pairs = np.array(list(joints), np.int64)
        order = np.argsort(_slot(pairs), kind="stable")
        self.pairs = np.append(pairs[order], -1)
        self.slots = np.searchsorted(_slot(pairs)[order], np.arange((1 << SLOT_BITS) + 1))
        self.longest_slot = int(np.diff(self.slots).max())
        self.joined = np.append(np.array(list(joints.values()), np.int32)[order], 0)
        self.joined_rank = np.append(ranks[self.joined[:-1]].astype(np.int32), NEVER)
        # Words can be taken one by one if no piece goes on with a space after another character.
        self.by_word = not any(SPACE in name.lstrip(SPACE) for name, _ in whole)

    @staticmethod
    def load(path: str, definition: bytes | None = None) -> PieceModel:
        """The model of a file, read once a process; ``definition`` are its bytes, if at hand."""
        if path not in _models:
            if definition is None:
                with open(path, "rb") as file:
                    definition = file.read()
            _models[path] = PieceModel(definition)
        return _models[path]

    def _joint(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two symbols form and its rank; the rank is ``NEVER`` for none."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.count + right)
        slot = _slot(keys)
        at, ends = self.slots[slot], self.slots[slot + 1]
        found = np.full(len(keys), len(self.pairs) - 1)
        open_ = np.flatnonzero(at < ends)
        for step in range(self.longest_slot):
            here = at[open_] + step
            same = self.pairs[here] == keys[open_]
            found[open_[same]] = here[same]
            open_ = open_[~same & (here + 1 < ends[open_])]
        return self.joined[found], self.joined_rank[found]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Joins the symbols of all words; yields finished ones as word, place and symbol."""
        place = np.arange(len(symbols))

        def ranks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(at + 1, len(symbols) - 1)
            piece, rank = self._joint(symbols[at], symbols[after])
            return piece, np.where((after > at) & (word[at] == word[after]), rank, NEVER)

        piece, rank = ranks(np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(word))
            best = np.minimum.reduceat(rank, first)
            done = best == NEVER
            if done.any():
                gone = np.repeat(done, sizes)
                yield word[gone], place[gone], symbols[gone]
                stay = ~gone
                symbols, word, place, piece, rank = symbols[stay], word[stay], place[stay], piece[stay], rank[stay]
                if not len(symbols):
                    return
                best, sizes = best[~done], sizes[~done]
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of joints that overlap, every second one counts, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2 == 0]
            new, limit, owner, last = piece[hits], rank[hits], word[hits], len(symbols) - 1
            touching = np.diff(hits, prepend=-3) == 2
            before = np.where(touching, np.roll(new, 1), symbols[np.maximum(hits - 1, 0)])
            left = np.where((hits > 0) & (word[hits - 1] == owner), self._joint(before, new)[1], NEVER)
            after = np.minimum(hits + 2, last)
            right = np.where((hits + 2 <= last) & (word[after] == owner), self._joint(new, symbols[after])[1], NEVER)
            early = np.minimum(left, right) <= limit
            if early.any():
                # Joints behind one that offers an equal or better one wait for the next round.
                passed = np.cumsum(early) - early
                opens = np.flatnonzero(np.diff(owner, prepend=-1))
                keep = passed == np.repeat(passed[opens], np.diff(opens, append=len(owner)))
                hits, new = hits[keep], new[keep]
            symbols[hits] = new
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            moved = np.cumsum(stay) - 1
            symbols, word, place, piece, rank = symbols[stay], word[stay], place[stay], piece[stay], rank[stay]
            changed = moved[hits]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            piece[changed], rank[changed] = ranks(changed)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after another, and the number of ids of each."""
        text = b"".join(words).decode()
        codes = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), "<u4")
        data = np.frombuffer(b"".join(words), np.uint8)
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = np.cumsum([len(w) for w in words])
        lengths = np.diff(heads[ends], prepend=0)
        word = np.repeat(np.arange(len(words)), lengths)
        found = list(self._merge(self.symbol_of[codes], word))
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, place, symbols = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(place)
        word, place, ids = word[order], place[order], symbols[order].astype(np.int64)
        unknown = (ids < 0) | (ids >= self.ids)
        if unknown.any():
            # Characters without a piece become their bytes.
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            sizes = np.where(unknown, at[place + 1] - at[place], 1)
            raw = data[np.minimum(_spread(at[place], sizes), len(data) - 1)]
            ids = np.where(np.repeat(unknown, sizes), self.byte_ids[raw], np.repeat(ids, sizes))
            word = np.repeat(word, sizes)
        return ids, np.bincount(word, minlength=len(words))

    def encode(self, column: pa.Array, ends: bool = True) -> pa.ListArray:
        """Ids of each text, between the ids of begin and end if ``ends``; null counts as empty."""
        column = pc.replace_substring(column.fill_null("").cast(pa.large_string()), SPACE, " ")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)  # a space before each text
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        space = data == 32
        opens = np.zeros(len(data), bool)
        if self.by_word:
            opens = space.copy()
            opens[1:] &= ~space[:-1]
        opens[offsets[:-1][filled]] = True
        starts = np.flatnonzero(opens)
        stops = np.append(starts[1:], len(data))[: len(starts)]
        _, first, which = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        whole = data.tobytes()
        ids, sizes = self.encode_words([whole[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())])
        begins = np.cumsum(sizes) - sizes
        ids = ids[_spread(begins[which], sizes[which])]
        sums = np.concatenate([[0], np.cumsum(sizes[which])])
        bounds = sums[np.searchsorted(starts, offsets)]
        if ends:
            ids = np.insert(ids, np.stack([bounds[:-1], bounds[1:]], 1).ravel(), np.tile([self.begin, self.end], len(column)))
            bounds = bounds + 2 * np.arange(len(bounds))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null counts as empty.

        Bytes that form no character become U+FFFD each.
        """
        ids = column.flatten().to_numpy(zero_copy_only=False)
        counts = np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)
        rows = np.repeat(np.arange(len(column)), counts)
        starts, sizes = self.starts[ids], self.sizes[ids]
        seen = np.flatnonzero(~self.control[ids])
        lead = seen[np.flatnonzero(np.diff(rows[seen], prepend=-1))]
        lead = lead[self.led_by_space[ids[lead]]]
        starts[lead] += 1  # the space that was put before the text
        sizes[lead] -= 1
        data = self.bytes[_spread(starts, sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, sizes, len(column)).astype(np.int64))])
        try:
            data.decode()
            whole = not (self.control[ids[1:]] & self.is_byte[ids[:-1]] & (rows[1:] == rows[:-1]))[:-1].any()
        except UnicodeDecodeError:
            whole = False
        if not whole:
            # Begin and end ids add nothing, but part the bytes beside them.
            stops = np.concatenate([[0], np.cumsum(sizes)])
            breaks = stops[np.flatnonzero(self.control[ids])]
            texts = []
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                inner = breaks[np.searchsorted(breaks, start) : np.searchsorted(breaks, end, "right")].tolist()
                texts.append("".join(data[i:j].decode("utf-8", "each-byte") for i, j in zip([start, *inner], [*inner, end])))
            return pa.array(texts, pa.large_string())
        return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encoded(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the ids of each text, begin and end included, in ``ids_col``.

    A null text counts as empty and gives begin and end alone.  The model file is read by the
    caller only.  Rows are encoded independently, in blocks of about a megabyte, one text at least.
    """
    definition = _read(model_file)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        model = PieceModel.load(model_file, definition)
        return pa.concat_arrays([model.encode(block) for block in blocks(column, BLOCK_BYTES)])

    return df.withColumn(ids_col, encode(F.col(text_col)))


def decoded(df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with the text of each list of ids in ``text_col``; null and empty lists give ''."""
    definition = _read(model_file)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return PieceModel.load(model_file, definition).decode(column).cast(pa.string())

    return df.withColumn(text_col, decode(F.col(ids_col)))


def round_trips(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and digest of each text's ids, and the digest of the text that they decode to.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    numbers), ``decoded_sha256`` (UTF-8).  Null counts as an empty text; repeated rows stay,
    other columns are ignored, and an empty table gives no rows.
    """
    definition = _read(model_file)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(column: pa.Array) -> pa.Array:
        model, counts, ids_digests, text_digests = PieceModel.load(model_file, definition), [], [], []
        for block in blocks(column, BLOCK_BYTES):
            ids = model.encode(block)
            flat, bounds = np.asarray(ids.values).astype("<u4"), ids.offsets.to_pylist()
            counts += np.diff(bounds).tolist()
            ids_digests += [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
            text_digests += [hashlib.sha256(t.as_buffer()).hexdigest() for t in model.decode(ids)]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return docs.select(F.col(id_col).alias("doc_id"), digest(F.col(text_col)).alias("found")).select("doc_id", "found.*")
