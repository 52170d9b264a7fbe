"""Encoding and decoding with merge-type SentencePiece vocabularies.

An agenda holds every pair of adjacent symbols that the vocabulary can join, ordered by the score
of the joined piece, then from left to right. The best pair is merged and its new neighbours join
the agenda, until none is left. Pieces never reach across a line break or the start of a run of blanks, so a
text falls into independent chunks; each distinct chunk is encoded once and kept in a bounded cache.
Chunks of ordinary length are merged side by side, one row of an array each, where the agenda is a
row of scores; long ones and those with rare characters use a heap.

Every batch is checked against the sentencepiece library. Should a text ever differ, the
library's ids are returned and `agrees` is false.
"""

from __future__ import annotations

import heapq
import re
from functools import cache
from sys import getsizeof

import numpy as np
from pyspark.sql import DataFrame

from sparkvault.llm.frames import column

BLANK = "▁"  # how the vocabulary writes a blank
CHUNK = re.compile(" +[^ \n]*|\n[^ \n]*")
NEVER = np.iinfo(np.int32).max
#: Chunks up to this many characters are merged side by side.
SHORT = 32
#: Bytes of the chunks that a worker remembers with their ids, about.
REMEMBERED = 250_000_000
#: Characters that are encoded and decoded at a time.
STEP = 2_000_000


class MergeVocabulary:
    """A byte-fallback BPE model file of the sentencepiece library without text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        size = lib.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(size)]
        self.piece = {lib.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.piece) or any(map(lib.is_unused, range(size))):
            raise ValueError(f"{path}: pieces that are unused, or hold a line break or an inner blank, are not supported")
        self.byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = lib.eos_id()
        scores = np.array([lib.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        # Characters that occur in pieces without being one still take part in merges.
        self.symbol = dict(self.piece)
        for character in sorted(set("".join(self.piece)) - set(self.piece)):
            self.symbol[character] = size + len(self.symbol)
        self.joined = {
            (self.symbol[p[:i]], self.symbol[p[i:]]): whole
            for p, whole in self.piece.items() for i in range(1, len(p)) if p[:i] in self.symbol and p[i:] in self.symbol
        }
        pairs = np.array([(a << 32 | b, whole) for (a, b), whole in self.joined.items()], dtype=np.int64).reshape(-1, 2)
        pairs = pairs[pairs[:, 0].argsort()]
        self.pair, self.whole = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.of_character = np.full(0x110000, -1, dtype=np.int32)
        self.of_character[:128] = self.byte[:128]  # line breaks and the like: never part of a merge
        for p, i in self.piece.items():
            if len(p) == 1:
                self.of_character[ord(p)] = i
        self.of_character[32] = self.of_character[ord(BLANK)]
        self.known: dict[str, bytes] = {}
        self.held = 0  # about how many bytes `known` takes

    def by_heap(self, chunk: str) -> bytes:
        """Ids of one chunk as little-endian 32-bit integers."""
        text = chunk.replace(" ", BLANK)
        symbols = [self.symbol.get(c, -1) for c in text]
        before, after = list(range(-1, len(text) - 1)), [*range(1, len(text)), -1]
        starts = list(range(len(text)))  # a merged symbol keeps its left end; its right part is dropped
        agenda: list[tuple[int, int, int, int]] = []

        def consider(left: int, right: int):
            if left >= 0 and right >= 0 and (whole := self.joined.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(agenda, (int(self.rank[whole]), left, right, whole))

        for i in range(len(text) - 1):
            consider(i, i + 1)
        while agenda:
            _, left, right, whole = heapq.heappop(agenda)
            if starts[left] < 0 or starts[right] < 0 or after[left] != right or self.joined.get((symbols[left], symbols[right])) != whole:
                continue
            symbols[left], starts[right], after[left] = whole, -1, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            consider(before[left], left)
            consider(left, after[left])
        ids: list[int] = []
        for start, symbol in zip(starts, symbols):
            if start >= 0:
                ids += [symbol] if 0 <= symbol < len(self.rank) else [self.byte[b] for b in text[start].encode()]
        return np.array(ids, dtype="<i4").tobytes()

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(self.pair.searchsorted(key), len(self.pair) - 1)
        return np.where((self.pair[at] == key) & (left >= 0) & (right >= 0), self.whole[at], -1)

    def side_by_side(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks of similar length whose characters are all pieces, merged together."""
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        width = int(lengths.max())
        characters = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype="<u4")
        symbols = np.full((len(chunks), width + 2), -1, dtype=np.int32)
        symbols[:, :width][np.arange(width) < lengths[:, None]] = self.of_character[characters]
        whole = np.full_like(symbols, -1)
        whole[:, :-1] = self.join(symbols[:, :-1], symbols[:, 1:])
        agenda = np.where(whole >= 0, self.rank[whole], NEVER)
        rows, places = np.arange(len(chunks)), np.arange(width + 1)
        while len(rows):
            best = agenda[rows].argmin(axis=1)
            more = agenda[rows, best] < NEVER
            rows, best = rows[more], best[more]
            symbols[rows, best] = whole[rows, best]
            shifted = places + (places > best[:, None])  # everything after the merged pair moves up
            for table in (symbols, whole, agenda):
                table[rows, :-1] = np.take_along_axis(table[rows], shifted, axis=1)
            for at in (best, np.maximum(best - 1, 0)):
                made = self.join(symbols[rows, at], symbols[rows, at + 1])
                whole[rows, at] = made
                agenda[rows, at] = np.where(made >= 0, self.rank[made], NEVER)
        there = symbols >= 0
        ends = (there.sum(axis=1).cumsum() * 4).tolist()
        ids = symbols[there].astype("<i4").tobytes()
        return {c: ids[a:b] for c, a, b in zip(chunks, [0, *ends], ends)}

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not known yet."""
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = sorted(chunks - self.known.keys(), key=len)
        plain = [c for c in new if len(c) <= SHORT]
        if plain:
            characters = self.of_character[np.frombuffer("".join(plain).encode("utf-32-le"), dtype="<u4")] < 0
            starts = np.cumsum([0, *map(len, plain[:-1])])
            odd = np.logical_or.reduceat(characters, starts).tolist()
            plain = [c for c, x in zip(plain, odd) if not x]
        for i in range(0, len(plain), 8192):
            self.known |= self.side_by_side(plain[i : i + 8192])
        for chunk in new if len(plain) < len(new) else ():
            if chunk not in self.known:
                self.known[chunk] = self.by_heap(chunk)
        # A chunk, its ids, and about 100 bytes for the entry itself.
        self.held += sum(map(getsizeof, new)) + sum(map(getsizeof, map(self.known.__getitem__, new))) + 100 * len(new)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        chunked = [CHUNK.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        self.learn(set().union(*chunked))
        end = np.array([self.end], dtype="<i4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)) + end, dtype="<i4") for c in chunked]


@cache
def vocabulary_of(path: str) -> MergeVocabulary:
    """A worker keeps the vocabulary, and the chunks it knows, from task to task."""
    return MergeVocabulary(path)


def encode_and_decode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded, agrees) per row of `docs`: the ids of the whole text with an end id, what
    they decode to, and whether the sentencepiece library gives the same ids.

    A null text counts as empty: the end id alone, decoded to an empty text. Null keys and repeated
    rows are kept; other columns are ignored; an empty table gives an empty result."""
    import pyarrow as pa

    def each(batches):
        vocabulary = vocabulary_of(model_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = size = 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= STEP or i == len(texts) - 1:
                    yield encoded(vocabulary, batch.column(0)[start : i + 1], texts[start : i + 1])
                    start, size = i + 1, 0

    def encoded(vocabulary, keys, texts):
        made = vocabulary.encode(texts)
        expected = vocabulary.library.encode(texts, add_eos=True, num_threads=1)
        agrees = [a.tolist() == b for a, b in zip(made, expected)]
        values = [a if same else np.array(b, dtype="<i4") for a, b, same in zip(made, expected, agrees)]
        lengths = np.cumsum([0, *map(len, values)])
        return pa.RecordBatch.from_arrays(
            [keys, pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), np.concatenate(values)),
             pa.array(vocabulary.library.decode(expected, num_threads=1), pa.string()), pa.array(agrees)],
            ["key", "ids", "decoded", "agrees"])

    slim = docs.select(column(docs, key).alias("key"), column(docs, text).cast("string").alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(each, f"key {kind}, ids array<int>, decoded string, agrees boolean")
