"""Packing documents into training sequences by the sum-of-squares rule.

Each partition packs its own documents as they stream by. An array counts the partly filled
windows at every fill level. A document goes where the sum of the squared counts becomes smallest:
into a window at some level, or into a new window. Levels that many windows share are thus drained
first, which keeps windows completable and leaves little unused space. A document longer than a
window first fills whole windows; its rest is placed by the rule.

At the end of a partition the windows still open are joined: the emptiest are cut up to fill the
fullest. At most one window per partition stays incomplete.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import DataFrame

from sparkvault.llm.frames import column

#: Characters for which both tokenizer libraries split text alike whatever their Unicode version.
COMMON_TEXT = re.compile(r"[\x00-\u024F\u2010-\u2027\u20AC]*")
#: The faster library gives up on runs of blanks from about a million on.
MANY_BLANKS = 10_000
BLANK_RUN = re.compile(rf"(?<!\s)\s{{{MANY_BLANKS}}}")


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary file of the `tokenizers` library."""

    #: How the vocabulary's tokenizer splits text before merging.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_file(path)
        added = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # The file writes each byte as a printable character: its own if it has one, else the next from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        ranks = {bytes(byte_of[c] for c in w): i for w, i in self.exact.get_vocab().items() if w not in added}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Equal to `Tokenizer.encode(text, add_special_tokens=False).ids`. Ordinary text takes a
        faster path over the same vocabulary."""
        blank = len(text) >= MANY_BLANKS and BLANK_RUN.search(text)
        if not blank and COMMON_TEXT.fullmatch(text) and not self.special.search(text):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids


class Windows:
    """Open windows of one partition, by fill level."""

    def __init__(self, size: int):
        self.size, self.next = size, 0
        self.open: dict[int, list[list]] = defaultdict(list)  # level -> windows, each a list of pieces
        self.count = np.zeros(size + 1, dtype=np.int64)  # open windows at each level; none at 0 and `size`

    def place(self, piece: tuple) -> tuple[int, list] | None:
        """Put a piece of at most `size` ids where the squared counts become smallest. A window that
        becomes full is returned as (number, pieces)."""
        n, last = len(piece[-1]), self.size - len(piece[-1])
        count = self.count
        # Moving a window from level h to h + n changes the sum of squares by 2 (c[h + n] - c[h] + 1).
        change = 2 * (count[n:] - count[: last + 1] + 1)
        change[last] = 1 - 2 * count[last]  # it becomes full and counts no more
        change[0] = 2 * count[n] + 1 if last else 0  # a new window
        usable = count[: last + 1] > 0
        usable[0] = True
        # Among equals, the fullest window.
        level = last - int(np.where(usable, change, np.iinfo(np.int64).max)[::-1].argmin())
        window = []
        if level:
            window = self.open[level].pop()
            count[level] -= 1
        window.append(piece)
        if level == last:
            return self.close(window)
        self.open[level + n].append(window)
        count[level + n] += 1
        return None

    def close(self, window: list) -> tuple[int, list]:
        self.next += 1
        return self.next - 1, window

    def finish(self):
        """Close all open windows, the fullest first, each completed with pieces cut from the emptiest."""
        left = deque(w for level in sorted(self.open, reverse=True) for w in self.open[level])
        while left:
            window = left.popleft()
            room = self.size - sum(len(p[-1]) for p in window)
            while room and left:
                name, total, start, ids = left[-1].pop()
                window.append((name, total, start, ids[:room]))
                if len(ids) > room:
                    left[-1].append((name, total, start + room, ids[room:]))
                elif not left[-1]:
                    left.pop()
                room -= min(room, len(ids))
            yield self.close(window)


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = 1024,
         end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `size` token ids.

    One row per piece of a document: its key, `start` (ids of the document before the piece),
    `length`, `doc_tokens` (all ids of the document, its end id included), `sequence_id`, `offset`
    (position in the sequence) and `token_ids` (little-endian unsigned 32-bit integers).

    Null and empty texts consist of the end id alone. Repeated rows are packed as often as they
    occur, null keys are kept, and other columns are ignored. `sequence_id` is unique over all
    partitions; it carries the partition number above its 33rd bit."""
    import pyarrow as pa
    from pyspark import TaskContext

    names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    slim = docs.select(column(docs, key).alias("key"), column(docs, text).cast("string").alias("text"))
    kind = slim.schema["key"].dataType.simpleString()

    def each(batches):
        bpe = ByteBpe(tokenizer_file)
        windows = Windows(size)
        base = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def emit(number, window):
            offset = 0
            for name, total, start, ids in window:
                rows.append((name, start, len(ids), total, base + number, offset, ids.tobytes()))
                offset += len(ids)

        def batch_of(schema):
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names)

        schema = None
        for batch in batches:
            schema = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for name, body in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*bpe.encode(body or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    # A copy, so that an open window does not keep the whole document in memory.
                    full = windows.place((name, len(ids), start, part if len(part) == size else part.copy()))
                    if full:
                        emit(*full)
                    if len(rows) >= 5000:
                        yield batch_of(schema)
        for full in windows.finish():
            emit(*full)
        if rows:
            yield batch_of(schema)

    return slim.mapInArrow(each, f"key {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                 "offset long, token_ids binary")
