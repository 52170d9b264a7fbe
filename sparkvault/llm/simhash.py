"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared exactly in tiles.

A fingerprint's bit is 1 where more than half of the document's shingle hashes have it set. Two
fingerprints are linked when they differ in at most `radius` bits, and linked fingerprints form
groups.

The comparison is exact. Distinct fingerprints are dealt into tiles by the population counts of
their two halves. Every differing bit changes one of the two counts by at most one, so tiles whose
counts are further apart than the radius hold no link and are never paired. The remaining tile
pairs are compared with exclusive-or and bit counts. Each pair of tiles reports a spanning forest
of its links, not all of them: that keeps the groups the same while a large group of near copies
costs a row per member, not per pair.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column, free_name, hot_keys, look_up
from sparkvault.llm.groups import connected_groups

#: Fingerprints in one block of a tile: two blocks and their comparison fit in a task's memory.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row (key, fingerprint) per row of `docs`. ASCII letters are lower-cased and words are
    split at ASCII blanks. A text of fewer words than a shingle is one shingle; a text without
    words, or a null text, has fingerprint 0."""
    import pyarrow as pa

    def each(batches):
        for batch in batches:
            marks = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["key", "fingerprint"])

    slim = docs.select(column(docs, key).alias("key"), column(docs, text).cast("binary").alias("text"))
    return slim.mapInArrow(each, f"key {slim.schema['key'].dataType.simpleString()}, fingerprint long")


def forest(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between signed 64-bit fingerprints of `a` and `b` that differ in at most `radius` bits: enough of
    them to connect whatever all of them connect, and at most len(a) + len(b)."""
    found = []
    group = np.arange(len(b))
    step = max(1, 2**16 // max(1, len(b)))  # small enough for the processor's cache
    for start in range(0, len(a), step):
        differing = a[start : start + step, None] ^ b[None, :]
        near = np.bitwise_count(differing.view(np.uint64)) <= radius  # of signed numbers it counts the absolute value
        for i in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[i])
            groups, first = np.unique(group[linked], return_index=True)
            found += [(int(a[start + i]), int(b[linked[j]])) for j in first]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return [(x, y) for x, y in found if x != y]


def links(marks: DataFrame, radius: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that connect the distinct values of `marks.fingerprint` into the groups
    formed by all pairs at most `radius` bits apart."""
    import pyarrow as pa

    low, high = F.lit(0xFFFFFFFF), 32
    tile = [F.bit_count(F.col("fingerprint").bitwiseAND(low)).alias("low"),
            F.bit_count(F.shiftrightunsigned("fingerprint", high)).alias("high")]
    distinct = marks.select("fingerprint").distinct().select("fingerprint", *tile)
    # At most 33 * 33 tiles exist, so their sizes are safe to broadcast.
    blocks_of = distinct.groupBy("low", "high").agg(F.ceil(F.count("*") / block).alias("blocks"))
    blocks = (
        distinct.join(F.broadcast(blocks_of), ["low", "high"])
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .groupBy("low", "high", "block").agg(F.collect_list("fingerprint").alias("marks"))
    )
    # Each unordered pair of tiles meets once: at the tile of its first member.
    steps = [(x, y) for x in range(radius + 1) for y in range(-radius, radius + 1)
             if abs(x) + abs(y) <= radius and (x, y) >= (0, 0)]
    reach = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps)))
    others = blocks.select("*", reach.alias("step")).select(
        (F.col("low") - F.col("step.x")).alias("low"), (F.col("high") - F.col("step.y")).alias("high"),
        ((F.col("step.x") == 0) & (F.col("step.y") == 0)).alias("same"),
        F.col("block").alias("other"), F.col("marks").alias("others"),
    )
    pairs = blocks.join(others, ["low", "high"]).filter(~F.col("same") | (F.col("block") <= F.col("other")))

    def compare(batches):
        for batch in batches:
            found = []
            for a, b in zip(batch.column(0), batch.column(1)):
                found += forest(*(x.values.to_numpy(zero_copy_only=False) for x in (a, b)), radius)
            src, dst = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return pairs.select("marks", "others").mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """(key, fingerprint, component) per row of `docs`, where `component` is the smallest key among
    all documents reachable over fingerprints at most `radius` bits apart.

    Other columns of `docs` are ignored. Repeated rows and equal texts share a component. Null and
    empty texts have fingerprint 0 and are linked like any other. A null key is never a component
    unless all keys of the group are null. An empty table gives an empty result. The session needs
    a checkpoint folder."""
    marks = fingerprints(docs, key, text, shingle_words).checkpoint()
    groups = connected_groups(links(marks, radius))
    firsts = marks.groupBy("fingerprint").agg(F.min("key").alias("first"))
    smallest = groups.join(firsts, groups["node"] == firsts["fingerprint"]).groupBy("label").agg(F.min("first").alias("smallest"))
    grouped = look_up(groups, smallest, "label", hot_keys(groups, "label")).select(F.col("node").alias("fingerprint"), "smallest")
    # A fingerprint without links is a group of its own.
    named = firsts.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component"))
    return look_up(marks, named, "fingerprint", hot_keys(marks, "fingerprint")).select("key", "fingerprint", "component")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                  radius: int = 4) -> DataFrame:
    """`docs` with one row of each near-duplicate group: the one with the smallest key, whole and
    with all its columns. Rows repeated with the same key count as copies too. `docs` must read the
    same rows in the same order each time, as stored files do."""
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    keyed = numbered.select(
        F.struct(column(numbered, key).isNull().alias("unknown"), column(numbered, key).alias("key"),
                 F.col(row).alias("row")).alias("id"),
        column(numbered, text).alias("text"),
    )
    groups = near_duplicates(keyed, "id", "text", shingle_words, radius)
    extra = groups.filter(F.col("key") != F.col("component")).select(F.col("key.row").alias(row))
    return numbered.join(extra, row, "left_anti").select(*(column(numbered, c) for c in docs.columns))
