"""Exact copies of texts, by lookups in a minimal perfect hash over digests already seen.

Texts are compared by the SHA-256 of their normal form. The digests known from earlier rows are
dealt into buckets, and each bucket numbers its digests without gaps by a minimal perfect hash: a
few bits a digest, found level by level. The numbered slots hold the whole digest and where its
winner is. A row's digest leads to one slot; if the slot holds the same bytes, the row is a copy of
its winner, and otherwise its text has not been seen.

Rows meet their bucket in a sorted stream: the bucket first, then its rows, batch by batch. So a
task holds one bucket in memory, however many rows look it up, and the rows of a text with very many
copies are spread over several tasks that each get the bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column

#: Digests in one bucket, about 70 bytes each.
BUCKET = 4096
#: Rows that look up one bucket in one task; more are shared out.
SHARE = 4 * BUCKET


def _words(digests) -> np.ndarray:
    """The first 16 bytes of each 32-byte digest in a binary Arrow array, as two numbers."""
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, dtype="<u8").reshape(-1, 4)[:, :2]


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests fall among the `size` bits of a level."""
    with np.errstate(over="ignore"):
        mixed = (words[:, 0] ^ (words[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(sizes, bits, slots) of a minimal perfect hash over distinct digests: the number of bits of each
    level, all bits, and the slot of each digest.

    A digest that has a bit of the level to itself keeps it; those that share one go to the next level.
    A digest's slot is the number of set bits before its own."""
    sizes, levels, places = [], [], np.zeros(len(words), dtype=np.int64)
    left, start = np.arange(len(words)), 0
    while len(left):
        size = max(8, 2 * len(left))
        at = _places(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        kept = alone[at]
        places[left[kept]] = start + at[kept]
        sizes.append(size)
        levels.append(alone)
        left, start = left[~kept], start + size
    bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
    return sizes, bits, (np.cumsum(bits) - 1)[places]


def slots_of(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot each digest leads to, -1 where it leads to none. A digest that was not among those
    hashed may lead to any slot."""
    ranks = np.cumsum(bits) - 1
    slots = np.full(len(words), -1, dtype=np.int64)
    left, start = np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _places(words[left], level, size)
        hit = bits[at]
        slots[left[hit]] = ranks[at[hit]]
        left, start = left[~hit], start + size
    return slots


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row, digest) for every row of `docs`, stored in the session's checkpoint folder: `row` numbers
    the rows, `digest` is the SHA-256 of the text with A-Z in lower case. Null texts count as empty."""
    import pyarrow as pa

    def each(batches):
        for batch in batches:
            digests = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(digests, pa.binary())], ["key", "row", "digest"])

    slim = docs.select(column(docs, key).alias("key"), F.monotonically_increasing_id().alias("row"),
                       column(docs, text).cast("binary").alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(each, f"key {kind}, row long, digest binary").checkpoint()


def build_index(rows: DataFrame, at_least: int = 1) -> DataFrame:
    """An index of the distinct digests of `rows` (key, row, digest) that occur in `at_least` rows or more:
    one row per slot, with its digest, the key and row number of its winner, and how many rows have
    it. Of equal texts the row with the largest key wins, of equal keys the one with the largest row
    number; a null key only wins where all are null. The index is stored in the session's checkpoint
    folder; written elsewhere and read back, it serves later deliveries."""
    import pyarrow as pa

    buckets = 1 + rows.count() // BUCKET
    seen = (
        rows.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("winner"), F.count("*").alias("copies"))
        .filter(F.col("copies") >= at_least)
        .select(_bucket(buckets), F.lit(buckets).alias("buckets"), "digest", "winner.key", "winner.row", "copies")
    )

    def numbered(bucket: pa.Table) -> pa.Table:
        sizes, bits, slots = perfect_hash(_words(bucket["digest"]))
        ordered = bucket.take(pa.array(np.argsort(slots)))
        only_first = [None] * (len(slots) - 1)
        return (ordered.append_column("slot", pa.array(np.arange(len(slots), dtype=np.int32)))
                .append_column("sizes", pa.array([sizes, *only_first], pa.list_(pa.int32())))
                .append_column("bits", pa.array([np.packbits(bits).tobytes(), *only_first], pa.binary())))

    key = rows.schema["key"].dataType.simpleString()
    return seen.groupBy("bucket").applyInArrow(
        numbered, f"bucket int, buckets int, digest binary, key {key}, row long, copies long, slot int, sizes array<int>, bits binary"
    ).checkpoint()


def _bucket(buckets: int):
    return F.pmod(F.crc32("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _answers(rows, slots):
    """Looks up a batch of rows in the slots of their bucket, both Arrow tables."""
    import pyarrow as pa
    import pyarrow.compute as pc

    found = np.full(len(rows), -1, dtype=np.int64)
    if len(slots):
        sizes, bits = slots["sizes"][0].as_py(), np.frombuffer(slots["bits"][0].as_py(), dtype=np.uint8)
        found = slots_of(_words(rows["digest"]), sizes, np.unpackbits(bits, count=sum(sizes)).astype(bool))
    at = pa.array(found, mask=found < 0)
    same = pc.fill_null(pc.equal(slots["digest"].take(at), rows["digest"]), False)
    at = pc.if_else(same, at, pa.scalar(None, pa.int64()))
    winners = [slots[c].take(at) for c in ("key", "row", "copies")]
    return pa.Table.from_arrays([*(rows[c] for c in ("key", "row", "digest")), *winners],
                                ["key", "row", "digest", "winner", "winner_row", "copies"])


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """`rows` (key, row, digest) with winner, winner_row and copies of the equal text in a stored `index`;
    all three are null where the index has no such text."""
    import pyarrow as pa

    first = index.select("buckets").first()
    placed = rows.select(_bucket(first["buckets"] if first else 1), "key", "row", "digest")
    # Only buckets with very many copies of a text get here: at most a row for every SHARE rows.
    shares = placed.groupBy("bucket").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares")).filter("shares > 1")
    own_share = F.coalesce(F.pmod("row", "shares"), F.lit(0)).cast("int").alias("share")
    asking = placed.join(F.broadcast(shares), "bucket", "left").select("bucket", own_share, "key", "row", "digest")
    every_share = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")
    answering = index.join(F.broadcast(shares), "bucket", "left").select(
        "bucket", every_share, "slot", "key", "row", "digest", "copies", "sizes", "bits")
    stream = (
        answering.unionByName(asking, allowMissingColumns=True)
        .repartition("bucket", "share").sortWithinPartitions("bucket", "share", F.asc_nulls_last("slot"))
    )

    def each(batches):
        place, held = None, []
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            at = np.stack([batch["bucket"].to_numpy(), batch["share"].to_numpy()])
            edges = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if place != tuple(at[:, start]):
                    place, held = tuple(at[:, start]), []
                n_slots = len(part) - part["slot"].null_count
                if n_slots or not held:
                    held.append(part.slice(0, n_slots))
                if n_slots < len(part):
                    held = [pa.concat_tables(held)]
                    yield from _answers(part.slice(n_slots), held[0]).combine_chunks().to_batches()

    key = rows.schema["key"].dataType.simpleString()
    return stream.mapInArrow(each, f"key {key}, row long, digest binary, winner {key}, winner_row long, copies long")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", history: DataFrame | None = None) -> DataFrame:
    """(key, winner, copies, kept, digest) for every row of `docs`: the key of the row that stays of all rows
    with the same text, their number, whether this row is the one that stays, and the text's SHA-256.

    With `history`, an index of earlier texts by `build_index`, rows whose text it holds are copies of
    its winner, none of them stays, and `copies` counts the earlier rows. The other rows are grouped
    among themselves.

    Texts are equal when identical after lower-casing A-Z; null texts count as empty. The row with the
    largest key stays; of rows repeated with the same key and text exactly one does. A null key only
    stays where all keys of the group are null. Other columns of `docs` are ignored. An empty table
    gives an empty result. The session needs a checkpoint folder."""
    rows = text_digests(docs, key, text)
    earlier = None
    if history is not None:
        met = look_up(rows, history).checkpoint()
        earlier = met.filter("copies is not null").select("key", "winner", "copies", F.lit(False).alias("kept"), "digest")
        rows = met.filter("copies is null").select("key", "row", "digest")
    # Texts that occur once need no slot: a row that finds nothing is the only one of its kind.
    met = look_up(rows, build_index(rows, at_least=2))
    alone = F.col("copies").isNull()
    grouped = met.select("key", F.when(alone, F.col("key")).otherwise(F.col("winner")).alias("winner"),
                         F.coalesce("copies", F.lit(1)).alias("copies"), (alone | (F.col("winner_row") == F.col("row"))).alias("kept"),
                         "digest")
    return grouped if earlier is None else earlier.unionByName(grouped)
