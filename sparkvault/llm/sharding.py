"""A uniform shuffle into shards whose row counts differ by at most one.

Throwing every row into a random shard gives shards of uneven size. Here the number of rows that
each partition sends to each shard is drawn first: the rows of a uniformly shuffled table fall into
shards of fixed sizes with multivariate hypergeometric counts. One small matrix, partitions by
shards, therefore fixes all sizes exactly. Each partition then deals its rows to shards in random
order, the rows move, and a second permutation mixes every shard over all partitions.

Only the matrix passes through the driver: a number per partition and shard, whatever the rows hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import free_name

#: `monotonically_increasing_id` keeps the partition above this bit and the row's position below.
POSITION_BITS = 33
#: numpy draws hypergeometric counts only from fewer rows than this.
NUMPY_ROWS = 10**9


def drawn(rng: np.random.Generator, inside: int, outside: int, n: int) -> int:
    """How many of `n` rows drawn without replacement are among the `inside` ones, for tables of any
    size: the hypergeometric distribution is inverted around its mean. What is left out, beyond 12
    standard deviations, is less than a double can resolve."""
    share = inside / max(1, inside + outside)
    reach = 60 + int(12 * np.sqrt(n * share * (1 - share)))
    low, high = max(0, n - outside, int(n * share) - reach), min(n, inside, int(n * share) + reach)
    k = np.arange(low, high, dtype=np.float64)
    growth = np.log((inside - k) * (n - k) / ((k + 1) * (outside - n + k + 1)))
    likely = np.concatenate([[0.0], np.cumsum(growth)])
    below = np.cumsum(np.exp(likely - likely.max()))
    return min(high, low + int(np.searchsorted(below, rng.random() * below[-1], side="right")))


def dealt_counts(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How many of `n` rows go to each shard, if all free places in `room` are equally likely."""
    if room.sum() < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    counts, left, outside = np.zeros_like(room), int(n), int(room.sum())
    for shard, free in enumerate(room.tolist()):
        outside -= free
        counts[shard] = drawn(rng, free, outside, left)
        left -= int(counts[shard])
    return counts


def communication_matrix(rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard: row sums are `rows`, column sums differ by at
    most one, and all arrangements of the rows are equally likely."""
    total = int(rows.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    rng = np.random.default_rng(seed)
    sent = np.zeros((len(rows), shards), dtype=np.int64)
    for i, n in enumerate(rows):
        sent[i] = dealt_counts(rng, room, n)
        room -= sent[i]
    return sent


def permuted(position: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudo-random permutation of 0 .. size - 1 applied to some of its positions, without
    holding the others: a four-round Feistel network over the next even number of bits, repeated
    for values that fall outside."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
    out = position.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * key
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[outside] = (left << np.uint64(half)) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def assign(row: Column, sent: np.ndarray, seed: int) -> Column:
    """(shard, slot) of each row, from its `monotonically_increasing_id`."""
    before = np.vstack([np.zeros((1, sent.shape[1]), np.int64), sent.cumsum(axis=0)])
    sizes = before[-1]
    dealt: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def deal(partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Shard and arrival number of every row of a partition, by position."""
        shard = np.repeat(np.arange(sent.shape[1], dtype=np.int32), sent[partition])
        arrival = np.concatenate([np.arange(a, a + n) for a, n in zip(before[partition], sent[partition])])
        order = np.random.default_rng([seed, partition]).permutation(len(shard))
        return shard[order], arrival[order]

    def place(ids: pd.Series) -> pd.DataFrame:
        ids = ids.to_numpy()
        partition = int(ids[0] >> POSITION_BITS) if len(ids) else 0
        if partition not in dealt:
            dealt.clear()
            dealt[partition] = deal(partition)
        shards, arrivals = dealt[partition]
        position = ids & ((1 << POSITION_BITS) - 1)
        if len(position) and position.max() >= len(shards):
            raise RuntimeError("the table changed between counting its rows and dealing them")
        shard, slot = shards[position], arrivals[position]
        for s in np.unique(shard):
            own = shard == s
            slot[own] = permuted(slot[own], int(sizes[s]), seed * 1_000_003 + int(s))
        return pd.DataFrame({"shard": shard, "slot": slot})

    return F.pandas_udf(place, "shard int, slot long")(row)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` with columns `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard),
    dealt out and sorted by both, so that writing the result gives shuffled shards.

    Input columns of these names are replaced. Values play no part: nulls, ties and repeated rows
    are dealt like any others, and an empty table stays empty. `rows` must read the same rows in the
    same order each time, as stored files do; a retried task then deals alike."""
    part = free_name(rows, "part")
    counts = rows.groupBy(F.spark_partition_id().alias(part)).agg(F.count("*").alias("n")).collect()
    of = np.zeros(max((r[0] for r in counts), default=0) + 1, dtype=np.int64)
    for partition, n in counts:
        of[partition] = n
    kept = rows.drop("shard", "slot")
    row, place = free_name(kept, "row"), free_name(kept, "place")
    numbered = kept.withColumn(row, F.monotonically_increasing_id())
    placed = numbered.withColumn(place, assign(F.col(row), communication_matrix(of, shards, seed), seed))
    return (
        placed.withColumn("shard", F.col(f"{place}.shard")).withColumn("slot", F.col(f"{place}.slot"))
        .drop(row, place).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    )
