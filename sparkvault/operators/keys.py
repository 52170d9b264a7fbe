"""Dense surrogate keys, assigned in a defined order and independent of partitioning.

`number_rows` gives every row `start_after + its rank` in a total order, with no gaps or repeats,
like `row_number() OVER (ORDER BY ...)` but without the single-partition window that such a
global window plans to:

1. Where some row may have many copies (rows equal in every column), copies are counted first,
   map-side, so a group of copies of any size becomes one row with a count; counts above `chunk` are
   split into chunks. Counts of rows by hash tell whether this is needed, as no row has more copies than
   its hash has rows.
2. The rows are range-partitioned on the full sort order. No large group of equal rows is left at this
   point, so ranges come out balanced even when one leading value is very hot.
3. Inside each range the rows are sorted, chunks are expanded back into copies, and each row's
   position within its range comes from `monotonically_increasing_id`, which counts rows per
   partition in order.
4. One small aggregate gives the size of every range (one row per partition); the running sum of
   those sizes is broadcast back as each range's offset.

Where the caller knows a number with few values that rises with the order (`steps`), rows are counted by it
first. The counts tell each range's rows and offset before anything is sorted, so steps 1 to 4 shrink to one
sort whose rows need not be kept. Steps too uneven for that are left to the steps above.

Ties in the requested order are broken by the remaining columns, so tied rows are identical and
the result is deterministic. The ranged rows are persisted between steps 3 and 4; recomputing a
lost block replays the same deterministic plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of copies of one row expanded by a single sorted chunk.
CHUNK = 100_000
# Numbers that rows are hashed to when looking for rows with many copies.
HASHES = 1024
# Rows that one range should hold where they have been counted beforehand.
RANGE_ROWS = 500_000


class NumberedRows:
    """Rows with their new ids, plus the persisted intermediate to release after use."""

    def __init__(self, frame: DataFrame, cached: DataFrame | None, count: int):
        self.frame = frame
        self._cached = cached
        self.count = count

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None


def may_crowd(df: DataFrame, chunk: int = CHUNK) -> bool:
    """Whether some row may have so many copies that they would crowd one range: more than `chunk`, and
    twice the rows of an average hash besides."""
    by_hash = df.groupBy(F.pmod(F.xxhash64(*df.columns), F.lit(HASHES)).alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    most, total = by_hash.agg(F.max("_n"), F.sum("_n")).first()
    return (most or 0) > chunk + 2 * (total or 0) / HASHES


def ranges_of(counts: list[tuple[int, int]], most: int) -> list[tuple[int, int, int]] | None:
    """Ranges of at most `most` rows made of whole steps, given (step, rows): for each step its range and the
    number of rows before that range. None if a single step has more."""
    placed, part, before, held = [], 0, 0, 0
    for step, rows in sorted(counts):
        if rows > most:
            return None
        if held + rows > most:
            part, before, held = part + 1, before + held, 0
        placed.append((step, part, before))
        held += rows
    return placed


def _number_by_steps(df: DataFrame, steps: Column, sort: list[Column], id_col: str, start_after: int) -> NumberedRows | None:
    spark = df.sparkSession
    counts = [(r[0], r[1]) for r in df.groupBy(steps.alias("_step")).agg(F.count(F.lit(1))).collect()]
    total = sum(n for _, n in counts)
    even = -(-total // spark.sparkContext.defaultParallelism)
    placed = ranges_of(counts, max(min(even, RANGE_ROWS), RANGE_ROWS // 10))
    if not placed:
        return None
    # One row per step: a size that the caller bounds.
    places = spark.createDataFrame(placed, "_step long, _part int, _before long")
    ranged = df.withColumn("_step", steps.cast("long")).join(F.broadcast(places), "_step").drop("_step").repartitionById(
        placed[-1][1] + 1, F.col("_part")).sortWithinPartitions(*sort)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    numbered = ranged.select((F.col("_before") + position + F.lit(start_after + 1)).alias(id_col), *df.columns)
    return NumberedRows(numbered, None, total)


def number_rows(
    df: DataFrame,
    order: list[str],
    id_col: str,
    start_after: int = 0,
    distinct_rows: bool = False,
    chunk: int = CHUNK,
    lead: Column | None = None,
    steps: Column | None = None,
) -> NumberedRows:
    """Add `id_col` = start_after + rank of the row in ascending `order`, NULLs first.

    `distinct_rows=True` promises that no two rows are equal in every column (for example
    because `order` holds a unique key), which skips the copy count. Otherwise `df` is read several
    times, so persist it if it is costly. `lead` may give a number that rises with `order`: where the first
    column has few values, it tells most rows apart at once, which makes the sort quicker. `steps` may give a
    number, never NULL, that rises with `order` and has some thousand values at most; the rows are then sorted
    when `frame` is read, each time anew."""
    spark = df.sparkSession
    cols = df.columns
    keys = list(order) + [c for c in cols if c not in order]
    sort = [] if lead is None else [lead.asc_nulls_first()]
    sort += [F.col(c).asc_nulls_first() for c in keys]
    if steps is not None:
        numbered = _number_by_steps(df, steps, sort, id_col, start_after)
        if numbered is not None:
            return numbered
    if distinct_rows or not may_crowd(df, chunk):
        ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    else:
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        last_chunk = F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("long")
        grouped = counted.withColumn(
            "_k", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))
        ).withColumn("_m", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_k") * F.lit(chunk)))
        sort.append(F.col("_k").asc())
        ranged = grouped.drop("_n").repartitionByRange(*sort).sortWithinPartitions(*sort)
        ranged = ranged.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))))
    local = ranged.select(
        *cols,
        F.spark_partition_id().alias("_p"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_i"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sorted((r["_p"], r["_rows"]) for r in local.groupBy("_p").agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, running = [], int(start_after)
    for p, rows in sizes:
        offsets.append((int(p), running))
        running += int(rows)
    off = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_p", T.IntegerType()), T.StructField("_off", T.LongType())])
    )
    # One row per partition of the ranged rows: a size bound known before the join.
    numbered = local.join(F.broadcast(off), "_p").select(
        (F.col("_off") + F.col("_i") + F.lit(1)).alias(id_col), *cols
    )
    return NumberedRows(numbered, local, running - int(start_after))


def dense_keys(keys: DataFrame, key: str, id_col: str, start_after: int = 0) -> NumberedRows:
    """Distinct non-NULL values of `key`, numbered densely in ascending order after
    `start_after`. Repeated values and row order do not change the result."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return number_rows(distinct, [key], id_col, start_after, distinct_rows=True)
