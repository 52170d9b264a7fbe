"""Which columns of the feeds determine which others, found in the data.

Feeds arrive without declared keys. A rule "these columns determine that one" that nearly always holds
tells what identifies an entity, and its exceptions are the rows worth a look.

Rows that agree in a set of columns agree in each of them. Rows dealt out by one column therefore serve every set
with that column: each task counts the exceptions among its own rows, and the sums over the tasks are exact. A few
values that many rows share would fill single tasks, so their rows are counted by grouping them in Spark instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("customer_feed", "product_feed", "sales_feed")
#: Column sets grouped in one pass: each copies the grouped rows once.
SETS_A_PASS = 256
#: Rows that a task gets on average, and those that it counts at a time.
ROWS_A_TASK, ROWS_AT_A_TIME = 200_000, 30_000
#: Rows with a value that more rows share are grouped in Spark.
ROWS_A_VALUE = 300_000
#: Group numbers that a task remembers.
REMEMBERED = 20_000_000
#: One row in so many is looked at first.
FIRST_LOOK = 16

Rule = tuple[int, int]  # a set of columns as a bit mask, and the dependent's number


def _grouped_exceptions(counted: DataFrame, columns: list[str], rules: list[Rule]) -> dict[Rule, int]:
    """For each rule, the rows to take away so that it always holds. `counted` has each distinct row of
    `columns` once, with its number of copies `n`."""
    found = {}
    sets = sorted({s | 1 << d for s, d in rules})
    for i in range(0, len(sets), SETS_A_PASS):
        some = sets[i : i + SETS_A_PASS]
        wanted = counted.sparkSession.createDataFrame(
            [(s | 1 << d, d) for s, d in rules if s | 1 << d in some], "columns_of int, dependent int")

        def only(mask):
            return [F.when(mask.bitwiseAND(1 << int(c[1:])) != 0, F.col(c)).alias(c) for c in columns]

        values = counted.withColumn("columns_of", F.explode(F.array(*map(F.lit, some)))).select(
            "columns_of", "n", *only(F.col("columns_of"))).groupBy("columns_of", *columns).agg(F.sum("n").alias("n"))
        # Of the rows that agree in the set, those with the most frequent dependent value may stay. A set has
        # few rules, so the join only copies each group for its dependents.
        without = F.col("columns_of").bitwiseXOR(F.call_function("shiftleft", F.lit(1), F.col("dependent")))
        of = values.join(F.broadcast(wanted), "columns_of").select("columns_of", "dependent", "n", *only(without)).groupBy(
            "columns_of", "dependent", *columns).agg((F.sum("n") - F.max("n")).alias("n")).groupBy("columns_of", "dependent").agg(F.sum("n").alias("n"))
        found |= {(r["columns_of"] ^ 1 << r["dependent"], r["dependent"]): r["n"] for r in of.collect()}
    return found


def _count_in_task(names: list[str], rules: list[Rule], dealt_by: str | None):
    """Counts the exceptions to each rule among a task's rows: (number of the rule, exceptions), and their rows as -1."""
    def count(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        values = {int(c[1:]): table[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype("int64") for c in names}
        cuts = np.arange(1, table.num_rows)
        if dealt_by:  # rows that agree in this column stay together
            key = values[int(dealt_by[1:])]
            order = np.argsort(key, kind="stable")
            values = {b: v[order] for b, v in values.items()}
            cuts = np.flatnonzero(np.diff(key[order])) + 1
        exceptions, start = np.zeros(len(rules), "int64"), 0
        while start < table.num_rows:
            later = cuts[np.searchsorted(cuts, start + ROWS_AT_A_TIME):]
            end = int(later[0]) if len(later) else table.num_rows
            rows = np.arange(end - start)
            groups = {0: (np.zeros(len(rows), "int32"), rows[-1:], np.array([len(rows)]))}

            def grouped(of: int):
                """The group of each row, a row of each group, and the groups' sizes."""
                if of not in groups:
                    if len(groups) * len(rows) > REMEMBERED:
                        for old in [g for g in groups if g]:
                            del groups[old]
                    last = of.bit_length() - 1
                    value = values[last][start:end]
                    group, _ = pd.factorize(grouped(of ^ 1 << last)[0] * np.int64(value.max() + 1) + value)
                    size = np.bincount(group)
                    member = np.empty(len(size), "int64")
                    member[group] = rows
                    groups[of] = group.astype("int32"), member, size
                return groups[of]

            for i, (s, d) in enumerate(rules):
                group, _, size = grouped(s)
                _, member, copies = grouped(s | 1 << d)
                most = np.zeros(len(size), "int64")
                np.maximum.at(most, group[member], copies)
                exceptions[i] += len(rows) - most.sum()
            start = end
        yield pa.RecordBatch.from_pydict({"rule": pa.array(range(-1, len(rules)), pa.int32()),
                                          "n": pa.array([table.num_rows, *exceptions.tolist()], pa.int64())})

    return count


def _exceptions_in_tasks(table: DataFrame, rules: list[Rule], dealt_by: str | None = None) -> tuple[int, dict[Rule, int]]:
    """The table's rows, and the exceptions to each rule within the tasks. Exceptions that only show between rows
    of different tasks are missing, so these are never too many."""
    names = sorted({f"c{b}" for s, d in rules for b in range((s | 1 << d).bit_length()) if (s | 1 << d) >> b & 1})
    counts = table.select(*names).mapInArrow(_count_in_task(names, rules, dealt_by), "rule int, n long")
    found = dict(counts.groupBy("rule").agg(F.sum("n")).collect())
    return found.get(-1, 0), {rule: found.get(i, 0) for i, rule in enumerate(rules)}


def determining_columns(table: DataFrame, one_in: int = 100) -> list[tuple[list[str], str, int]]:
    """(determinants, dependent, exceptions) for every smallest set of columns that determines another column
    in all but one in `one_in` rows. NULL equals NULL.

    More columns never make a rule worse, and more rows never take exceptions away. A share of the rows
    therefore rules out most sets for good; the others are counted over all rows, unless a part of
    them already determines the column. Only counts per set reach the driver."""
    names = sorted(table.columns)
    columns = [f"c{i}" for i in range(len(names))]
    table = table.select(*(F.col(f"`{n}`").alias(c) for n, c in zip(names, columns)))
    hashes = table.select(*(F.xxhash64(c).alias(c) for c in columns))
    rows, *distinct = hashes.agg(F.count("*"), *(F.approx_count_distinct(c) for c in columns)).first()
    if not rows:
        return []
    frequent = hashes.freqItems(columns, max(ROWS_A_VALUE / rows, 1e-4)).first() if rows > ROWS_A_VALUE else [[]] * len(names)
    tasks = rows // ROWS_A_TASK + 1
    open_sets = {d: {s for s in range(1 << len(names)) if not s >> d & 1} for d in range(len(names))}
    found: dict[Rule, int] = {}

    def judge(counts: dict[Rule, int], exact: bool) -> None:
        for (s, d), n in sorted(counts.items(), key=lambda rule: -rule[0][0].bit_count()):
            if s not in open_sets[d]:
                continue
            if n * one_in > rows:
                open_sets[d] -= {t for t in open_sets[d] if t & s == t}
            elif exact:
                found[s, d] = n
                open_sets[d] -= {t for t in open_sets[d] if t & s == s}

    def grouped(some: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
        used = [c for b, c in enumerate(columns) if any((s | 1 << d) >> b & 1 for s, d in rules)]
        return _grouped_exceptions(some.groupBy(*used).agg(F.count("*").alias("n")), used, rules)

    judge(_exceptions_in_tasks(table, [(0, d) for d in open_sets])[1], exact=False)
    constant = [(0, d) for d in open_sets if 0 in open_sets[d]]
    for rule in constant:
        judge(grouped(table, [rule]), exact=True)

    for b in sorted(range(len(names)), key=lambda b: -distinct[b]):
        def still_open() -> list[Rule]:
            return [(s, d) for d in open_sets for s in sorted(open_sets[d]) if s >> b & 1]

        if not still_open():
            continue
        value = F.xxhash64(columns[b])
        shared: Column = value.isin(frequent[b])
        dealt = F.when(shared, F.xxhash64(*columns)).otherwise(value)
        looked_at, counts = _exceptions_in_tasks(
            table.filter(F.pmod(dealt, F.lit(FIRST_LOOK)) == 0).repartition(tasks // FIRST_LOOK + 1, dealt), still_open(), columns[b])
        judge(counts, exact=False)
        likely = {rule for rule, n in counts.items() if n * one_in <= looked_at}
        while rules := still_open():
            likely &= set(rules)
            # Sets with a part that probably suffices wait until that is known.
            rules = [(s, d) for s, d in rules if not any((t, d) in likely for t in _parts(s))]
            used = sorted({c for i, c in enumerate(columns) if any((s | 1 << d) >> i & 1 for s, d in rules)})
            counted, counts = _exceptions_in_tasks(table.filter(~shared).select(*used).repartition(tasks, columns[b]), rules, columns[b])
            if counted < rows:
                more = grouped(table.filter(shared), rules)
                counts = {rule: n + more[rule] for rule, n in counts.items()}
            judge(counts, exact=True)
    smallest = {(s, d): n for (s, d), n in found.items() if not any((t, d) in found for t in _parts(s))}
    return [([names[b] for b in range(len(names)) if s >> b & 1], names[d], n) for (s, d), n in smallest.items()]


def _parts(of: int):
    """Every smaller set within a set of columns."""
    part = of
    while part:
        part = part - 1 & of
        yield part


def feed_column_dependencies(spark: SparkSession, input_dir: str, one_in: int = 100) -> DataFrame:
    """The rules between the columns of each feed, with the number of rows that break them."""
    def rules(name):
        return [(name, *rule) for rule in determining_columns(spark.read.parquet(f"{input_dir}/{name}.parquet"), one_in)]

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        found = [rule for of_feed in pool.map(rules, FEEDS) for rule in of_feed]
    return spark.createDataFrame(found, "table_name string, determinants array<string>, dependent string, exceptions bigint")
