import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkvault.operators.keys import dense_keys, number_rows


def _expected(df, order, start):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns if c in order],
                       *[F.col(c).asc_nulls_first() for c in df.columns if c not in order])
    return Counter(tuple(r) for r in df.select(*df.columns, (F.row_number().over(w) + start).alias("id")).collect())


def test_number_rows_matches_a_global_row_number(spark):
    random.seed(7)
    rows = [(random.choice([None, 1, 2, 3, 5, 5, 5, 5]), random.choice([None, "x", "y"])) for _ in range(2000)]
    rows += [(9, "copy")] * 300  # a large group of identical rows
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    nr = number_rows(df, ["a"], "id", start_after=40, chunk=17)
    got = Counter(tuple(r) for r in nr.frame.select("a", "b", "id").collect())
    nr.release()
    assert nr.count == len(rows)
    assert got == _expected(df, ["a"], 40)


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(i % 97, i % 13) for i in range(1500)]
    one = spark.createDataFrame(rows, "a int, b int").coalesce(1)
    seven = spark.createDataFrame(rows, "a int, b int").repartition(7)
    a = number_rows(one, ["b", "a"], "id")
    b = number_rows(seven, ["b", "a"], "id")
    assert sorted(map(tuple, a.frame.collect())) == sorted(map(tuple, b.frame.collect()))


def test_dense_keys_skip_nulls_and_repeats(spark):
    df = spark.createDataFrame([(30,), (10,), (None,), (20,), (10,)], "k long")
    got = sorted(tuple(r) for r in dense_keys(df, "k", "id", 100).frame.collect())
    assert got == [(101, 10), (102, 20), (103, 30)]


def test_copies_are_counted_only_where_they_crowd(spark):
    from sparkvault.operators.keys import may_crowd

    alike = spark.range(3000).selectExpr("id % 1500 AS a", "'x' AS b")
    hot = alike.unionByName(spark.range(500).selectExpr("7L AS a", "'x' AS b"))
    assert not may_crowd(alike, chunk=100) and may_crowd(hot, chunk=100)
    for df in (alike, hot):
        nr = number_rows(df, ["a"], "id", chunk=100, lead=F.col("a") * 2)
        rows = nr.frame.orderBy("id").collect()
        assert [r["id"] for r in rows] == list(range(1, df.count() + 1))
        assert [r["a"] for r in rows] == sorted(r["a"] for r in df.collect())
        assert ("_copy" in nr.frame._jdf.queryExecution().toString()) == (df is hot)
        nr.release()


def test_rows_counted_by_steps_are_numbered_without_keeping_them(spark):
    from sparkvault.operators.keys import ranges_of

    assert ranges_of([(7, 3), (2, 4), (5, 2)], 6) == [(2, 0, 0), (5, 0, 0), (7, 1, 6)]
    assert ranges_of([(1, 9)], 6) is None
    even = spark.range(120_000).selectExpr("id * 7919 % 30000 AS a", "id % 11 AS b")
    hot = spark.range(120_000).selectExpr("if(id % 3 = 0, id % 30000, 9) AS a", "id % 11 AS b")
    for df, kept in ((even, False), (hot, True)):
        nr = number_rows(df, ["a", "b"], "id", start_after=5, steps=F.shiftright("a", 8))
        rows = [tuple(r) for r in nr.frame.orderBy("id").select("a", "b", "id").collect()]
        assert [r[2] for r in rows] == list(range(6, 120_006)) and nr.count == 120_000
        assert [r[:2] for r in rows] == sorted(tuple(r) for r in df.collect())
        assert ("InMemoryTableScan" in nr.frame._jdf.queryExecution().executedPlan().toString()) == kept
        nr.release()
