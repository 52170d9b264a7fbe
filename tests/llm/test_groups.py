"""Groups of linked nodes and lookups with hot keys, against plain Python."""

import random

from sparkvault.llm.frames import hot_keys, look_up
from sparkvault.llm.groups import connected_groups


def _groups(pairs):
    label = {n: n for p in pairs if p[0] != p[1] for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_groups_of_chains_stars_and_random_links(spark):
    order = random.Random(3)
    chain = list(range(-60, 60))
    order.shuffle(chain)
    star = [(1000, n) for n in range(1001, 1700)]
    loose = [(order.randrange(2000, 2300), order.randrange(2000, 2300)) for _ in range(150)]
    pairs = list(zip(chain, chain[1:])) + star + loose + star[:5] + [(5000, 5000)]
    got = {r["node"]: r["label"] for r in connected_groups(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert got == _groups(pairs)


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([], "src long, dst long")).isEmpty()


def test_rows_of_hot_keys_find_their_values(spark):
    rows = spark.createDataFrame([(7, i) for i in range(600)] + [(i, i) for i in range(1000, 1600)], "k long, row long")
    hot = hot_keys(rows, "k")
    assert hot == [7]
    values = rows.select("k").distinct().selectExpr("k", "k * 2 as double")
    assert sorted(map(tuple, look_up(rows, values, "k", hot).select("row", "double").collect())) == \
        sorted([(i, 14) for i in range(600)] + [(i, 2 * i) for i in range(1000, 1600)])
