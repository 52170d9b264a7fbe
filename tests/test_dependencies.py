"""Rules between columns against counting every set of columns. All rows are made up."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from sparkvault.plans import dependencies
from sparkvault.plans.dependencies import determining_columns


def enumerated(rows, names, one_in):
    found = {}
    for size in range(len(names)):
        for of in combinations(sorted(names), size):
            for d in set(names) - set(of):
                if any(e == d and set(s) <= set(of) for s, e in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    row = dict(zip(names, r))
                    groups[tuple(row[c] for c in of)][row[d]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if broken * one_in <= len(rows):
                    found[of, d] = broken
    return found


def test_rules_equal_enumeration(spark):
    rng = random.Random(3)
    names = ["id", "town", "Zip", "kind", "a.b"]
    rows = []
    for i in range(300):
        code = rng.randrange(12)
        rows.append((i // 2, f"t{code // 3}" if rng.random() > 0.01 else None, code if code else None, rng.choice("xyZz "), code * 7 % 5 + i % 2))
    table = spark.createDataFrame(rows, "id int, town string, Zip int, kind string, `a.b` int")
    for one_in in (100, 5, 3):
        got = determining_columns(table, one_in)
        assert {(tuple(s), d): n for s, d, n in got} == enumerated(rows, names, one_in) and len(got) > 1
    assert determining_columns(table.limit(0)) == []


def test_rules_do_not_depend_on_how_rows_are_dealt_and_move_each_row_a_few_times(spark, monkeypatch):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", "e", "f"]
    rows = [(i if i % 50 else None, i // 3, rng.randrange(40), i % 7 if i % 90 else 1, i // 3 % 11, rng.choice("xyz")) for i in range(900)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f string")
    want = enumerated(rows, names, 20)
    grouped = []
    real = dependencies._grouped_exceptions
    monkeypatch.setattr(dependencies, "_grouped_exceptions", lambda counted, *more: grouped.append(counted.agg({"n": "sum"}).first()[0]) or real(counted, *more))
    assert {(tuple(s), d): n for s, d, n in determining_columns(table, 20)} == want and len(want) > 3
    assert not grouped  # no value is frequent, so no set of columns needs a copy of the rows
    monkeypatch.setattr(dependencies, "ROWS_A_VALUE", 15)
    monkeypatch.setattr(dependencies, "ROWS_A_TASK", 200)
    assert {(tuple(s), d): n for s, d, n in determining_columns(table, 20)} == want and grouped
