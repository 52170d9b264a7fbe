"""Purchase orders, forecasts, change points and stored customer summaries against exhaustive computation."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvault.plans import trends
from sparkvault.plans.build import shared_warehouse
from sparkvault.sources.feeds import Inputs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(5)
    series = [rng.poisson(rng.choice([1, 6, 12], 3).repeat(3)) for _ in range(40)]
    series += [np.zeros(7, int), np.ones(1, int), np.array([0, 1] * 4), np.array([5, 5, 5, 9, 9, 9]), np.array([3])]

    def cost(x, cuts):
        price = log(len(x)) * np.mean(np.diff(x) ** 2) if len(x) > 1 else 0
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in pairwise([0, *cuts, len(x)])) + price * len(cuts)

    for x in series:
        ways = [c for k in range(len(x)) for c in combinations(range(1, len(x)), k)]
        least = min(cost(x, c) for c in ways)
        best = min((c for c in ways if cost(x, c) <= least + 1e-7), key=lambda c: (len(c), c))
        assert trends.cut_series(x) == list(best)


def test_change_points_carry_the_levels_around_them(spark, folder):
    wh = shared_warehouse(spark, folder)
    rows = trends.product_sales_change_points(spark, folder).collect()
    hot = max(Counter(r["product_id"] for r in rows).items(), key=lambda i: i[1])[0]
    weeks = Counter(r[0] for r in wh.view("link_sales").join(wh.view("hub_product"), "hub_product_id").filter(F.col("product_id") == hot).select(
        F.to_date(F.date_trunc("week", "sale_date"))).collect())
    cuts = sorted((r for r in rows if r["product_id"] == hot), key=lambda r: r["week_start"])
    edges = [min(weeks), *(r["week_start"] for r in cuts)]
    for start, cut in zip(edges, cuts):
        sold = sum(n for w, n in weeks.items() if start <= w < cut["week_start"])
        assert cut["level_before"] == pytest.approx(sold / ((cut["week_start"] - start).days / 7))


def test_forecast_follows_past_growth_and_its_band_holds(spark, folder):
    added, first, last = trends.added_by_quarter(shared_warehouse(spark, folder), Inputs(spark, folder))
    cells = {(r["quarter"], r["loaded"]): float(r["quantity"]) for r in added.collect()}
    quarters = {q for q, _ in cells}

    def volume(q, age):
        return sum(v for (quarter, loaded), v in cells.items() if quarter == q and loaded <= q + age)

    def growth(age, until):
        seen = [q for q in quarters if max(1, first - q) <= age and age + 1 <= until - q]
        return sum(volume(q, age + 1) for q in seen) / sum(volume(q, age) for q in seen) if seen else 1

    held = []
    for until in (*range(last - 9, last - 5), last):
        for r in trends.forecast_volumes(added, first, until).collect():
            expected = volume(r["quarter"], until - r["quarter"])
            for age in range(max(0, until - r["quarter"]), until - min(quarters) + 1):
                expected *= growth(age, until)
            assert r["expected"] == pytest.approx(expected) and r["low"] <= r["expected"] <= r["high"]
            if until < last and until - 5 < r["quarter"] < until:  # by now all but complete
                held.append(r["low"] <= volume(r["quarter"], last - r["quarter"]) <= r["high"])
    assert len(held) == 16 and np.mean(held) >= 0.75


def test_distinct_customers_of_spans_come_from_stored_summaries(spark, folder):
    wh, inputs = shared_warehouse(spark, folder), Inputs(spark, folder)
    got = {(r["from_batch"], r["to_batch"], r["all_categories"], r["product_category"]): r["approx_customers"]
           for r in trends.distinct_customers_any_period(spark, folder).collect()}
    calendar = inputs.calendar()
    versions = defaultdict(list)
    for v in wh.view("sat_product").collect():
        versions[v["hub_product_id"]].append(v)
    sold = defaultdict(set)
    for r in wh.stored("link_sales").select("batch_id", "hub_product_id", "hub_customer_id").distinct().collect():
        at = calendar[r["batch_id"]]
        category = next(v["hub_product_category"] for v in versions[r["hub_product_id"]] if v["effective_from"] <= at < v["effective_to"])
        sold[r["batch_id"], False, category].add(r["hub_customer_id"])
        sold[r["batch_id"], True, None].add(r["hub_customer_id"])
    want = defaultdict(set)
    for (batch, *group), customers in sold.items():
        for start in calendar:
            for end in calendar:
                if start <= batch <= end:
                    want[start, end, *group] |= customers
    assert got.keys() == want.keys()
    assert all(n == len(want[k]) if len(want[k]) < 100 else abs(n / len(want[k]) - 1) < 0.05 for k, n in got.items())
    stored = {f for f in trends.customer_sketches(wh, inputs).inputFiles()}
    trends.distinct_customers_any_period(spark, folder).count()
    assert {f for f in trends.customer_sketches(wh, inputs).inputFiles()} == stored
