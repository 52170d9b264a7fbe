"""Approximate jobs against exact answers computed by DuckDB, within their stated error."""

import math
import os

import duckdb
import pytest

from sparkvault.plans import approx, build


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_feed AS SELECT * FROM read_parquet('{folder}/sales_feed.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_customers_within_error(spark, sf):
    exact = dict(_duck(sf, "SELECT product_id, count(DISTINCT customer_id) FROM sales_feed "
                           "WHERE product_id IS NOT NULL GROUP BY 1"))
    got = {r["product_id"]: r["approx_customers"] for r in approx.approx_distinct_customers_per_product(spark, sf).collect()}
    assert set(got) == set(exact)
    errors = []
    for pid, n in exact.items():
        if n < 100:
            assert got[pid] == n
        else:
            errors.append(abs(got[pid] - n) / n)
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_quantiles_within_rank_error(spark, sf):
    wh = build.shared_warehouse(spark, sf)
    by_range = {}
    for r in wh.view("link_sales").select("sale_range", "quantity").collect():
        by_range.setdefault(r["sale_range"], []).append(r["quantity"])
    for r in approx.approx_quantity_quantiles(spark, sf).collect():
        values = by_range[r["sale_range"]]
        n = len(values)
        assert r["quantity_value"] in values
        # Quantities repeat a lot, so the rank of a value is a range: rows below it up to rows at
        # or below it. That range must reach within 1% of p*n.
        below = sum(v < r["quantity_value"] for v in values)
        at_or_below = sum(v <= r["quantity_value"] for v in values)
        assert below <= r["p"] * n + 0.01 * n and at_or_below >= r["p"] * n - 0.01 * n


def test_heavy_products_and_sample_size(spark, sf):
    total = _duck(sf, "SELECT count(*) FROM sales_feed WHERE product_id IS NOT NULL")[0][0]
    counts = dict(_duck(sf, "SELECT product_id, count(*) FROM sales_feed WHERE product_id IS NOT NULL GROUP BY 1"))
    got = {r["product_id"]: r["estimated_rows"] for r in approx.approx_heavy_products(spark, sf).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)
    assert 39001 in got
    wh = build.shared_warehouse(spark, sf)
    sizes = dict((r["sale_range"], r["count"]) for r in wh.view("link_sales").groupBy("sale_range").count().collect())
    sample = approx.sample_link_by_range(spark, sf, 0.01, 11)
    drawn = dict((r["sale_range"], r["count"]) for r in sample.groupBy("sale_range").count().collect())
    for rng, n in sizes.items():
        assert abs(drawn.get(rng, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
