"""Reports over the warehouse built from the small test inputs, against hand-traced or
brute-force results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkvault.plans import approx, audit, build, history, models, sales


@pytest.fixture(scope="module")
def wh(spark, inputs_dir):
    return build.shared_warehouse(spark, inputs_dir)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_link_range_counts_include_empty_ranges(spark, inputs_dir, wh):
    got = rows(sales.link_range_counts(spark, inputs_dir), "sale_range", "link_rows", "total_quantity")
    assert got == [(1, 7, Decimal("14.00")), (2, 0, Decimal("0.00")), (3, 0, Decimal("0.00")), (4, 0, Decimal("0.00"))]


def test_customer_sales_totals_cover_customers_without_sales(spark, inputs_dir, wh):
    got = {r["customer_id"]: r for r in sales.customer_sales_totals(spark, inputs_dir).collect()}
    assert set(got) == {10, 20, 30, 40, 50}
    assert (got[10]["link_rows"], got[10]["total_quantity"], got[10]["distinct_products"]) == (3, Decimal("4.00"), 1)
    assert (got[30]["link_rows"], got[30]["total_quantity"], got[30]["first_sale"]) == (0, Decimal("0.00"), None)
    assert got[10]["current_income_range"] == "<25k"


def test_sales_take_the_versions_in_force_at_the_sale_date(spark, inputs_dir, wh):
    got = {r["sales_link_id"]: r for r in history.sales_with_customer_as_of(spark, inputs_dir).collect()}
    # All sales predate the first load, so each takes the earliest version of its customer.
    assert got[4]["income_range"] == "<25k" and got[1]["product_category"] == "Motor"
    assert got[7]["income_range"] is None and got[7]["country"] == "Cuba"
    assert len(got) == 7


def test_version_history_and_as_of(spark, inputs_dir, wh):
    hist = history.customer_version_history(spark, inputs_dir).filter("customer_id = 10").orderBy("version_no").collect()
    assert [r["income_range"] for r in hist] == ["<25k", "25k-50k", "<25k"]
    assert [r["is_current"] for r in hist] == [False, False, True]
    assert hist[0]["effective_to"] == hist[1]["effective_from"]
    as_of = {r["customer_id"]: r["income_range"]
             for r in history.customers_as_of(spark, inputs_dir, datetime(2021, 11, 1)).collect()}
    assert as_of == {10: "25k-50k", 20: ">100k", 30: "50k-75k", 40: "<25k"}


def test_detect_changes_and_untracked(spark, inputs_dir, wh):
    got = {(r["batch_no"], r["customer_id"]): (r["outcome"], r["changed_columns"])
           for r in history.detect_customer_changes(spark, inputs_dir).collect()}
    assert got[(1, 10)] == ("changed", "income_range") and got[(1, 40)] == ("new", "")
    assert got[(1, 20)] == ("unchanged", "") and got[(2, 30)] == ("unchanged", "")
    assert got[(2, 20)] == ("changed", "first_name")
    dropped = rows(history.untracked_changes_dropped(spark, inputs_dir), "entity", "batch_no", "business_key",
                   "column_name", "old_value", "new_value")
    assert ("customer", 1, 20, "country", "Chile", "Chile ") in dropped
    assert ("customer", 2, 30, "last_name", "Lu", None) in dropped
    assert ("product", 2, 200, "premium", "500", "900") in dropped


def test_expired_versions_have_successors(spark, inputs_dir, wh):
    got = rows(history.expire_changed_versions(spark, inputs_dir), "entity", "closed_sat_id", "batch_no", "successor_sat_id")
    assert got == [("customer", 1, 1, 4), ("customer", 2, 2, 7), ("customer", 4, 2, 6), ("product", 1, 1, 3)]


def test_rollup_levels_sum_to_the_same_totals(spark, inputs_dir, wh):
    df = sales.sales_rollup_range_category(spark, inputs_dir)
    totals = {lvl: sum(r["link_rows"] for r in df.filter(F.col("level") == lvl).collect()) for lvl in (0, 1, 2)}
    assert totals == {0: 7, 1: 7, 2: 7}


def test_reject_reports(spark, inputs_dir, wh):
    summary = rows(audit.reject_summary(spark, inputs_dir), "batch_no", "reason", "reject_rows", "null_key_rows")
    assert summary == [(1, "Missing customer_id", 3, 1), (1, "Missing product_id", 1, 1)]
    late = Counter((r["reason"], r["rejected_batch"], r["resolved_batch"], r["reject_rows"])
                   for r in audit.late_arriving_keys(spark, inputs_dir).collect())
    assert late == Counter([("Missing customer_id", 1, 2, 1), ("Missing customer_id", 1, None, 2),
                            ("Missing product_id", 1, None, 1)])
    recon = {r["batch_no"]: r for r in audit.load_reconciliation(spark, inputs_dir).collect()}
    assert recon[1]["balanced"] and recon[2]["balanced"] and recon[1]["missing_both"] == 1
    retried = rows(audit.retry_unmatched_sales(spark, inputs_dir), "hub_customer_id", "hub_product_id", "quantity")
    assert retried == [(5, 2, Decimal("5.00"))]


def test_quantity_medians_are_exact(spark):
    df = spark.createDataFrame([(1, Decimal(v)) for v in ("1", "3", "2", "10")] + [(2, Decimal("5"))] * 3,
                               "k int, q decimal(10,2)")
    got = {r["k"]: r["median"] for r in models.exact_medians(df, "k", "q").collect()}
    assert got == {1: Decimal("2.500"), 2: Decimal("5.000")}


def test_entity_resolution_is_transitive(spark):
    # Made-up customers: 1-2 share a personal id, 2-3 share name, birth year and country.
    versions = spark.createDataFrame([
        (1, "AB-12", "Ann", "Berg", 1980, "Norway"),
        (2, "ab 12", "Anna", "Lund", 1970, "Peru"),
        (3, "ZZ-99", " anna", "LUND", 1970, "peru "),
        (4, "QQ-11", "Ann", "Berg", 1981, "Norway"),
    ], "customer_id long, personal_id string, first_name string, last_name string, year_of_birth int, country string")
    keys = models.match_keys(versions)
    anchors = keys.groupBy("match_key").agg(F.min("customer_id").alias("dst"))
    edges = keys.join(anchors, "match_key").select(F.col("customer_id").alias("src"), "dst")
    labels = {r["node"]: r["label"] for r in models.connected_groups(edges).collect()}
    assert labels.get(1) == labels.get(2) == labels.get(3) == 1
    assert labels.get(4, 4) == 4


def test_sample_is_reproducible_and_quantiles_occur(spark, inputs_dir, wh):
    a = rows(approx.sample_link_by_range(spark, inputs_dir, 0.5, 7), "sales_link_id")
    b = rows(approx.sample_link_by_range(spark, inputs_dir, 0.5, 7), "sales_link_id")
    assert a == b
    link_q = Counter(r["quantity"] for r in wh.view("link_sales").collect())
    for r in approx.approx_quantity_quantiles(spark, inputs_dir).collect():
        assert r["quantity_value"] in link_q


def test_connected_groups_follow_a_long_chain(spark):
    # A path 0-1-2-...-199 whose smallest id sits at one end.
    edges = spark.createDataFrame([(i, i + 1) for i in range(199)], "src long, dst long")
    labels = {r["node"]: r["label"] for r in models.connected_groups(edges).collect()}
    assert len(labels) == 200 and set(labels.values()) == {0}
