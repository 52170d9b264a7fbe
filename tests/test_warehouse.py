"""End-to-end loads over a small input folder built by the test (all values are made up)."""

import uuid

import pytest
from pyspark.sql import functions as F

from sparkvault.model import CUSTOMER_SAT, INCREMENTAL_BATCH, REPLAY_SKIPPED
from sparkvault.plans.build import build
from sparkvault.plans.history import collapsed_staged, satellite_history
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs

from tests.tiny import CAL


def fresh(spark):
    return Warehouse(spark, f"{spark.conf.get('spark.checkpoint.dir')}/wh-{uuid.uuid4().hex[:8]}")


def snapshot(wh):
    out = {}
    for t in ("hub_customer", "hub_product", "sat_customer", "sat_product", "link_sales", "unmatched_sales_log"):
        df = wh.view(t)
        cols = [c for c in df.columns if c != "batch_id"]
        out[t] = sorted(tuple(r) for r in df.select(*cols).collect())
    return out


@pytest.fixture(scope="module")
def loaded(spark, inputs_dir):
    wh = fresh(spark)
    assert build(wh, Inputs(spark, inputs_dir)) is None
    return wh


def test_hubs_get_dense_keys_in_batch_order(loaded):
    hub = sorted((r["customer_id"], r["hub_customer_id"]) for r in loaded.view("hub_customer").collect())
    assert hub == [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)]
    prod = sorted((r["product_id"], r["hub_product_id"]) for r in loaded.view("hub_product").collect())
    assert prod == [(100, 1), (200, 2), (300, 3)]


def test_satellite_versions_follow_the_change_rule(loaded):
    rows = loaded.view("sat_customer").collect()
    by_id = {r["sat_customer_id"]: r for r in rows}
    # batch 1: hub 1 changed income, hub 4 new; the blank after Chile alone is untracked.
    # batch 2: hub 1 reverts, hub 2 'Bob' -> 'BOB ' changes, hub 3 to NULL does not, hub 5 new.
    assert sorted((i, r["hub_customer_id"]) for i, r in by_id.items()) == [
        (1, 1), (2, 2), (3, 3), (4, 1), (5, 4), (6, 1), (7, 2), (8, 5)]
    current = {r["hub_customer_id"]: r["sat_customer_id"] for r in rows if r["is_current"]}
    assert current == {1: 6, 2: 7, 3: 3, 4: 5, 5: 8}
    assert by_id[1]["effective_to"] == CAL[1][1] and by_id[4]["effective_to"] == CAL[2][1]
    assert by_id[6]["hub_income_range"] == "<25k" and by_id[2]["hub_country"] == "Chile"
    products = sorted((r["sat_product_id"], r["hub_product_id"], r["hub_product_category"])
                      for r in loaded.view("sat_product").collect())
    assert products == [(1, 1, "Motor"), (2, 2, "Health"), (3, 1, "motor"), (4, 3, "Life")]


def test_link_and_rejects(loaded):
    link = sorted((r["sales_link_id"], r["hub_customer_id"], r["hub_product_id"], str(r["quantity"]))
                  for r in loaded.view("link_sales").collect())
    assert link == [(1, 1, 1, "2.00"), (2, 2, 2, "1.50"), (3, 2, 2, "1.50"),
                    (4, 1, 1, "1.00"), (5, 4, 3, "2.00"), (6, 1, 1, "1.00"), (7, 5, 2, "5.00")]
    rejects = sorted((r["log_id"], r["reason"], r["customer_id"]) for r in loaded.view("unmatched_sales_log").collect())
    assert rejects == [(1, "Missing customer_id", None), (2, "Missing customer_id", 50),
                       (3, "Missing customer_id", 99), (4, "Missing product_id", None)]
    quarantine = sorted((r["batch_no"], r["source"], r["reason"]) for r in loaded.view("quarantine").collect())
    assert quarantine == [(1, "customer", "missing business key"), (1, "sale", "missing quantity")]


def test_link_is_stored_by_date_range(loaded):
    plan = loaded.view("link_sales").filter(F.col("sale_range") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_range" in plan


def test_fold_rebuild_equals_the_batch_loads(spark, inputs_dir, loaded):
    staged = collapsed_staged(loaded, Inputs(spark, inputs_dir), CUSTOMER_SAT, with_initial=True)
    rebuilt = sorted((r["hub_customer_id"], r["effective_from"], r["hub_income_range"], r["hub_first_name"])
                     for r in satellite_history(staged, CUSTOMER_SAT, "exact").collect())
    loaded_rows = sorted((r["hub_customer_id"], r["effective_from"], r["hub_income_range"], r["hub_first_name"])
                         for r in loaded.view("sat_customer").collect())
    assert rebuilt == loaded_rows
    null_safe = satellite_history(staged, CUSTOMER_SAT, "null_safe").count()
    case_blind = satellite_history(staged, CUSTOMER_SAT, "case_blind").count()
    assert (null_safe, case_blind) == (len(loaded_rows) + 1, len(loaded_rows) - 1)


def test_replay_changes_nothing(spark, inputs_dir, loaded):
    from sparkvault.plans.warehouse import run_batch
    from sparkvault.sources.feeds import staged_batch

    before = snapshot(loaded)
    inputs = Inputs(spark, inputs_dir)
    assert run_batch(loaded, staged_batch(inputs, 1), CAL[1][1]) is None
    assert snapshot(loaded) == before
    assert loaded.log().filter(F.col("process_name") == REPLAY_SKIPPED).count() >= 1


def test_failed_batch_publishes_nothing_and_retry_matches(spark, inputs_dir, loaded):
    inputs = Inputs(spark, inputs_dir)
    wh = fresh(spark)
    assert build(wh, inputs, through=0) is None
    before = snapshot(wh)
    failure = build(wh, inputs, through=1, fault_at=1)
    assert failure is not None and failure.code == 1
    assert snapshot(wh) == before and sorted(wh.published()) == [0]
    last = wh.log().filter(F.col("batch_no") == 1).orderBy("step_no").collect()
    assert last[-1]["process_name"] == INCREMENTAL_BATCH and last[-1]["error_code"] == 1
    assert build(wh, inputs) is None
    assert snapshot(wh) == snapshot(loaded)


def test_batch_at_a_time_equals_the_catch_up_pass(spark, inputs_dir, loaded):
    wh = fresh(spark)
    assert build(wh, Inputs(spark, inputs_dir), one_at_a_time=True) is None
    assert snapshot(wh) == snapshot(loaded)
    assert sorted(wh.published()) == [0, 1, 2]


def test_resume_after_stop_equals_an_uninterrupted_run(spark, inputs_dir, loaded):
    from sparkvault.plans.warehouse import LoadInterrupted

    inputs = Inputs(spark, inputs_dir)
    wh = fresh(spark)
    with pytest.raises(LoadInterrupted):
        build(wh, inputs, stop_at=2)
    assert sorted(wh.published()) == [0, 1]
    assert build(wh, inputs) is None
    assert snapshot(wh) == snapshot(loaded)


def test_checks_pass_on_a_loaded_warehouse(loaded):
    from sparkvault.operators import checks

    tables = {t: loaded.view(t) for t in ("hub_customer", "hub_product", "sat_customer", "sat_product",
                                          "link_sales", "unmatched_sales_log")}
    result = checks.validate(tables).collect()
    assert len(result) == 24 and all(r["passed"] for r in result)


def test_each_check_reports_only_its_own_violation(spark, loaded):
    from sparkvault.operators import checks

    tables = {t: loaded.view(t) for t in ("hub_customer", "hub_product", "sat_customer", "sat_product",
                                          "link_sales", "unmatched_sales_log")}
    hub = tables["hub_customer"]
    tables["hub_customer"] = hub.unionByName(hub.filter("customer_id = 10").withColumn("hub_customer_id", F.lit(99).cast("long")))
    sat = tables["sat_customer"]
    odd = sat.filter("sat_customer_id = 1").withColumns({
        "sat_customer_id": F.lit(500).cast("long"), "hub_customer_id": F.lit(777).cast("long"),
        "hub_country": F.lit("x" * 51),
    })
    tables["sat_customer"] = sat.unionByName(odd)
    unique = checks.check_unique(tables).collect()
    assert [(r["table_name"], r["columns"], r["key_value"]) for r in unique] == [("hub_customer", "customer_id", "10")]
    fk = checks.check_foreign_keys(tables).collect()
    assert [(r["table_name"], r["key_value"]) for r in fk] == [("sat_customer", 777)]
    domains = checks.check_column_domains(tables).collect()
    assert [(r["table_name"], r["column_name"], r["bad_rows"]) for r in domains] == [("sat_customer", "hub_country", 1)]
    assert checks.check_not_null(tables).count() == 0


def test_session_time_zone_does_not_shift_load_times(spark, inputs_dir, loaded):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wh = fresh(spark)
        assert build(wh, Inputs(spark, inputs_dir)) is None
        assert snapshot(wh) == snapshot(loaded)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
