"""Resets, clean-ups, retries and failing loads on the small input folder (all values are made up)."""

import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkvault.operators import checks
from sparkvault.plans import audit, build, history, models, sales, upkeep
from sparkvault.plans.warehouse import BatchFailed, Warehouse
from sparkvault.sources.feeds import Inputs

from tests.tiny import write_inputs


@pytest.fixture(scope="module")
def folder(spark):
    """The small inputs with a third batch, which brings the customer that an earlier sale lacked."""
    folder = write_inputs(spark)
    spark.createDataFrame([(3, datetime(2022, 4, 1, 2), "incremental")], "batch_no int, load_ts timestamp_ntz, batch_kind string").write.mode(
        "append").parquet(f"{folder}/load_batches.parquet")
    feed = spark.read.parquet(f"{folder}/customer_feed.parquet")
    late = (99, "P-99", "Oman", 1950, "<25k", "m", "Late", "Key", 3, datetime(2022, 3, 1))
    spark.createDataFrame([late], feed.schema).write.mode("append").parquet(f"{folder}/customer_feed.parquet")
    return folder


def test_retried_sales_are_stored_once_and_apart(spark, folder):
    link = build.load_link_sales(spark, folder).count()
    first = upkeep.link_with_retried_sales(spark, folder).collect()
    again = upkeep.link_with_retried_sales(spark, folder).collect()
    assert Counter(first) == Counter(again) and len({r["reject_log_id"] for r in first}) > 1
    retried = [r for r in first if r["reject_log_id"] is not None]
    columns = ("hub_customer_id", "hub_product_id", "quantity", "sale_date")
    assert Counter(tuple(r[c] for c in columns) for r in retried) == Counter(
        tuple(r[c] for c in columns) for r in audit.retry_unmatched_sales(spark, folder).collect())
    assert {r["retried_batch"] for r in retried} == {2, 3}
    assert build.load_link_sales(spark, folder).count() == link == len(first) - len(retried)


def test_a_reset_warehouse_reloads_the_same_rows(spark, folder):
    rows = upkeep.reset_and_reload_warehouse(spark, folder).collect()
    assert all(r["same_rows"] and r["rows_after_reset"] == 0 for r in rows) and any(r["rows_before"] for r in rows)


def test_only_attempts_of_this_process_are_deleted(spark, folder):
    shared = build.shared_warehouse(spark, folder)
    other = Warehouse(spark, shared.root)
    with pytest.raises(RuntimeError):
        upkeep.reset(other)
    assert other.published() == shared.published()


def test_clean_up_removes_what_a_stopped_batch_wrote(spark, folder):
    got = {r["table_name"]: r for r in upkeep.discard_unpublished_attempts(spark, folder).collect()}
    added = {(r["batch_no"], r["table_name"]): r["rows_added"] for r in build.load_all_batches(spark, folder).collect()}
    for table, row in got.items():
        assert row["removed_rows"] == added[3, table]
        assert row["rows_after"] == sum(n for (b, t), n in added.items() if t == table and b < 3)


def test_quarters_develop_to_the_whole_link(spark, folder):
    rows = sales.sales_quarter_development(spark, folder).collect()
    assert sum(r["added_rows"] for r in rows) == sum(r["total_rows"] for r in rows if r["batch_no"] == 3) == build.load_link_sales(spark, folder).count()


def test_products_held_together_equal_brute_force(spark, folder):
    products = {r["hub_product_id"]: r["product_id"] for r in build.load_hub_product(spark, folder).collect()}
    held = {}
    for r in build.load_link_sales(spark, folder).collect():
        held.setdefault(r["hub_customer_id"], set()).add(products[r["hub_product_id"]])
    pairs = Counter((a, b) for own in held.values() for a in own for b in own if a < b)
    got = sales.products_held_together(spark, folder).collect()
    assert {(r["product_a"], r["product_b"]): r["customers_both"] for r in got} == dict(pairs)


def test_pairs_keep_to_their_share_of_customers_and_know_all_holders(spark, monkeypatch):
    """Made-up sales: one customer holds every product, some sales repeat, and many products tie in their holders."""
    folder = write_inputs(spark)
    products = [(p, "Acme", 1, "m", "Pet", "Basic", 1, datetime(2021, 9, 1)) for p in range(101, 113)]
    held = {(c, p) for c, step in ((10, 1), (20, 2), (30, 3), (40, 5)) for p in range(101, 113, step)}
    rows = [(100 + i, c, p, 1, datetime(2021, 8, 1), 1, datetime(2021, 9, 1)) for i, (c, p) in enumerate(sorted(held) + sorted(held)[:9])]
    for name, table in (("product_feed", products), ("sales_feed", rows)):
        feed = spark.read.parquet(f"{folder}/{name}.parquet")
        new = spark.createDataFrame(table, [f.name for f in feed.schema])
        new.select(*[F.col(f.name).cast(f.dataType) for f in feed.schema]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    names = {r["hub_product_id"]: r["product_id"] for r in build.load_hub_product(spark, folder).collect()}
    own = {}
    for r in build.load_link_sales(spark, folder).collect():
        own.setdefault(r["hub_customer_id"], set()).add(names[r["hub_product_id"]])
    n, holders = len(own), Counter(p for x in own.values() for p in x)
    both = Counter((a, b) for x in own.values() for a in x for b in x if a < b)
    monkeypatch.setattr(sales, "CUSTOMERS_A_TASK", 1)
    for one_in in (2, 1000):
        expected = {(a, b, k, holders[a], holders[b], k * n / (holders[a] * holders[b])) for (a, b), k in both.items() if one_in * k >= n}
        got = [tuple(r) for r in sales.products_held_together(spark, folder, one_in).collect()]
        assert len(got) == len(expected) > 1 and set(got) == expected


def test_every_sale_quarter_has_consecutive_versions(spark, folder):
    numbers = {}
    for r in history.customer_history_as_of_sale_window(spark, folder).select("customer_id", "sale_quarter", "version_no").collect():
        numbers.setdefault((r["customer_id"], r["sale_quarter"]), []).append(r["version_no"])
    assert numbers and all(sorted(n) == list(range(min(n), max(n) + 1)) for n in numbers.values())


def test_a_planted_null_is_reported(spark, folder):
    tables = build._check_tables(spark, folder)
    assert checks.check_not_null(tables).count() == 0
    hub = tables["hub_customer"]
    broken = spark.createDataFrame([hub.first().asDict() | {"customer_id": None}], hub.schema.fromJson(
        {"type": "struct", "fields": [f.jsonValue() | {"nullable": True} for f in hub.schema.fields]}))
    assert checks.check_not_null(tables | {"hub_customer": hub.unionByName(broken)}).count() == 1


@pytest.mark.parametrize("lines, code", [
    ([("sales_001.csv", 2, "77,555,100,1,2021-01-01")], 2), ([("customers_001.csv", n, "bad") for n in range(2, 13)], 99),
], ids=["sale without a customer", "eleven malformed lines"])
def test_an_initial_load_that_must_fail(spark, lines, code):
    folder = write_inputs(spark)
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("append").parquet(f"{folder}/landing_lines.parquet")
    wh = Warehouse(spark, f"{spark.conf.get('spark.checkpoint.dir')}/failing-{uuid.uuid4().hex[:8]}")
    failure = build.build(wh, Inputs(spark, folder))
    assert isinstance(failure, BatchFailed) and failure.code == code and not wh.published()
    kept = spark.read.parquet(wh.path(build.MALFORMED))
    assert {(r["file_name"], r["line_no"]) for r in kept.collect()} >= {x[:2] for x in lines if x[2] == "bad"} | {("customers_000.csv", 5)}


def test_scores_are_judged_by_later_sales(spark, folder):
    judged = models.purchase_propensity_backtest(spark, folder)
    rows = {r["customer_id"]: r for r in judged.collect()}
    hub = build.load_hub_customer(spark, folder).filter("load_date < '2022-04-01'")
    assert set(rows) == {r["customer_id"] for r in hub.collect()}
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and not any(r["bought"] for r in rows.values())
    known = spark.createDataFrame([(0.1, False), (0.4, True), (0.4, False), (0.9, True)], "score double, bought boolean")
    assert models.ranking_quality(known) == 0.875 and models.ranking_quality(judged) is None


def _fresh(spark, folder, purpose):
    wh = Warehouse(spark, build.scratch_root(spark, folder, purpose))
    build.build(wh, Inputs(spark, folder))
    return wh


def test_a_withdrawn_batch_leaves_no_trace(spark, folder):
    inputs, k = Inputs(spark, folder), 2
    wh = _fresh(spark, folder, "withdrawn")
    never = Warehouse(spark, build.scratch_root(spark, folder, "never"))
    build.build(never, inputs.without({k}))
    full = upkeep._content(wh)
    pinned = Warehouse(spark, wh.root).pin()
    upkeep.withdraw(wh, inputs, k)
    assert upkeep._content(wh) == upkeep._content(never) != full
    assert upkeep._content(pinned) == full  # a report that was running still reads one state
    state = wh.published()
    upkeep.withdraw(wh, inputs, k)
    assert build.build(wh, inputs) is None and wh.published() == state


def test_a_withdrawal_that_stops_changes_nothing(spark, folder, monkeypatch):
    inputs = Inputs(spark, folder)
    wh = _fresh(spark, folder, "stopped")
    full = upkeep._content(wh)
    with monkeypatch.context() as patched:
        patched.setattr(wh, "append_log", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            upkeep.withdraw(wh, inputs, 2)
    assert upkeep._content(wh) == full
    upkeep.withdraw(wh, inputs, 1)
    never = Warehouse(spark, build.scratch_root(spark, folder, "never"))
    build.build(never, inputs.without({1}))
    assert upkeep._content(wh) == upkeep._content(never)


def test_withdrawn_rows_per_batch(spark, folder):
    rows = {(r["batch_no"], r["table_name"]): r for r in upkeep.withdraw_batch(spark, folder, k=1).collect()}
    assert len(rows) == 4 * 7
    assert all(r["rows_before"] == r["rows_after"] for (b, _), r in rows.items() if b < 1)
    assert not any(r["rows_after"] for (b, _), r in rows.items() if b == 1) and rows[1, "sat_customer"]["rows_before"]


def test_only_expired_customers_are_erased(spark, folder):
    inputs, months = Inputs(spark, folder), 4
    wh = _fresh(spark, folder, "erased")
    before = {r["sat_customer_id"]: r.asDict() for r in wh.view("sat_customer").collect()}
    numbers = {r["customer_id"]: r["hub_customer_id"] for r in wh.view("hub_customer").collect()}
    latest = {}
    for r in wh.view("link_sales").collect():
        latest.setdefault(r["hub_customer_id"], []).append(r["sale_date"])
    for r in wh.view("unmatched_sales_log").collect():
        latest.setdefault(numbers.get(r["customer_id"]), []).append(r["sale_date"])
    limit = datetime(2021, 12, 1, 2)  # the last load was on 1 April 2022
    expired = {c for c, dates in latest.items() if max(dates) < limit}
    for r in before.values():
        if r["hub_customer_id"] in expired:
            r |= {"hub_personal_id": f"erased-{r['hub_customer_id']}", "hub_first_name": None, "hub_last_name": None, "hub_year_of_birth": None}
    assert upkeep.erase_expired(wh, inputs, months) == []
    after = {r["sat_customer_id"]: r.asDict() for r in wh.view("sat_customer").collect()}
    assert after == before and {r["hub_customer_id"] in expired for r in after.values()} == {True, False}
    state = wh.log().count()
    assert upkeep.erase_expired(wh, inputs, months) == [] and wh.log().count() == state
    files = spark.read.parquet(wh.path("sat_customer"))
    assert files.count() == len(after)  # no older copy is left
    upkeep.discard_unpublished(wh)
    assert wh.view("sat_customer").count() == len(after)


def test_copies_of_other_processes_are_named(spark, folder):
    wh = _fresh(spark, folder, "foreign")
    assert upkeep.erase_expired(Warehouse(spark, wh.root), Inputs(spark, folder), 4)
