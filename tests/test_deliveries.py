"""Deliveries that arrive late, in pieces or with a gap in the calendar (all values are made up)."""

import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from sparkvault.plans import audit, build
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources import landing
from sparkvault.sources.feeds import Inputs

from tests.tiny import CAL, S, write_inputs


def _root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex[:8]}"


def _append(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


CALENDAR = "batch_no int, load_ts timestamp_ntz, batch_kind string"


@pytest.fixture
def folder(spark):
    return write_inputs(spark)


def test_a_calendar_may_skip_a_number(spark, folder):
    _append(spark, folder, "load_batches", [(4, datetime(2022, 7, 1, 2), "incremental")], CALENDAR)
    _append(spark, folder, "sales_feed", [(20, 10, 100, Decimal("1.00"), datetime(2022, 5, 1), 4, datetime(2022, 6, 1))], S)
    wh = Warehouse(spark, _root(spark))
    assert build.build(wh, Inputs(spark, folder)) is None
    assert sorted(wh.published()) == [0, 1, 2, 4]
    assert wh.view("link_sales").filter("batch_id = 4").count() == 1
    one_by_one = Warehouse(spark, _root(spark))
    assert build.build(one_by_one, Inputs(spark, folder), one_at_a_time=True) is None
    assert sorted(one_by_one.published()) == [0, 1, 2, 4]


def test_a_new_delivery_loads_only_its_own_batch(spark, folder):
    before = build.shared_warehouse(spark, folder)
    attempts = before.published()
    _append(spark, folder, "load_batches", [(3, datetime(2022, 4, 1, 2), "incremental")], CALENDAR)
    _append(spark, folder, "sales_feed", [(21, 10, 100, Decimal("2.00"), datetime(2022, 3, 1), 3, datetime(2022, 3, 1))], S)
    after = build.shared_warehouse(spark, folder)
    assert after.root == before.root
    assert {b: a for b, a in after.published().items() if b != 3} == attempts and 3 in after.published()
    # What was read before keeps its state.
    assert 3 not in before.published()
    balance = {r["batch_no"]: r["balanced"] for r in audit.load_reconciliation(spark, folder).collect()}
    assert balance == {1: True, 2: True, 3: True}


def test_only_one_carriage_return_is_removed(spark):
    lines = [("products.csv", 1, "header"), ("products.csv", 2, "1,A,5,m,Motor,B\r\r"), ("products.csv", 3, "10\r,A,5,m,Motor,B"),
             ("sales_0.csv", 2, "1,1,1,4\r,2021-01-01"), ("sales_0.csv", 3, "1,1,1,4,2021-01-01\r\r"), ("sales_0.csv", 4, "1,1,1,4,2021-01-01\r"),
             ("customers_0.csv", 2, "1,P,X,1980\r,r,m,A,B"), ("customers_0.csv", 3, "1,P,X,1980,r,m,A,B\r\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [r["product_detail"] for r in landing.parse_file(df, landing.PRODUCT_FILE).collect()] == ["B\r"]
    assert [r["line_no"] for r in landing.parse_file(df, landing.SALES_FILE).collect()] == [4]
    assert [r["last_name"] for r in landing.parse_file(df, landing.CUSTOMER_FILE).collect()] == ["B\r"]


def test_the_log_tells_every_step_before_a_failure(spark, folder):
    clash = [(900, "Acme", 1, "m", "Motor", d, 2, datetime(2021, 12, 5)) for d in ("one", "two")]
    _append(spark, folder, "product_feed", clash, "product_id long, company string, premium int, merge_key string, "
            "product_category string, product_detail string, batch_no int, received_at timestamp_ntz")
    log = build.load_audit_log(spark, folder).filter("batch_no = 2").collect()
    assert {r["process_name"].removeprefix("IncrementalLoad_"): r["error_code"] for r in log} == {
        "Hub_Customer": None, "Hub_Product": None, "Sat_Customer": None, "Sat_Product": 99, "All_Tables": 99}
    assert len(CAL) == 3 and audit.load_reconciliation(spark, folder).filter("not balanced").first()["batch_no"] == 2


def test_a_corrected_delivery_loads_in_the_same_session(spark, folder):
    columns = ("product_id long, company string, premium int, merge_key string, product_category string, "
               "product_detail string, batch_no int, received_at timestamp_ntz")
    at = datetime(2021, 12, 5)
    clash = [(900, "Acme", 1, "m", "Motor", d, 2, at) for d in ("one", "two")]
    good = spark.read.parquet(f"{folder}/product_feed.parquet").collect()
    _append(spark, folder, "product_feed", clash, columns)
    assert sorted(build.shared_warehouse(spark, folder).published()) == [0, 1]
    tries = build.load_audit_log(spark, folder).count()
    assert sorted(build.shared_warehouse(spark, folder).published()) == [0, 1]
    assert build.load_audit_log(spark, folder).count() == tries  # nothing changed, so nothing is tried again
    corrected = [tuple(r) for r in good] + clash[:1]
    spark.createDataFrame(corrected, columns).coalesce(1).write.mode("overwrite").parquet(f"{folder}/product_feed.parquet")
    assert {r["batch_no"]: r["balanced"] for r in audit.load_reconciliation(spark, folder).collect()} == {1: True, 2: True}
    assert build.shared_warehouse(spark, folder).view("hub_product").filter("product_id = 900").count() == 1


def test_a_batch_lost_to_the_machines_is_tried_by_the_next_job(spark, folder, monkeypatch):
    def lost(*args, **kwargs):
        try:
            raise RuntimeError("executor lost")
        except RuntimeError as err:
            raise build.BatchFailed(1, 99, "executor lost") from err

    def give_up(*args, **kwargs):
        try:
            lost()
        except build.BatchFailed as err:
            return err

    with monkeypatch.context() as patch:
        patch.setattr(build, "build", give_up)
        assert not build.shared_warehouse(spark, folder).published()
    assert sorted(build.shared_warehouse(spark, folder).published()) == [0, 1, 2]
