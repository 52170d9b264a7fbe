from datetime import datetime

from pyspark.sql import functions as F

from sparkvault.model import CUSTOMER_SAT, CUSTOMER_STAGED
from sparkvault.operators.staging import admit, collapse

SCHEMA = ("customer_id long, personal_id string, country string, year_of_birth int, income_range string, "
          "first_name string, last_name string, batch_no int, received_at timestamp_ntz")


def _t(h):
    return datetime(2022, 1, 1, h)


def test_admit_gives_the_first_broken_rule(spark):
    # Made-up staged customers for the test.
    rows = [
        (None, None, "x", 1, "a", "b", "c", 1, _t(1)),
        (1, None, "x", 1, "a", "b", "c", 1, _t(1)),
        (2, "p", "x" * 51, 1, "a", "b", "c", 1, _t(1)),
        (3, "p", "x" * 50 + "   ", 1, "a", "b", "c", 1, _t(1)),
        (4, "p", "x", 1, "a", "b", "é" * 100, 1, _t(1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    admitted, refused = admit(df, "customer")
    assert sorted(r["customer_id"] for r in admitted.collect()) == [3, 4]
    reasons = {r["business_key"]: r["reason"] for r in refused.collect()}
    assert reasons == {None: "missing business key", 1: "missing personal_id", 2: "value too long"}


def test_collapse_keeps_latest_and_reports_ties(spark):
    rows = [
        (1, "p", "x", 1, "a", "Ann", "B", 1, _t(1)),
        (1, "p", "x", 1, "a", "Ann", "B", 1, _t(1)),
        (1, "p", "x", 1, "b", "Ann", "B", 1, _t(3)),
        (2, "p", "x", 1, "a", None, "B", 1, _t(2)),
        (2, "p", "x", 1, "a", None, "B", 1, _t(2)),
        (3, "p", "x", 1, "a", "Cy", "B", 1, _t(5)),
        (3, "p", "x", 1, "b", "Cy", "B", 1, _t(5)),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("received_at", "_arrival")
    winners, conflicts = collapse(df, CUSTOMER_SAT, F.col("_arrival"))
    got = {r["customer_id"]: r["income_range"] for r in winners.collect()}
    assert got == {1: "b", 2: "a"}
    assert [r["customer_id"] for r in conflicts.collect()] == [3]
    assert CUSTOMER_STAGED[0] == "customer_id"
