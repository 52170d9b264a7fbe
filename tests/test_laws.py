"""Laws of the warehouse on the given tables, and a property test of dense numbering."""

import os
import uuid
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkvault.operators.keys import number_rows
from sparkvault.plans.build import build
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs

VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(VALUES, VALUES), max_size=60), parts=st.integers(1, 6), start=st.integers(0, 50))
def test_numbering_equals_row_number(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    nr = number_rows(df, ["b"], "id", start, chunk=3)
    got = Counter(tuple(r) for r in nr.frame.select("a", "b", "id").collect())
    nr.release()
    w = Window.orderBy(F.col("b").asc_nulls_first(), F.col("a").asc_nulls_first())
    want = Counter(tuple(r) for r in df.select("a", "b", (F.row_number().over(w) + start).alias("id")).collect())
    assert got == want


def _fresh(spark):
    return Warehouse(spark, f"{spark.conf.get('spark.checkpoint.dir')}/laws-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_loaded(spark, odd_dir):
    wh = _fresh(spark)
    failure = build(wh, Inputs(spark, odd_dir))
    return wh, failure


def test_hub_keys_are_unique_and_dense(odd_loaded):
    wh, _ = odd_loaded
    for table, key, bk in (("hub_customer", "hub_customer_id", "customer_id"), ("hub_product", "hub_product_id", "product_id")):
        r = wh.view(table).agg(F.count("*").alias("n"), F.countDistinct(key).alias("k"), F.countDistinct(bk).alias("b"),
                               F.min(key).alias("lo"), F.max(key).alias("hi"),
                               F.sum(F.col(bk).isNull().cast("int")).alias("nulls")).collect()[0]
        assert r["n"] == r["k"] == r["b"] == r["hi"] and r["lo"] == 1 and r["nulls"] == 0


def test_one_current_version_and_abutting_intervals(odd_loaded):
    wh, _ = odd_loaded
    for table, key in (("sat_customer", "hub_customer_id"), ("sat_product", "hub_product_id")):
        v = wh.view(table)
        per = v.groupBy(key).agg(F.sum(F.col("is_current").cast("int")).alias("c"))
        assert per.filter("c != 1").count() == 0
        w = Window.partitionBy(key).orderBy("effective_from")
        gaps = v.withColumn("_next", F.lead("effective_from").over(w)).filter(
            F.col("_next").isNotNull() & (F.col("_next") != F.col("effective_to")))
        assert gaps.count() == 0
        assert v.join(wh.view(table.replace("sat", "hub")), key, "left_anti").count() == 0


def test_a_failed_batch_stops_the_run(odd_loaded):
    wh, failure = odd_loaded
    published = sorted(wh.published())
    if failure is None:
        assert published == list(range(15))
    else:
        assert published == list(range(failure.batch_no))
        last = wh.log().filter(F.col("batch_no") == failure.batch_no).orderBy("step_no").collect()
        assert last[-1]["error_code"] == failure.code


def test_catch_up_equals_batch_at_a_time(spark, odd_dir, odd_loaded):
    wh, failure = odd_loaded
    other = _fresh(spark)
    other_failure = build(other, Inputs(spark, odd_dir), one_at_a_time=True)
    assert (failure is None) == (other_failure is None)
    assert sorted(other.published()) == sorted(wh.published())
    for t in ("hub_customer", "hub_product", "sat_customer", "sat_product", "link_sales", "unmatched_sales_log", "quarantine"):
        a, b = wh.view(t), other.view(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
