"""What a load reads and shuffles only once. All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from sparkvault.operators import checks
from sparkvault.plans import upkeep
from sparkvault.plans.build import warehouse_root
from sparkvault.plans.history import sales_with_customer_as_of
from sparkvault.sources.feeds import Inputs, parsed_sales

from tests.tiny import write_inputs


def test_landing_lines_are_split_once_during_a_load(spark, inputs_dir):
    inputs = Inputs(spark, inputs_dir)
    alone = parsed_sales(inputs)
    with inputs.landing_held():
        held = parsed_sales(inputs)
        assert "InMemoryTableScan" in held._jdf.queryExecution().executedPlan().toString()
        assert sorted(held.collect()) == sorted(alone.collect())
    assert "InMemoryTableScan" not in parsed_sales(inputs)._jdf.queryExecution().executedPlan().toString()


def test_foreign_keys_are_counted_before_they_meet_the_hub(spark):
    hub = spark.range(1, 4).select(F.col("id").alias("hub_customer_id"))
    link = spark.range(1000).select((F.col("id") % 5).alias("hub_customer_id"))
    found = checks.check_foreign_keys({"hub_customer": hub, "link_sales": link})
    assert sorted((r["key_value"], r["rows"]) for r in found.collect()) == [(0, 200), (4, 200)]
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_ids_are_found_from_one_bit_each(spark):
    ids = spark.range(-70, 3000).select(F.col("id").alias("hub_customer_id"))
    extra = spark.createDataFrame([(-64,), (0,), (64,), (2999,), (None,), (None,)], "hub_customer_id long")
    sound, hub = (df.withColumn("customer_id", F.monotonically_increasing_id()) for df in (ids, ids.unionByName(extra)))
    assert checks.check_unique({"hub_customer": sound}).count() == 0
    found = {r["key_value"]: r["occurrences"] for r in checks.check_unique({"hub_customer": hub}).collect()}
    assert found == {"-64": 2, "0": 2, "64": 2, "2999": 2, "NULL": 2}


def test_sales_find_their_version_without_a_sort(spark, inputs_dir):
    plan = sales_with_customer_as_of(spark, inputs_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2


def test_a_stopped_load_needs_no_second_warehouse(spark):
    folder = write_inputs(spark)
    rows = upkeep.discard_unpublished_attempts(spark, folder).collect()
    assert any(r["removed_rows"] for r in rows) and any(r["rows_after"] for r in rows)
    assert not os.path.exists(warehouse_root(spark, folder))


def test_an_erasure_looks_for_expired_customers_once(spark, monkeypatch):
    folder = write_inputs(spark)
    found, seen = upkeep.expired_customers, spark.sparkContext.accumulator(0)
    count = F.udf(lambda key: seen.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(upkeep, "expired_customers", lambda *args: found(*args).filter(count("hub_customer_id")))
    rows = upkeep.erase_expired_customers(spark, folder, months=2).collect()
    assert seen.value == len({r["hub_customer_id"] for r in rows if r["hub_personal_id"].startswith("erased-")}) > 0
