"""Physical plans: no single-partition step over data rows, and date-range reads that prune."""

import re

from pyspark.sql import functions as F

from sparkvault.operators import checks
from sparkvault.operators.keys import number_rows
from sparkvault.plans import audit, build, history, sales, trends
from sparkvault.sources.feeds import Inputs
from sparkvault.sources.landing import LAYOUTS, failing_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_never_gathers_rows_in_one_partition(spark):
    df = spark.range(0, 5000).select((F.col("id") % 17).alias("k"), F.col("id").alias("v"))
    nr = number_rows(df, ["k"], "rid", 0)
    plan = _plan(nr.frame) + _plan(nr._cached)
    nr.release()
    assert "SinglePartition" not in plan
    assert "rangepartitioning" in plan.lower()


def test_link_reports_are_partitioned_by_key(spark, inputs_dir):
    for df in (history.sales_with_customer_as_of(spark, inputs_dir), sales.customer_sales_totals(spark, inputs_dir),
               sales.repeat_buyers(spark, inputs_dir)):
        assert "SinglePartition" not in _plan(df)


def test_a_range_filter_reads_only_that_range(spark, inputs_dir):
    wh = build.shared_warehouse(spark, inputs_dir)
    plan = _plan(wh.view("link_sales").filter(F.col("sale_range") == 3))
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "sale_range" in scan.split("PartitionFilters")[1].split("]")[0]


def test_hubs_are_never_gathered_for_a_join(spark, inputs_dir):
    for df in (sales.products_held_together(spark, inputs_dir), trends.product_sales_change_points(spark, inputs_dir),
               sales.sales_by_income_range(spark, inputs_dir)):
        assert "BroadcastExchange" not in _plan(df)
    wh = build.shared_warehouse(spark, inputs_dir)
    tables = wh.tables()
    assert "BroadcastExchange" not in _plan(checks.check_foreign_keys(tables, tables))


def test_pairs_of_products_are_counted_where_they_are_formed(spark, inputs_dir, monkeypatch):
    monkeypatch.setattr(sales, "CUSTOMERS_A_TASK", 1)
    dealt_by = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(sales.products_held_together(spark, inputs_dir)))
    keys = [{re.sub(r"#\d+L?", "", k) for k in x.split(", ")} for x in dealt_by]
    assert {"product_id"} in keys
    assert not any(len(k & {"product_id", "other", "product_a", "product_b"}) > 1 for k in keys)


def test_rejects_meet_the_calendar_without_a_shuffle_of_their_own(spark, inputs_dir):
    plan = _plan(audit.reject_summary(spark, inputs_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_failing_files_are_found_in_one_parse(spark, inputs_dir):
    lines = Inputs(spark, inputs_dir).landing()
    assert _plan(failing_files(lines)).count("FileScan") == len(LAYOUTS)
