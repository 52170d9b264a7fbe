"""Streaming jobs over the small test inputs, checked against direct computations."""

import uuid

from sparkvault.plans.build import build
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs
from sparkvault.streaming.vault import _complete, feed_warehouse

from tests.tiny import CUSTOMERS, PRODUCTS, SALES


def _root(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:8]}"


def test_batches_complete_when_every_feed_moved_on():
    presence = {("customer_feed", 1), ("customer_feed", 2), ("product_feed", 3)}
    assert _complete(presence, ended=False) == []  # sales may still arrive
    presence |= {("sales_feed", 1), ("sales_feed", 2)}
    assert _complete(presence, ended=False) == [1]
    assert _complete(presence, ended=True) == [1, 2, 3]


def test_streamed_feeds_build_the_same_warehouse(spark, inputs_dir):
    from tests.test_warehouse import snapshot

    streamed = feed_warehouse(spark, inputs_dir, _root(spark, "streamed"))
    direct = Warehouse(spark, _root(spark, "direct"))
    assert build(direct, Inputs(spark, inputs_dir)) is None
    assert snapshot(streamed) == snapshot(direct)


def test_streamed_batches_read_only_their_own_rows(spark, inputs_dir):
    root = _root(spark, "streamed")
    feed_warehouse(spark, inputs_dir, root)
    again = feed_warehouse(spark, inputs_dir, root)  # a restart finds nothing left to do
    assert sorted(again.published()) == [0, 1, 2]
    staged = spark.read.parquet(f"{root}/staging/rows")
    one = staged.filter("batch_no = 1")
    assert one.count() == sum(r[-2] == 1 for rows in (CUSTOMERS, PRODUCTS, SALES) for r in rows)
    assert all("batch_no=1" in r[0] for r in one.select("_metadata.file_path").distinct().collect())


def test_late_rows_are_counted_and_each_feed_has_files_of_its_own(spark):
    from tests.tiny import S, write_inputs

    folder, root = write_inputs(spark), _root(spark, "late")
    loaded = feed_warehouse(spark, folder, root).row_counts()
    spark.createDataFrame([SALES[0], SALES[0]], S).coalesce(1).write.mode("append").parquet(f"{folder}/sales_feed.parquet")
    assert feed_warehouse(spark, folder, root).row_counts() == loaded
    late = spark.read.parquet(f"{root}/staging/late").select("source", "batch_no", "late_rows").collect()
    assert [tuple(r) for r in late] == [("sales_feed", 1, 2)]
    staged = spark.read.parquet(f"{root}/staging/rows").select("source", "_metadata.file_path").distinct().collect()
    assert staged and all(f"source={source}/" in path for source, path in staged)
