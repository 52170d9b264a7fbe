"""Published views and income ranges filled in, on small made-up inputs."""

import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkvault.plans import audit, build, models

from tests.tiny import C, P, S, write_inputs

VIEWS = ("current_customers", "current_products", "sales_with_customer_as_of")


def _published(spark, root):
    publication = audit.latest_publication(spark, root)
    return publication, {v: audit.read_publication(spark, root, v, publication).count() for v in VIEWS}


def test_readers_see_the_old_or_the_new_publication(spark):
    folder = write_inputs(spark)
    wh = build.shared_warehouse(spark, folder)
    with pytest.raises(FileNotFoundError):
        audit.latest_publication(spark, wh.root)
    first = {r["view_name"]: r["row_count"] for r in audit.publish_current_views(spark, folder).collect()}
    old, counts = _published(spark, wh.root)
    assert counts == first
    assert first["current_customers"] == wh.view("sat_customer").filter("is_current").count()
    assert first["sales_with_customer_as_of"] == wh.view("link_sales").count()

    spark.createDataFrame([(3, datetime(2022, 4, 1, 2), "incremental")], "batch_no int, load_ts timestamp_ntz, batch_kind string") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/load_batches.parquet")
    new = [(i, f"P-{i}", "Peru", 1990, "<25k", "m", "New", "One", 3, datetime(2022, 3, 1)) for i in (70, 80)]
    spark.createDataFrame(new, C).coalesce(1).write.mode("append").parquet(f"{folder}/customer_feed.parquet")
    results = []
    publishing = threading.Thread(target=lambda: results.extend(audit.publish_current_views(spark, folder).collect()))
    publishing.start()
    seen = []
    while publishing.is_alive():
        seen.append(_published(spark, wh.root))
    publishing.join()
    seen.append(_published(spark, wh.root))
    second = {r["view_name"]: r["row_count"] for r in results}
    assert second["current_customers"] == first["current_customers"] + 2
    assert seen[0] == (old, first) and seen[-1][1] == second
    assert all(counts == (first if publication == old else second) for publication, counts in seen)


def test_income_ranges_follow_a_planted_rule(spark, tmp_path):
    ranges = {"Peru": "<25k", "Chile": "25k-50k", "Cuba": ">100k"}
    lines = [("customers_000.csv", 1, "header")]
    for i in range(300):
        country = list(ranges)[i % 3]
        told = "unknown" if i % 10 == 9 else ranges[country]
        lines.append(("customers_000.csv", i + 2, f"{i},P-{i},{country},{1950 + i % 7},{told},m,A{i},B"))
    lines += [("products.csv", 1, "header"), ("products.csv", 2, "100,Acme,300,m,Motor,Basic"),
              ("sales_000.csv", 1, "header"), ("sales_000.csv", 2, "1,10,100,2,2021-01-01")]
    folder = str(tmp_path)
    tables = {"load_batches": ([(0, datetime(2021, 7, 1, 2), "initial")], "batch_no int, load_ts timestamp_ntz, batch_kind string"),
              "landing_lines": (lines, "file_name string, line_no long, line string"),
              "customer_feed": ([], C), "product_feed": ([], P), "sales_feed": ([], S)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    filled = {r["customer_id"]: r for r in models.impute_income_range(spark, folder).collect()}
    assert set(filled) == {i for i in range(300) if i % 10 == 9}
    assert all(r["predicted_income_range"] == list(ranges.values())[i % 3] for i, r in filled.items())
    assert all(0.5 < r["confidence"] <= 1 for r in filled.values())
    quality = models.impute_income_range_quality(spark, folder).first().asDict()
    assert 1.0 in quality.values() and any(0.3 < v < 0.4 for v in quality.values() if isinstance(v, float))


def test_income_ranges_are_worked_out_once_per_combination_of_features(spark):
    def customers(copies):
        rows = spark.range(40 * copies).withColumn("_i", F.col("id") % 40)
        features = [(F.col("_i") % (i + 2)).cast("string").alias(f) for i, f in enumerate(models.FEATURES)]
        ranges = F.array(*[F.lit(r) for r in models.INCOME_RANGES])
        return rows.select(F.col("id").alias("customer_id"), F.get(ranges, (F.col("_i") % 5).cast("int")).alias("income_range"), *features)

    counts = models._combinations(customers(50))
    assert counts.count() == 40 and counts.agg(F.sum("_n")).first()[0] == 2000
    told = models._naive_bayes(counts, customers(50)).select("customer_id", "predicted_income_range", "confidence").collect()
    assert len({r["customer_id"] for r in told}) == len(told) == 2000
    answers = {}
    for r in told:
        answers.setdefault(r["customer_id"] % 40, set()).add((r["predicted_income_range"], r["confidence"]))
    assert all(len(a) == 1 for a in answers.values())
    assert models._accuracy(models._naive_bayes(counts, counts)) == 1.0
