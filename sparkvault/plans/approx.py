"""Approximate and sampled answers over the feed and the link: sketches where an exact answer
would need to hold whole groups, and a hash-based sample that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.plans.build import shared_warehouse
from sparkvault.sources.feeds import Inputs

# Distinct counts below this sketch estimate are recounted exactly; HyperLogLog's error is
# relative, so an exact count under 100 never has an estimate above it.
EXACT_BELOW = 200


def approx_distinct_customers_per_product(spark: SparkSession, input_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++, relative standard deviation
    `rsd`); products with few customers get an exact count."""
    sales = Inputs(spark, input_dir).sales_feed().filter(F.col("product_id").isNotNull()).select(
        "product_id", "customer_id"
    )
    sketch = sales.groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("_est"))
    small = sketch.filter(F.col("_est") < EXACT_BELOW).select("product_id")
    exact = (
        sales.join(small, "product_id", "left_semi").filter(F.col("customer_id").isNotNull())
        .distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketch.join(exact, "product_id", "left").select(
        "product_id",
        F.when(F.col("_est") < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
        .cast("double").alias("approx_customers"),
    )


def approx_quantity_quantiles(spark: SparkSession, input_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of linked quantity per date range. Each value
    is a quantity that occurs in the range (Greenwald-Khanna summaries, merged per range)."""
    wh = shared_warehouse(spark, input_dir)
    probs = [0.5, 0.9, 0.99]
    q = wh.view("link_sales").groupBy("sale_range").agg(
        F.percentile_approx("quantity", probs, accuracy).alias("_q")
    )
    return q.select(
        "sale_range",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))).alias("_z"),
    ).select("sale_range", F.col("_z.p").cast("double").alias("p"), F.col("_z.v").cast("decimal(10,2)").alias("quantity_value"))


def approx_heavy_products(spark: SparkSession, input_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least `share` of all sales rows. Counting rows per product is a
    combinable aggregate (partial counts per task, one row per product after the shuffle), so
    the counts are exact, well inside the allowed error."""
    sales = Inputs(spark, input_dir).sales_feed().filter(F.col("product_id").isNotNull())
    per = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = sales.agg(F.count(F.lit(1))).scalar()
    return per.filter(F.col("_n") >= total * F.lit(share)).select(
        "product_id", F.col("_n").cast("double").alias("estimated_rows")
    )


def sample_link_by_range(spark: SparkSession, input_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each link row independently with probability `fraction`, decided by a hash of its id and
    the seed, so the same seed gives the same rows whatever the partitioning."""
    wh = shared_warehouse(spark, input_dir)
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("sales_link_id"), F.lit(seed)), F.lit(buckets))
    return wh.view("link_sales").filter(draw < F.lit(int(fraction * buckets))).select(
        "sales_link_id", "hub_customer_id", "hub_product_id", "quantity", "sale_date", "sale_range"
    )


# The products the heavy-hitter report must return, by exact counts.
HEAVY_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS estimated_rows
FROM sales_feed WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_feed WHERE product_id IS NOT NULL)"""
