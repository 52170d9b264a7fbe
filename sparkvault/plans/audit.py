"""Audit reports over loads: rejects, late keys, reconciliation, hub growth, orphans, retries,
and publishing current views for downstream readers."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.model import MISSING_CUSTOMER, MISSING_PRODUCT
from sparkvault.plans.build import LINK_ROWS_SQL, REJECT_ROWS_SQL, WAREHOUSE_CTES, shared_warehouse
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs, admitted_all, feed_staged


def _calendar(inputs: Inputs) -> DataFrame:
    """Load time of each batch. With so few values, stored rows meet it by broadcast."""
    return inputs.batches().select("batch_no", "load_ts")


def reject_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logged rejects and their quantity per batch and reason."""
    wh = shared_warehouse(spark, input_dir)
    cal = _calendar(Inputs(spark, input_dir)).withColumnRenamed("load_ts", "log_date")
    rejects = wh.view("unmatched_sales_log").join(F.broadcast(cal), "log_date")
    missing_is_null = F.when(F.col("reason") == MISSING_CUSTOMER, F.col("customer_id").isNull()).otherwise(
        F.col("product_id").isNull()
    )
    return rejects.groupBy("batch_no", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("reject_rows"),
        F.sum(F.when(missing_is_null, 1).otherwise(0)).cast("long").alias("null_key_rows"),
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
    ).select(F.col("batch_no").cast("int"), "reason", "reject_rows", "null_key_rows", "total_quantity")


def _hub_batches(wh: Warehouse, inputs: Inputs, table: str, key: str) -> DataFrame:
    """Business key -> batch that first loaded it."""
    cal = _calendar(inputs).withColumnRenamed("load_ts", "load_date")
    return wh.view(table).join(F.broadcast(cal), "load_date").select(F.col(key).alias("_id"), F.col("batch_no").alias("_hub_batch"))


def late_arriving_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """For rejects: the later batch in which the missing customer or product reached its hub."""
    wh = shared_warehouse(spark, input_dir)
    inputs = Inputs(spark, input_dir)
    cal = _calendar(inputs).select(F.col("load_ts").alias("log_date"), F.col("batch_no").alias("rejected_batch"))
    rejects = wh.view("unmatched_sales_log").join(F.broadcast(cal), "log_date")
    parts = []
    for reason, column, table, key in ((MISSING_CUSTOMER, "customer_id", "hub_customer", "customer_id"),
                                       (MISSING_PRODUCT, "product_id", "hub_product", "product_id")):
        rows = rejects.filter(F.col("reason") == reason).groupBy("rejected_batch", F.col(column).alias("_id")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        hub = _hub_batches(wh, inputs, table, key)
        parts.append(
            rows.join(hub, "_id", "left").select(
                F.lit(reason).alias("reason"), "rejected_batch", F.col("_hub_batch").alias("resolved_batch"), "_n"
            )
        )
    return parts[0].unionByName(parts[1]).groupBy("reason", "rejected_batch", "resolved_batch").agg(
        F.sum("_n").cast("long").alias("reject_rows")
    ).select("reason", F.col("rejected_batch").cast("int"), F.col("resolved_batch").cast("int"), "reject_rows")


def load_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per incremental batch of the calendar: staged sales = quarantined + admitted, admitted =
    linked + rejects - sales missing both keys. A batch that did not load is not balanced."""
    wh = shared_warehouse(spark, input_dir)
    inputs = Inputs(spark, input_dir)
    published = wh.published()
    _, _, staged = feed_staged(inputs)
    _, _, admitted, refused = admitted_all(inputs)
    staged_n = staged.groupBy("batch_no").agg(F.count(F.lit(1)).alias("staged"))
    refused_n = refused.filter(F.col("source") == "sale").groupBy("batch_no").agg(F.count(F.lit(1)).alias("quarantined"))
    admitted_n = admitted.groupBy("batch_no").agg(F.count(F.lit(1)).alias("admitted"))
    linked = wh.stored("link_sales").groupBy(F.col("batch_id").alias("batch_no")).agg(F.count(F.lit(1)).alias("linked"))
    rejects = wh.stored("unmatched_sales_log").groupBy(F.col("batch_id").alias("batch_no")).agg(
        F.sum(F.when(F.col("reason") == MISSING_CUSTOMER, 1).otherwise(0)).alias("missing_customer"),
        F.sum(F.when(F.col("reason") == MISSING_PRODUCT, 1).otherwise(0)).alias("missing_product"),
    )
    # Sales of one batch with the same ids miss the same keys, so a pair of ids logged under both reasons misses both.
    both = wh.stored("unmatched_sales_log").groupBy("batch_id", "customer_id", "product_id").agg(
        F.count_if(F.col("reason") == MISSING_CUSTOMER).alias("c"), F.count_if(F.col("reason") == MISSING_PRODUCT).alias("p")
    ).groupBy(F.col("batch_id").alias("batch_no")).agg(F.sum(F.least("c", "p")).alias("missing_both"))
    batches = spark.createDataFrame(
        [(b, b in published) for b in sorted(inputs.calendar()) if b >= 1], "batch_no int, loaded boolean")
    out = batches
    for part in (staged_n, refused_n, admitted_n, linked, rejects, both):
        out = out.join(part, "batch_no", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        F.col("batch_no").cast("int"), z("staged").alias("staged"), z("quarantined").alias("quarantined"),
        z("admitted").alias("admitted"), z("linked").alias("linked"),
        z("missing_customer").alias("missing_customer"), z("missing_product").alias("missing_product"),
        z("missing_both").alias("missing_both"),
        (F.col("loaded") & (z("staged") == z("quarantined") + z("admitted"))
         & (z("admitted") == z("linked") + z("missing_customer") + z("missing_product") - z("missing_both"))).alias("balanced"),
    )


def hub_growth_by_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """New and cumulative hub keys per batch; batches adding nothing still appear."""
    wh = shared_warehouse(spark, input_dir)
    inputs = Inputs(spark, input_dir)
    cal = _calendar(inputs)
    new_c = _hub_batches(wh, inputs, "hub_customer", "customer_id").groupBy("_hub_batch").agg(
        F.count(F.lit(1)).alias("new_customers"))
    new_p = _hub_batches(wh, inputs, "hub_product", "product_id").groupBy("_hub_batch").agg(
        F.count(F.lit(1)).alias("new_products"))
    per = cal.select("batch_no").join(new_c.withColumnRenamed("_hub_batch", "batch_no"), "batch_no", "left") \
        .join(new_p.withColumnRenamed("_hub_batch", "batch_no"), "batch_no", "left") \
        .select("batch_no", F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
                F.coalesce("new_products", F.lit(0)).alias("new_products"))
    # Running totals over the calendar, which has one row per batch.
    upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per.select("batch_no", F.sum("new_customers").over(upto).alias("total_customers"),
                        F.sum("new_products").over(upto).alias("total_products"))
    return per.join(totals, "batch_no").select(
        F.col("batch_no").cast("int"), F.col("new_customers").cast("long"), F.col("new_products").cast("long"),
        F.col("total_customers").cast("long"), F.col("total_products").cast("long"),
    )


def orphan_keys_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ids referenced by admitted sales that never reach their hub, with the sales they block."""
    wh = shared_warehouse(spark, input_dir)
    _, _, admitted, _ = admitted_all(Inputs(spark, input_dir))
    parts = []
    for kind, column, table in (("customer", "customer_id", "hub_customer"), ("product", "product_id", "hub_product")):
        per = admitted.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("business_key")).agg(
            F.count(F.lit(1)).alias("sales_rows"), F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"), F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
        )
        hub = wh.view(table).select(F.col(column).alias("business_key"))
        parts.append(per.join(hub, "business_key", "left_anti").select(
            F.lit(kind).alias("kind"), "business_key", F.col("sales_rows").cast("long"),
            F.col("first_batch").cast("int"), F.col("last_batch").cast("int"), "total_quantity",
        ))
    return parts[0].unionByName(parts[1])


def retry_unmatched_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rejected sales whose missing customer and product have both reached the hubs since, as
    link-ready rows, once per rejected sale (a sale missing both keys was logged twice)."""
    wh = shared_warehouse(spark, input_dir)
    groups = wh.view("unmatched_sales_log").groupBy("customer_id", "product_id", "quantity", "sale_date", "log_date").agg(
        F.sum(F.when(F.col("reason") == MISSING_CUSTOMER, 1).otherwise(0)).alias("_c"),
        F.sum(F.when(F.col("reason") == MISSING_PRODUCT, 1).otherwise(0)).alias("_p"),
    ).filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    hub_c = wh.view("hub_customer").select("customer_id", "hub_customer_id")
    hub_p = wh.view("hub_product").select("product_id", "hub_product_id")
    resolvable = groups.join(hub_c, "customer_id").join(hub_p, "product_id")
    return resolvable.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("_c", "_p")))).select(
        "hub_customer_id", "hub_product_id", "quantity", "sale_date", F.col("log_date").alias("rejected_at")
    )


def publish_current_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the current customer and product views and the enriched link as a new publication,
    then switch readers to it by appending one row to the publication log; earlier publications
    stay until then, so readers see the old or the new set, never a mix."""
    from sparkvault.plans.history import current_view, sales_with_customer_as_of
    from sparkvault.model import CUSTOMER_SAT, PRODUCT_SAT

    wh = shared_warehouse(spark, input_dir)
    # Publication ids sort by creation time, so the latest one is the greatest.
    publication = f"p{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
    base = f"{wh.root}/publications/{publication}"
    views = {
        "current_customers": current_view(wh, CUSTOMER_SAT),
        "current_products": current_view(wh, PRODUCT_SAT),
        "sales_with_customer_as_of": sales_with_customer_as_of(spark, input_dir),
    }
    counts = []
    for name, df in views.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        counts.append((name, spark.read.parquet(f"{base}/{name}").count()))
    record = spark.createDataFrame(
        [(publication, name, n) for name, n in counts], "publication string, view_name string, row_count bigint"
    ).coalesce(1)
    record.write.mode("append").parquet(f"{wh.root}/publication_log")
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def latest_publication(spark: SparkSession, warehouse_root: str) -> str:
    """The last publication recorded in the publication log."""
    try:
        log = spark.read.parquet(f"{warehouse_root}/publication_log")
    except AnalysisException as err:
        raise FileNotFoundError("nothing has been published yet") from err
    return log.agg(F.max("publication")).first()[0]


def read_publication(spark: SparkSession, warehouse_root: str, view_name: str, publication: str | None = None) -> DataFrame:
    """A published view, by default as last published. Who reads several views asks for the
    `latest_publication` once and reads them all from that one."""
    publication = publication or latest_publication(spark, warehouse_root)
    return spark.read.parquet(f"{warehouse_root}/publications/{publication}/{view_name}")


# Audit reports stated in SQL over the input tables (every batch published).


_REJECTS = WAREHOUSE_CTES + "," + REJECT_ROWS_SQL

REJECT_SUMMARY_SQL = _REJECTS + """
SELECT batch_no, reason, count(*) AS reject_rows,
       sum(CASE WHEN (reason = 'Missing customer_id' AND customer_id IS NULL)
                  OR (reason = 'Missing product_id' AND product_id IS NULL) THEN 1 ELSE 0 END) AS null_key_rows,
       sum(quantity) AS total_quantity
FROM reject_log GROUP BY batch_no, reason"""

LATE_ARRIVING_KEYS_SQL = _REJECTS + """
SELECT r.reason, r.batch_no AS rejected_batch, h.hub_batch AS resolved_batch, count(*) AS reject_rows
FROM reject_log r
LEFT JOIN (SELECT customer_id AS id, hub_batch, 'Missing customer_id' AS reason FROM hub_c
           UNION ALL SELECT product_id, hub_batch, 'Missing product_id' FROM hub_p) h
  ON h.reason = r.reason
 AND h.id = CASE WHEN r.reason = 'Missing customer_id' THEN r.customer_id ELSE r.product_id END
GROUP BY ALL"""

HUB_GROWTH_SQL = WAREHOUSE_CTES + """
SELECT b.batch_no, coalesce(c.n, 0) AS new_customers, coalesce(p.n, 0) AS new_products,
       sum(coalesce(c.n, 0)) OVER (ORDER BY b.batch_no) AS total_customers,
       sum(coalesce(p.n, 0)) OVER (ORDER BY b.batch_no) AS total_products
FROM load_batches b
LEFT JOIN (SELECT hub_batch AS batch_no, count(*) AS n FROM hub_c GROUP BY 1) c USING (batch_no)
LEFT JOIN (SELECT hub_batch AS batch_no, count(*) AS n FROM hub_p GROUP BY 1) p USING (batch_no)"""

ORPHAN_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'customer' AS kind, customer_id AS business_key, count(*) AS sales_rows, min(batch_no) AS first_batch,
       max(batch_no) AS last_batch, sum(quantity) AS total_quantity
FROM sales_feed
WHERE quantity IS NOT NULL AND sale_date IS NOT NULL AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM hub_c)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), min(batch_no), max(batch_no), sum(quantity)
FROM sales_feed
WHERE quantity IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM hub_p)
GROUP BY product_id"""

BACKFILLED_KEYS_SQL = WAREHOUSE_CTES + """
SELECT f.batch_no, f.customer_id, f.received_at, h.hub_customer_id
FROM customer_feed f JOIN hub_c h USING (customer_id)
WHERE f.personal_id IS NOT NULL
  AND coalesce(length(rtrim(f.personal_id)) <= 50, true) AND coalesce(length(rtrim(f.country)) <= 50, true)
  AND coalesce(length(rtrim(f.income_range)) <= 50, true) AND coalesce(length(rtrim(f.first_name)) <= 100, true)
  AND coalesce(length(rtrim(f.last_name)) <= 100, true)"""

RETRIED_SALES_SQL = _REJECTS + """,
  groups AS (SELECT customer_id, product_id, quantity, sale_date, log_date,
                    sum(CASE WHEN reason = 'Missing customer_id' THEN 1 ELSE 0 END) AS c,
                    sum(CASE WHEN reason = 'Missing product_id' THEN 1 ELSE 0 END) AS p
             FROM reject_log WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
             GROUP BY customer_id, product_id, quantity, sale_date, log_date),
  copies AS (SELECT g.*, unnest(range(CAST(greatest(g.c, g.p) AS BIGINT))) AS k FROM groups g)
SELECT hc.hub_customer_id, hp.hub_product_id, x.quantity, x.sale_date, x.log_date AS rejected_at
FROM copies x JOIN hub_c hc USING (customer_id) JOIN hub_p hp USING (product_id)"""

SALES_RECONCILIATION_SQL = WAREHOUSE_CTES + "," + LINK_ROWS_SQL + "," + REJECT_ROWS_SQL + """
SELECT b.batch_no, s.staged, s.staged - s.admitted AS quarantined, s.admitted,
       coalesce(l.linked, 0) AS linked, coalesce(r.mc, 0) AS missing_customer, coalesce(r.mp, 0) AS missing_product,
       coalesce(m.both_missing, 0) AS missing_both,
       (s.admitted = coalesce(l.linked, 0) + coalesce(r.mc, 0) + coalesce(r.mp, 0) - coalesce(m.both_missing, 0)) AS balanced
FROM load_batches b
JOIN (SELECT batch_no, count(*) AS staged,
             sum(CASE WHEN quantity IS NOT NULL AND sale_date IS NOT NULL THEN 1 ELSE 0 END) AS admitted
      FROM sales_feed GROUP BY batch_no) s USING (batch_no)
LEFT JOIN (SELECT batch_no, count(*) AS linked FROM link GROUP BY batch_no) l USING (batch_no)
LEFT JOIN (SELECT batch_no, sum(CASE WHEN reason = 'Missing customer_id' THEN 1 ELSE 0 END) AS mc,
                  sum(CASE WHEN reason = 'Missing product_id' THEN 1 ELSE 0 END) AS mp
           FROM reject_log GROUP BY batch_no) r USING (batch_no)
LEFT JOIN (SELECT batch_no, count(*) AS both_missing FROM resolved_sales
           WHERE hub_customer_id IS NULL AND hub_product_id IS NULL GROUP BY batch_no) m USING (batch_no)
WHERE b.batch_no >= 1"""
