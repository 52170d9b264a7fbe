"""Sales reports over the link, joined to hubs and to current or as-of satellite versions.

Link rows are aggregated per hub key before they meet the (smaller) satellite side, so the join
sees one row per customer or product instead of one per sale, whatever the skew of the link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.columns import quarter_label
from sparkvault.plans.build import LINK_ROWS_SQL, WAREHOUSE_CTES, shared_warehouse
from sparkvault.plans.history import CUSTOMER_SATELLITE_CTES, PRODUCT_SATELLITE_CTES, with_satellites
from sparkvault.plans.warehouse import Warehouse

TOTAL = "decimal(20,2)"
#: Customers for whom there is one more task to count pairs of products in. The counts take far more memory than
#: the lists they come from, so the size of the lists would call for too few tasks.
CUSTOMERS_A_TASK = 4_000


def _total(c: str = "quantity"):
    return F.sum(c).cast(TOTAL)


def link_range_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and total quantity per stored date range, 1 to 4, empty ranges included."""
    wh = shared_warehouse(spark, input_dir)
    counts = wh.view("link_sales").groupBy("sale_range").agg(
        F.count(F.lit(1)).alias("link_rows"), _total().alias("total_quantity")
    )
    ranges = spark.range(1, 5).select(F.col("id").cast("int").alias("sale_range"))
    return ranges.join(counts, "sale_range", "left").select(
        "sale_range", F.coalesce(F.col("link_rows"), F.lit(0)).cast("long").alias("link_rows"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast(TOTAL)).alias("total_quantity"),
    )


def range_rows(wh: Warehouse, ranges) -> DataFrame:
    """Link rows of some date ranges; the filter is on the stored range folders."""
    return wh.view("link_sales").filter(F.col("sale_range").isin([int(r) for r in ranges]))


def product_sales_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, input_dir)
    per = wh.view("link_sales").groupBy("hub_product_id", quarter_label("sale_date").alias("sale_quarter")).agg(
        F.count(F.lit(1)).alias("link_rows"), _total().alias("total_quantity")
    )
    hub = wh.view("hub_product").select("hub_product_id", "product_id")
    return per.join(hub, "hub_product_id").select(
        "product_id", "sale_quarter", F.col("link_rows").cast("long"), "total_quantity"
    )


def _current(wh: Warehouse, table: str) -> DataFrame:
    return wh.view(table).filter("is_current")


def top_products_by_quantity(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The k products with the largest linked quantity (ties by product_id)."""
    wh = shared_warehouse(spark, input_dir)
    per = wh.view("link_sales").groupBy("hub_product_id").agg(
        _total().alias("total_quantity"), F.count(F.lit(1)).alias("link_rows")
    )
    hub = wh.view("hub_product").select("hub_product_id", "product_id")
    ranked = per.join(hub, "hub_product_id").orderBy(F.desc("total_quantity"), F.asc("product_id")).limit(k)
    category = _current(wh, "sat_product").select("hub_product_id", F.col("hub_product_category").alias("current_category"))
    top = ranked.join(category, "hub_product_id", "left")
    # k rows at most: the ranking window runs over the top-k result only.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id", "total_quantity", F.col("link_rows").cast("long"), "current_category",
    )


def customer_sales_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hub customer: linked sales, distinct products, quantity and date span (zero when none)."""
    wh = shared_warehouse(spark, input_dir)
    per = wh.view("link_sales").groupBy("hub_customer_id").agg(
        F.count(F.lit(1)).alias("link_rows"), F.countDistinct("hub_product_id").alias("distinct_products"),
        _total().alias("total_quantity"), F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
    )
    hub = wh.view("hub_customer").select("hub_customer_id", "customer_id")
    income = _current(wh, "sat_customer").select("hub_customer_id", F.col("hub_income_range").alias("current_income_range"))
    return hub.join(per, "hub_customer_id", "left").join(income, "hub_customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("link_rows"), F.lit(0)).cast("long").alias("link_rows"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast(TOTAL)).alias("total_quantity"),
        "first_sale", "last_sale", "current_income_range",
    )


def _per_customer(wh: Warehouse) -> DataFrame:
    return wh.view("link_sales").groupBy("hub_customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty")
    )


def country_sales_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of the linked quantity by customers' current country (exact text, NULL its own group)."""
    wh = shared_warehouse(spark, input_dir)
    current = _current(wh, "sat_customer").select("hub_customer_id", F.col("hub_country").alias("country"))
    per = _per_customer(wh).join(current, "hub_customer_id")
    grouped = per.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_qty").cast(TOTAL).alias("total_quantity")
    )
    grand = wh.view("link_sales").agg(F.sum("quantity")).scalar()
    return grouped.select(
        "country", F.col("customers").cast("long"), "total_quantity",
        (F.col("total_quantity").cast("double") / grand.cast("double")).alias("share"),
    )


def sales_by_income_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales volume per customers' current income range."""
    wh = shared_warehouse(spark, input_dir)
    current = _current(wh, "sat_customer").select("hub_customer_id", F.col("hub_income_range").alias("income_range"))
    per = _per_customer(wh).join(current, "hub_customer_id")
    return per.groupBy("income_range").agg(
        F.sum("_rows").cast("long").alias("link_rows"), F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("_qty").cast(TOTAL).alias("total_quantity"),
    )


def repeat_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer and product pairs bought in at least two calendar quarters."""
    wh = shared_warehouse(spark, input_dir)
    per = wh.view("link_sales").groupBy("hub_customer_id", "hub_product_id").agg(
        F.countDistinct(quarter_label("sale_date")).alias("quarters"), F.count(F.lit(1)).alias("link_rows"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
    ).filter(F.col("quarters") >= 2)
    hub_c = wh.view("hub_customer").select("hub_customer_id", "customer_id")
    hub_p = wh.view("hub_product").select("hub_product_id", "product_id")
    return per.join(hub_c, "hub_customer_id").join(hub_p, "hub_product_id").select(
        "customer_id", "product_id", F.col("quarters").cast("long"), F.col("link_rows").cast("long"),
        "first_sale", "last_sale",
    )


def sales_rollup_range_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales by date range and current product category, with range subtotals and a grand total."""
    wh = shared_warehouse(spark, input_dir)
    per = wh.view("link_sales").groupBy("sale_range", "hub_product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty")
    )
    category = _current(wh, "sat_product").select("hub_product_id", F.col("hub_product_category").alias("product_category"))
    rolled = per.join(category, "hub_product_id", "left").rollup("sale_range", "product_category").agg(
        F.sum("_rows").cast("long").alias("link_rows"), F.sum("_qty").cast(TOTAL).alias("total_quantity"),
        F.grouping_id().alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int").alias("level"),
        "sale_range", "product_category", "link_rows", "total_quantity",
    )


def sales_quarter_development(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each calendar quarter's linked sales grew from batch to batch, from the first batch that
    added some to the last published one."""
    wh = shared_warehouse(spark, input_dir)
    added = wh.stored("link_sales").groupBy(quarter_label("sale_date").alias("sale_quarter"), F.col("batch_id").alias("batch_no")).agg(
        F.count("*").alias("added_rows"), F.sum("quantity").cast("decimal(20,2)").alias("added_quantity"))
    batches = F.array(*map(F.lit, sorted(wh.published()))).cast("array<int>")
    grid = added.groupBy("sale_quarter").agg(F.min("batch_no").alias("_first")).select(
        "sale_quarter", F.explode(F.filter(batches, lambda b: b >= F.col("_first"))).alias("batch_no"))
    upto = Window.partitionBy("sale_quarter").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(added, ["sale_quarter", "batch_no"], "left").fillna(0, ["added_rows"]).withColumn(
        "added_quantity", F.coalesce("added_quantity", F.lit(0).cast("decimal(20,2)")))
    return filled.select(
        "sale_quarter", "batch_no", "added_rows", "added_quantity", F.sum("added_rows").over(upto).alias("total_rows"),
        F.sum("added_quantity").over(upto).cast("decimal(20,2)").alias("total_quantity"))


def products_held_together(spark: SparkSession, input_dir: str, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in `one_in` customers hold both of, with their lift.

    A pair is held at most as often as either product, so products that too few customers hold are
    left out before pairs are formed. What remains per customer is bounded by the number of widely
    held products, whatever the number of sales.

    Each product a customer holds is listed with the more widely held ones beside it, and the lists are
    dealt out by product. So a task counts the pairs of its own products only. No product gathers more
    pairs than customers hold products in all, as few products can be more widely held than one that is."""
    wh = shared_warehouse(spark, input_dir)
    products = wh.view("hub_product").select("hub_product_id", "product_id")
    held = wh.stored("link_sales", join=None).select("hub_customer_id", "hub_product_id").distinct()
    customers = held.select("hub_customer_id").distinct().count()
    enough = F.lit(one_in) * F.col("customers") >= customers
    holders = held.groupBy("hub_product_id").agg(F.count("*").alias("customers")).filter(enough).join(
        products, "hub_product_id").hint("shuffle_hash")
    wider = Window.partitionBy("hub_customer_id").orderBy(F.desc("customers"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    beside = held.join(holders, "hub_product_id").select(
        "product_id", F.collect_list("product_id").over(wider).alias("wider"))
    pairs = beside.repartition(customers // CUSTOMERS_A_TASK + 1, "product_id").select("product_id", F.explode("wider").alias("other")).groupBy(
        "product_id", "other").agg(F.count("*").alias("customers_both")).filter(F.lit(one_in) * F.col("customers_both") >= customers)
    a, b = (holders.select(F.col("product_id").alias(f"product_{x}"), F.col("customers").alias(f"customers_{x}")) for x in "ab")
    return pairs.select(
        F.least("product_id", "other").alias("product_a"), F.greatest("product_id", "other").alias("product_b"), "customers_both",
    ).join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b",
        (F.col("customers_both").cast("double") * customers / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"))


# Reports over the link stated in SQL over the input tables (every batch published).


_LINK = WAREHOUSE_CTES + "," + LINK_ROWS_SQL

LINK_RANGE_COUNTS_SQL = _LINK + """
SELECT r.sale_range, count(l.sales_link_id) AS link_rows, coalesce(sum(l.quantity), 0) AS total_quantity
FROM (SELECT unnest([1, 2, 3, 4]) AS sale_range) r LEFT JOIN link l USING (sale_range)
GROUP BY r.sale_range"""

PRODUCT_QUARTER_SALES_SQL = _LINK + """
SELECT p.product_id, CAST(year(l.sale_date) AS VARCHAR) || '-Q' || CAST(quarter(l.sale_date) AS VARCHAR) AS sale_quarter,
       count(*) AS link_rows, sum(l.quantity) AS total_quantity
FROM link l JOIN hub_p p USING (hub_product_id) GROUP BY ALL"""

REPEAT_BUYERS_SQL = _LINK + """
SELECT c.customer_id, p.product_id, count(DISTINCT year(l.sale_date) * 10 + quarter(l.sale_date)) AS quarters,
       count(*) AS link_rows, min(l.sale_date) AS first_sale, max(l.sale_date) AS last_sale
FROM link l JOIN hub_c c USING (hub_customer_id) JOIN hub_p p USING (hub_product_id)
GROUP BY c.customer_id, p.product_id HAVING count(DISTINCT year(l.sale_date) * 10 + quarter(l.sale_date)) >= 2"""


# Reports that need satellite versions, stated in SQL (every batch published).


_LINKED = with_satellites(CUSTOMER_SATELLITE_CTES, PRODUCT_SATELLITE_CTES) + "," + LINK_ROWS_SQL

CUSTOMER_SALES_TOTALS_SQL = _LINKED + """
SELECT h.customer_id, count(l.sales_link_id) AS link_rows, count(DISTINCT l.hub_product_id) AS distinct_products,
       coalesce(sum(l.quantity), 0) AS total_quantity, min(l.sale_date) AS first_sale, max(l.sale_date) AS last_sale,
       any_value(v.hub_income_range) AS current_income_range
FROM hub_c h LEFT JOIN link l USING (hub_customer_id)
LEFT JOIN sc_versions v ON v.hub_customer_id = h.hub_customer_id AND v.is_current
GROUP BY h.customer_id"""

INCOME_RANGE_SALES_SQL = _LINKED + """
SELECT v.hub_income_range AS income_range, count(*) AS link_rows, count(DISTINCT l.hub_customer_id) AS customers,
       sum(l.quantity) AS total_quantity
FROM link l JOIN sc_versions v ON v.hub_customer_id = l.hub_customer_id AND v.is_current
GROUP BY v.hub_income_range"""

COUNTRY_SHARE_SQL = _LINKED + """
SELECT v.hub_country AS country, count(DISTINCT l.hub_customer_id) AS customers, sum(l.quantity) AS total_quantity,
       CAST(sum(l.quantity) AS DOUBLE) / (SELECT CAST(sum(quantity) AS DOUBLE) FROM link) AS share
FROM link l JOIN sc_versions v ON v.hub_customer_id = l.hub_customer_id AND v.is_current
GROUP BY v.hub_country"""

TOP_10_PRODUCTS_SQL = _LINKED + """,
  per AS (SELECT h.product_id, l.hub_product_id, sum(l.quantity) AS total_quantity, count(*) AS link_rows
          FROM link l JOIN hub_p h USING (hub_product_id) GROUP BY h.product_id, l.hub_product_id)
SELECT CAST(row_number() OVER (ORDER BY per.total_quantity DESC, per.product_id) AS INTEGER) AS rank, per.product_id,
       per.total_quantity, per.link_rows, v.hub_product_category AS current_category
FROM per LEFT JOIN sp_versions v ON v.hub_product_id = per.hub_product_id AND v.is_current
QUALIFY rank <= 10"""

RANGE_CATEGORY_ROLLUP_SQL = _LINKED + """,
  per AS (SELECT l.sale_range, v.hub_product_category AS product_category, count(*) AS n, sum(l.quantity) AS q
          FROM link l LEFT JOIN sp_versions v ON v.hub_product_id = l.hub_product_id AND v.is_current
          GROUP BY l.sale_range, v.hub_product_category)
SELECT 0 AS level, sale_range, product_category, n AS link_rows, q AS total_quantity FROM per
UNION ALL SELECT 1, sale_range, NULL, sum(n), sum(q) FROM per GROUP BY sale_range
UNION ALL SELECT 2, NULL, NULL, sum(n), sum(q) FROM per"""

SALES_AS_OF_SALE_SQL = _LINKED + """,
  cv AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY hub_customer_id ORDER BY effective_from) = 1
                        THEN TIMESTAMP '0001-01-01 00:00:00' ELSE effective_from END AS valid_from FROM sc_versions),
  pv AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY hub_product_id ORDER BY effective_from) = 1
                        THEN TIMESTAMP '0001-01-01 00:00:00' ELSE effective_from END AS valid_from FROM sp_versions),
  enriched AS (
    SELECT l.sales_link_id, hc.customer_id, hp.product_id, l.sale_date, l.quantity, c.hub_income_range AS income_range,
           c.hub_country AS country, p.hub_product_category AS product_category, p.hub_company AS company
    FROM link l JOIN hub_c hc USING (hub_customer_id) JOIN hub_p hp USING (hub_product_id)
    JOIN cv c ON c.hub_customer_id = l.hub_customer_id AND c.valid_from <= l.sale_date AND l.sale_date < c.effective_to
    JOIN pv p ON p.hub_product_id = l.hub_product_id AND p.valid_from <= l.sale_date AND l.sale_date < p.effective_to)
SELECT * FROM enriched"""

CATEGORY_SALES_BY_YEAR_SQL = SALES_AS_OF_SALE_SQL.replace(
    "SELECT * FROM enriched",
    "SELECT product_category, CAST(year(sale_date) AS INTEGER) AS sale_year, count(*) AS link_rows, "
    "sum(quantity) AS total_quantity FROM enriched GROUP BY ALL")
