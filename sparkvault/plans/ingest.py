"""Jobs over the raw inputs: landing-file parsing, staging admission and collapsing, key
assignment, and reports on what the staging rules refuse or resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.model import CUSTOMER_SAT, PRODUCT_SAT
from sparkvault.operators.keys import dense_keys
from sparkvault.operators.staging import collapse, variants_report
from sparkvault.sources.feeds import Inputs, admitted_all, feed_staged
from sparkvault.sources.landing import CUSTOMER_FILE, PRODUCT_FILE, SALES_FILE, malformed_lines, parse_file


def parse_customer_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Well-formed lines of the initial customer files, typed by the declared layout."""
    return parse_file(Inputs(spark, input_dir).landing(), CUSTOMER_FILE)


def parse_product_file(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_file(Inputs(spark, input_dir).landing(), PRODUCT_FILE)


def parse_sales_file(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_file(Inputs(spark, input_dir).landing(), SALES_FILE)


def malformed_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every malformed landing line with its reason, and whether its file fails the load."""
    return malformed_lines(Inputs(spark, input_dir).landing())


def admit_staged_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed rows refused by the staging rules, with the first rule each one breaks."""
    return admitted_all(Inputs(spark, input_dir))[3]


def _collapsed(spark: SparkSession, input_dir: str, spec) -> DataFrame:
    inputs = Inputs(spark, input_dir)
    ok_c, ok_p, _, _ = admitted_all(inputs)
    rows = ok_c if spec is CUSTOMER_SAT else ok_p
    winners, conflicts = collapse(rows, spec, F.col("_arrival"))
    # A batch with a conflict fails as a whole, so it stages nothing.
    failed = conflicts.select("batch_no").distinct()
    return winners.join(failed, "batch_no", "left_anti").select(
        F.col("batch_no").cast("int"), spec.hub.business_key, *spec.attribute_names
    )


def collapse_staged_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return _collapsed(spark, input_dir, CUSTOMER_SAT)


def collapse_staged_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return _collapsed(spark, input_dir, PRODUCT_SAT)


def staged_conflicts_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers staged more than once in a batch with differing values, and the winner."""
    ok_c = admitted_all(Inputs(spark, input_dir))[0].withColumnRenamed("_arrival", "received_at")
    return variants_report(ok_c, CUSTOMER_SAT, "received_at")


def assign_surrogate_keys(spark: SparkSession, input_dir: str, last_id: int = 0) -> DataFrame:
    """Dense surrogate ids for the distinct customer ids of the sales feed, in key order."""
    sales = Inputs(spark, input_dir).sales_feed()
    nr = dense_keys(sales, "customer_id", "surrogate_id", last_id)
    return nr.frame.select("customer_id", "surrogate_id")


def quarantine_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refused staged rows per batch, source and reason, with their share of the feed rows."""
    inputs = Inputs(spark, input_dir)
    refused = admitted_all(inputs)[3]
    customers, products, sales = feed_staged(inputs)
    totals = (
        customers.select("batch_no", F.lit("customer").alias("source"))
        .unionByName(products.select("batch_no", F.lit("product").alias("source")))
        .unionByName(sales.select("batch_no", F.lit("sale").alias("source")))
        .groupBy("batch_no", "source").agg(F.count(F.lit(1)).alias("_all"))
    )
    counts = refused.groupBy("batch_no", "source", "reason").agg(F.count(F.lit(1)).alias("refused_rows"))
    return counts.join(totals, ["batch_no", "source"]).select(
        F.col("batch_no").cast("int"), "source", "reason", F.col("refused_rows").cast("long"),
        (F.col("refused_rows") / F.col("_all")).cast("double").alias("share"),
    )


IDENTITY = ["transaction_id", "customer_id", "product_id", "quantity", "sale_date"]


def duplicate_sales_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per batch: rows, exact repeats (all but one of each group of equal rows) and re-sends of a
    sale first delivered in an earlier batch."""
    inputs = Inputs(spark, input_dir)
    sales = inputs.sales_feed()
    cols = sales.columns
    repeats = sales.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_extra")).groupBy("batch_no").agg(
        F.sum("_extra").alias("exact_repeats"), F.sum(F.col("_extra") + 1).alias("rows")
    )
    from pyspark.sql import Window

    per_identity = sales.groupBy(*IDENTITY, "batch_no").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("batch_no").over(Window.partitionBy(*IDENTITY))
    resends = (
        per_identity.withColumn("_first", first)
        .filter(F.col("batch_no") > F.col("_first"))
        .groupBy("batch_no").agg(F.sum("_n").alias("resends"))
    )
    batches = inputs.batches().filter(F.col("batch_no") >= 1).select("batch_no")
    return batches.join(repeats, "batch_no", "left").join(resends, "batch_no", "left").select(
        F.col("batch_no").cast("int"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
        F.coalesce(F.col("resends"), F.lit(0)).cast("long").alias("resends"),
    )


def late_sales_report(spark: SparkSession, input_dir: str, late_days: int = 90) -> DataFrame:
    """Per batch: sales dated well before the batch's delivery window, and those among them that
    fall into a date range already closed when the window opened."""
    from sparkvault.functions.columns import sale_range

    inputs = Inputs(spark, input_dir)
    calendar = inputs.batches().select("batch_no", "load_ts")
    previous = calendar.select((F.col("batch_no") + 1).alias("batch_no"), F.col("load_ts").alias("window_start"))
    window = calendar.join(previous, "batch_no", "left")
    sales = inputs.sales_feed().filter(F.col("sale_date").isNotNull()).select(
        F.col("batch_no").cast("int"), F.col("sale_date").cast("timestamp_ntz").alias("sale_date")
    )
    joined = sales.join(window.select("batch_no", "window_start"), "batch_no")
    late = F.col("sale_date") < (F.col("window_start") - F.expr(f"INTERVAL {late_days} DAYS"))
    past = late & (sale_range("sale_date") < sale_range("window_start"))
    stats = joined.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late_rows"),
        F.sum(F.when(past, 1).otherwise(0)).alias("past_range_rows"),
        F.min("sale_date").alias("oldest_sale_date"),
    )
    batches = calendar.filter(F.col("batch_no") >= 1).select("batch_no")
    return batches.join(stats, "batch_no", "left").select(
        F.col("batch_no").cast("int"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.col("past_range_rows"), F.lit(0)).cast("long").alias("past_range_rows"),
        "oldest_sale_date",
    )


# The same results stated in SQL over the input tables, used to test the jobs above.

PARSED_CUSTOMER_LINES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM landing_lines WHERE starts_with(file_name, 'customers_') AND line_no > 1
)
SELECT file_name, line_no,
       TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS customer_id, NULLIF(f[2], '') AS personal_id,
       NULLIF(f[3], '') AS country, TRY_CAST(NULLIF(f[4], '') AS INTEGER) AS year_of_birth,
       NULLIF(f[5], '') AS income_range, NULLIF(f[7], '') AS first_name, NULLIF(f[8], '') AS last_name
FROM lines
WHERE len(f) = 8
  AND (f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
"""

PARSED_PRODUCT_LINES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM landing_lines WHERE starts_with(file_name, 'products') AND line_no > 1
)
SELECT file_name, line_no,
       TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS product_id, NULLIF(f[2], '') AS company,
       TRY_CAST(NULLIF(f[3], '') AS INTEGER) AS premium, NULLIF(f[5], '') AS product_category,
       NULLIF(f[6], '') AS product_detail
FROM lines
WHERE len(f) = 6
  AND (f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
  AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
"""

PARSED_SALES_LINES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM landing_lines WHERE starts_with(file_name, 'sales_') AND line_no > 1
), typed AS (
  SELECT file_name, line_no, f,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_STRPTIME(f[5], '%Y-%m-%d')
              WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') END AS ts
  FROM lines WHERE len(f) = 5
)
SELECT file_name, line_no,
       TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS transaction_id, TRY_CAST(NULLIF(f[2], '') AS BIGINT) AS customer_id,
       TRY_CAST(NULLIF(f[3], '') AS BIGINT) AS product_id, TRY_CAST(NULLIF(f[4], '') AS DECIMAL(10,2)) AS quantity,
       CASE WHEN f[5] <> '' THEN ts END AS sale_date
FROM typed
WHERE (f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
  AND (f[2] = '' OR (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL))
  AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
  AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]{1,8}(\.[0-9]{1,2})?'))
  AND (f[5] = '' OR ts IS NOT NULL)
"""

REFUSED_FEED_ROWS_SQL = r"""
SELECT 'customer' AS source, batch_no, customer_id AS business_key,
       CASE WHEN customer_id IS NULL THEN 'missing business key'
            WHEN personal_id IS NULL THEN 'missing personal_id'
            ELSE 'value too long' END AS reason
FROM customer_feed
WHERE customer_id IS NULL OR personal_id IS NULL
   OR length(rtrim(personal_id)) > 50 OR length(rtrim(country)) > 50 OR length(rtrim(income_range)) > 50
   OR length(rtrim(first_name)) > 100 OR length(rtrim(last_name)) > 100
UNION ALL
SELECT 'product', batch_no, product_id,
       CASE WHEN product_id IS NULL THEN 'missing business key' ELSE 'value too long' END
FROM product_feed
WHERE product_id IS NULL OR length(rtrim(company)) > 100 OR length(rtrim(product_category)) > 100
   OR length(rtrim(product_detail)) > 100
UNION ALL
SELECT 'sale', batch_no, transaction_id,
       CASE WHEN quantity IS NULL THEN 'missing quantity' ELSE 'missing sale_date' END
FROM sales_feed
WHERE quantity IS NULL OR sale_date IS NULL
"""

CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS surrogate_id
FROM (SELECT DISTINCT customer_id FROM sales_feed WHERE customer_id IS NOT NULL)
"""

SALES_DUPLICATES_SQL = """
WITH repeats AS (
  SELECT batch_no, sum(n) AS rows, sum(n - 1) AS exact_repeats
  FROM (SELECT batch_no, count(*) AS n FROM sales_feed
        GROUP BY transaction_id, customer_id, product_id, quantity, sale_date, batch_no, received_at)
  GROUP BY batch_no
), ident AS (
  SELECT transaction_id, customer_id, product_id, quantity, sale_date, batch_no, count(*) AS n,
         min(batch_no) OVER (PARTITION BY transaction_id, customer_id, product_id, quantity, sale_date) AS first_batch
  FROM sales_feed GROUP BY transaction_id, customer_id, product_id, quantity, sale_date, batch_no
), resends AS (
  SELECT batch_no, sum(n) AS resends FROM ident WHERE batch_no > first_batch GROUP BY batch_no
)
SELECT b.batch_no, coalesce(r.rows, 0) AS rows, coalesce(r.exact_repeats, 0) AS exact_repeats,
       coalesce(s.resends, 0) AS resends
FROM load_batches b LEFT JOIN repeats r USING (batch_no) LEFT JOIN resends s USING (batch_no)
WHERE b.batch_no >= 1
"""

_CUSTOMER_ADMITTED_WHERE = """customer_id IS NOT NULL AND personal_id IS NOT NULL
      AND coalesce(length(rtrim(personal_id)) <= 50, true) AND coalesce(length(rtrim(country)) <= 50, true)
      AND coalesce(length(rtrim(income_range)) <= 50, true) AND coalesce(length(rtrim(first_name)) <= 100, true)
      AND coalesce(length(rtrim(last_name)) <= 100, true)"""
_PRODUCT_ADMITTED_WHERE = """product_id IS NOT NULL AND coalesce(length(rtrim(company)) <= 100, true)
      AND coalesce(length(rtrim(product_category)) <= 100, true) AND coalesce(length(rtrim(product_detail)) <= 100, true)"""


def _collapsed_feed_sql(feed: str, key: str, cols: str, admitted_where: str) -> str:
    return f"""
WITH admitted AS (SELECT * FROM {feed} WHERE {admitted_where}),
variants AS (SELECT batch_no, {key}, {cols}, max(received_at) AS arrival FROM admitted GROUP BY ALL),
top AS (SELECT *, count(*) OVER (PARTITION BY batch_no, {key}) AS n
        FROM (SELECT *, max(arrival) OVER (PARTITION BY batch_no, {key}) AS latest FROM variants) WHERE arrival = latest),
failed AS (SELECT DISTINCT batch_no FROM top WHERE n > 1)
SELECT batch_no, {key}, {cols} FROM top WHERE n = 1 AND batch_no NOT IN (SELECT batch_no FROM failed)"""


COLLAPSED_CUSTOMERS_SQL = _collapsed_feed_sql(
    "customer_feed", "customer_id", "personal_id, country, year_of_birth, income_range, first_name, last_name",
    _CUSTOMER_ADMITTED_WHERE)
COLLAPSED_PRODUCTS_SQL = _collapsed_feed_sql(
    "product_feed", "product_id", "company, premium, product_category, product_detail", _PRODUCT_ADMITTED_WHERE)

CUSTOMER_CONFLICTS_SQL = f"""
WITH admitted AS (SELECT * FROM customer_feed WHERE {_CUSTOMER_ADMITTED_WHERE}),
variants AS (SELECT batch_no, customer_id, personal_id, country, year_of_birth, income_range, first_name, last_name,
                    max(received_at) AS arrival, count(*) AS n FROM admitted GROUP BY ALL),
per AS (SELECT batch_no, customer_id, count(*) AS variants, sum(n) AS rows, max(arrival) AS winner_received_at
        FROM variants GROUP BY batch_no, customer_id)
SELECT p.batch_no, p.customer_id, p.variants, p.rows, p.winner_received_at,
       (SELECT count(*) FROM variants v WHERE v.batch_no = p.batch_no AND v.customer_id = p.customer_id
                                          AND v.arrival = p.winner_received_at) > 1 AS tie
FROM per p WHERE p.variants >= 2"""

QUARANTINE_SUMMARY_SQL = f"""
WITH refused AS ({REFUSED_FEED_ROWS_SQL}),
totals AS (SELECT 'customer' AS source, batch_no, count(*) AS n FROM customer_feed GROUP BY batch_no
           UNION ALL SELECT 'product', batch_no, count(*) FROM product_feed GROUP BY batch_no
           UNION ALL SELECT 'sale', batch_no, count(*) FROM sales_feed GROUP BY batch_no)
SELECT r.batch_no, r.source, r.reason, count(*) AS refused_rows, count(*) / any_value(t.n) AS share
FROM refused r JOIN totals t USING (source, batch_no) GROUP BY r.batch_no, r.source, r.reason"""

_INT = "(f[{i}] = '' OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL))"

MALFORMED_LINES_SQL = rf"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM landing_lines WHERE line_no > 1),
judged AS (
  SELECT file_name, line_no,
    CASE WHEN starts_with(file_name, 'customers_') THEN
           CASE WHEN len(f) <> 8 THEN 'wrong field count'
                WHEN NOT ({_INT.format(i=1, t='BIGINT')} AND {_INT.format(i=4, t='INTEGER')}) THEN 'bad value' END
         WHEN starts_with(file_name, 'products') THEN
           CASE WHEN len(f) <> 6 THEN 'wrong field count'
                WHEN NOT ({_INT.format(i=1, t='BIGINT')} AND {_INT.format(i=3, t='INTEGER')}) THEN 'bad value' END
         WHEN starts_with(file_name, 'sales_') THEN
           CASE WHEN len(f) <> 5 THEN 'wrong field count'
                WHEN NOT ({_INT.format(i=1, t='BIGINT')} AND {_INT.format(i=2, t='BIGINT')} AND {_INT.format(i=3, t='BIGINT')}
                          AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]{{1,8}}(\.[0-9]{{1,2}})?'))
                          AND (f[5] = '' OR (regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(f[5], '%Y-%m-%d') IS NOT NULL)
                               OR (regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                                   AND TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL)))
                THEN 'bad value' END
    END AS reason
  FROM lines)
SELECT file_name, line_no, reason, count(*) OVER (PARTITION BY file_name) > 10 AS file_fails
FROM judged WHERE reason IS NOT NULL"""

LATE_SALES_SQL = """
WITH cal AS (SELECT b.batch_no, p.load_ts AS window_start FROM load_batches b
             LEFT JOIN load_batches p ON p.batch_no = b.batch_no - 1),
s AS (SELECT f.batch_no, f.sale_date, c.window_start,
             f.sale_date < c.window_start - INTERVAL 90 DAY AS late,
             CASE WHEN f.sale_date < TIMESTAMP '2022-01-01' THEN 1 WHEN f.sale_date < TIMESTAMP '2023-01-01' THEN 2
                  WHEN f.sale_date < TIMESTAMP '2024-01-01' THEN 3 ELSE 4 END AS sale_range,
             CASE WHEN c.window_start < TIMESTAMP '2022-01-01' THEN 1 WHEN c.window_start < TIMESTAMP '2023-01-01' THEN 2
                  WHEN c.window_start < TIMESTAMP '2024-01-01' THEN 3 ELSE 4 END AS window_range
      FROM sales_feed f JOIN cal c USING (batch_no) WHERE f.sale_date IS NOT NULL)
SELECT b.batch_no, count(s.sale_date) AS rows,
       coalesce(sum(CASE WHEN s.late THEN 1 ELSE 0 END), 0) AS late_rows,
       coalesce(sum(CASE WHEN s.late AND s.sale_range < s.window_range THEN 1 ELSE 0 END), 0) AS past_range_rows,
       min(s.sale_date) AS oldest_sale_date
FROM load_batches b LEFT JOIN s USING (batch_no) WHERE b.batch_no >= 1 GROUP BY b.batch_no"""
