"""Building the warehouse: the initial load, incremental batches, recovery, and the jobs that
report on them.

`build` runs batch 0 from the landing files and then every incremental batch in batch_no order,
each published all or nothing; a failed batch stops the run. Because published batches are
skipped, `build` is also how a stopped run resumes: it continues at the first unpublished batch
and ignores leftovers of the stopped attempt.

Functions taking `(spark, input_dir)` are the jobs a caller runs against a folder of input
tables. They share one warehouse per input folder, kept under the session's
`spark.checkpoint.dir`; it is built on first use and reused afterwards.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.columns import ntz
from sparkvault.model import (
    OPEN_END,
    REPLAY_SKIPPED,
    TABLES,
    VAULT_TABLES,
)
from sparkvault.operators import checks
from sparkvault.plans.warehouse import (
    BatchFailed,
    LoadInterrupted,
    LoadState,
    Warehouse,
    load_state,
    new_attempt_id,
    nonempty,
    run_batch,
    selected,
    warehouse_lock,
)
from sparkvault.plans.ingest import PARSED_CUSTOMER_LINES_SQL, PARSED_PRODUCT_LINES_SQL, PARSED_SALES_LINES_SQL
from sparkvault.sources.feeds import Inputs, staged_batch
from sparkvault.sources.landing import LAYOUTS, malformed, with_file_verdict

#: Per warehouse, the batch whose data made it fail and the version of the input tables it was in.
_FAILED: dict[str, tuple[int, tuple[int, int]]] = {}
#: Where a warehouse keeps the malformed landing lines: file, line number and reason.
MALFORMED = "malformed_lines"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate state, from the session's settings."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the warehouse")
    return folder.rstrip("/")


#: Changes when stored tables would come out differently; a warehouse loaded by other rules is left alone.
LOAD_RULES = 2


def _name_of(input_dir: str) -> str:
    """Identifies an input folder. Its contents play no part: a delivery added to it belongs to the
    same warehouse, which then loads only the new batches."""
    path = input_dir.rstrip("/") if ":/" in input_dir else os.path.abspath(input_dir)
    return hashlib.sha1(f"{path} {LOAD_RULES}".encode()).hexdigest()[:16]


def warehouse_root(spark: SparkSession, input_dir: str) -> str:
    return f"{shared_folder(spark)}/sparkvault/{_name_of(input_dir)}/warehouse"


def scratch_root(spark: SparkSession, input_dir: str, purpose: str) -> str:
    """A fresh warehouse folder for a job that must not touch the shared warehouse."""
    return f"{shared_folder(spark)}/sparkvault/{_name_of(input_dir)}/{purpose}-{uuid.uuid4().hex[:12]}"


def build(wh: Warehouse, inputs: Inputs, through: int | None = None, stop_at: int | None = None,
          fault_at: int | None = None, one_at_a_time: bool = False) -> BatchFailed | None:
    """Load every batch up to `through` (default: all) that is not published yet, in order.

    Pending batches are loaded in one set-based pass where possible (`catch_up`), and one at a
    time from the first batch that pass leaves out. Stops at the first failed batch and returns
    its failure. `stop_at` interrupts the run after the hub writes of that batch and `fault_at`
    plants a repeated hub key in that batch; both force batch-at-a-time loading."""
    calendar = inputs.calendar()
    wh.unpin()
    wh.order = sorted(calendar)
    last = max(calendar) if through is None else through
    published = wh.published()
    pending = [b for b in wh.order if b <= last and b not in published]
    if not pending:
        return None
    if published:
        return load_pending(wh, inputs.without(wh.withdrawn()), load_state(wh), pending, stop_at, fault_at, one_at_a_time)
    with inputs.landing_held():
        # With a failing file, the batch-at-a-time path fails the initial load and logs why.
        one_at_a_time = _keep_malformed_lines(wh, inputs) or one_at_a_time
        return load_pending(wh, inputs.without(wh.withdrawn()), load_state(wh), pending, stop_at, fault_at, one_at_a_time)


def _keep_malformed_lines(wh: Warehouse, inputs: Inputs) -> bool:
    """Store the malformed landing lines, whether or not the initial load succeeds; the latest attempt's
    lines count. Returns whether some file has more of them than tolerated."""
    kept = f"{wh.path(MALFORMED)}/attempt={new_attempt_id()}"
    judged = with_file_verdict(malformed([inputs.split(layout) for layout in LAYOUTS]))
    judged.write.parquet(kept)
    return nonempty(wh.spark.read.schema(judged.schema).parquet(kept).filter("file_fails"))


def load_pending(wh: Warehouse, inputs: Inputs, state: LoadState, pending: list[int], stop_at: int | None = None,
                 fault_at: int | None = None, one_at_a_time: bool = False) -> BatchFailed | None:
    """Load the given batches on top of `state`, as `build` describes."""
    from sparkvault.plans.catchup import catch_up

    if not one_at_a_time and stop_at is None and fault_at is None:
        catch_up(wh, inputs, state, pending)
    calendar = inputs.calendar()
    for k in pending:
        if k in state.published:
            continue
        try:
            run_batch(
                wh, staged_batch(inputs, k), calendar[k], initial=(k == 0),
                fault="duplicate_hub_key" if fault_at == k else None,
                stop_after="hubs" if stop_at == k else None,
                state=state,
            )
        except BatchFailed as err:
            return err
    return None


def shared_warehouse(spark: SparkSession, input_dir: str, through: int | None = None) -> Warehouse:
    """The warehouse of an input folder, built through `through` (default: every batch). A batch that
    failed for its data is tried again once the input tables have changed; one that failed for
    another reason, such as a lost machine, is tried again by the next job."""
    root = warehouse_root(spark, input_dir)
    wh = Warehouse(spark, root)
    with warehouse_lock(root):
        inputs = Inputs(spark, input_dir)
        if root in _FAILED:
            failed_at, version = _FAILED[root]
            if (through is None or through >= failed_at) and version == inputs.version():
                wh.order = sorted(inputs.calendar())
                return wh.pin()
        version = inputs.version()
        err = build(wh, inputs, through)
        if err is None:
            _FAILED.pop(root, None)
        elif err.__cause__ is None:  # otherwise an unexpected error lies behind it
            _FAILED[root] = err.batch_no, version
    return wh.pin()


# Jobs over the load itself

def load_all_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the whole warehouse; rows added per batch and table."""
    return shared_warehouse(spark, input_dir).rows_added()


def initial_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch 0 into an empty warehouse; row count of each vault table after it (0 on failure)."""
    wh = shared_warehouse(spark, input_dir, through=0)
    published = wh.published()
    grid = spark.createDataFrame([(t,) for t in VAULT_TABLES], "table_name string")
    if 0 not in published:
        return grid.select("table_name", F.lit(0).cast("long").alias("row_count"))
    added = wh.rows_added(VAULT_TABLES).filter(F.col("batch_no") == 0)
    return grid.join(added, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("row_count")
    )


def load_batch(spark: SparkSession, input_dir: str, k: int = 1) -> DataFrame:
    """Load incremental batch k (after batches 0 to k-1); rows it added per table."""
    wh = shared_warehouse(spark, input_dir, through=k)
    grid = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    added = wh.rows_added().filter(F.col("batch_no") == k)
    return grid.join(added, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("rows_added")
    )


def replay_published_batch(spark: SparkSession, input_dir: str, k: int = 1) -> DataFrame:
    """Submit an already published batch again: nothing changes and the skip is logged."""
    wh = shared_warehouse(spark, input_dir)
    inputs = Inputs(spark, input_dir)
    before = wh.row_counts()
    with warehouse_lock(wh.root):
        run_batch(wh, staged_batch(inputs, k), inputs.calendar()[k], initial=(k == 0))
    after = wh.row_counts()
    return spark.createDataFrame(
        [(t, before[t], after[t]) for t in TABLES], "table_name string, rows_before bigint, rows_after bigint"
    )


def fail_batch_cleanly(spark: SparkSession, input_dir: str, k: int = 1) -> DataFrame:
    """Plant a repeated hub key in batch k after its hub writes; the batch must publish nothing.

    Runs in a fresh warehouse holding batches 0 to k-1, so the shared one is untouched."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, scratch_root(spark, input_dir, "fault"))
    err = build(wh, inputs, through=k - 1)
    if err is not None:
        raise err
    before = wh.row_counts(VAULT_TABLES)
    failure = build(wh, inputs, through=k, fault_at=k)
    if failure is None:
        raise RuntimeError(f"batch {k} published despite the planted fault")
    after = wh.row_counts(VAULT_TABLES)
    return spark.createDataFrame(
        [(t, before[t], after[t]) for t in VAULT_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def resume_after_stop(spark: SparkSession, input_dir: str, stop_at: int = 2) -> DataFrame:
    """Stop a full build after the hub writes of batch `stop_at`, restart it, and report rows
    added per batch. Runs in a fresh warehouse."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, scratch_root(spark, input_dir, "resume"))
    try:
        build(wh, inputs, stop_at=stop_at)
    except LoadInterrupted:
        pass
    build(wh, inputs)
    return wh.rows_added()


def load_audit_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit rows of the incremental batches: the published attempt of each batch, or the last
    failed attempt of a batch that never published."""
    wh = shared_warehouse(spark, input_dir)
    log = wh.log().filter((F.col("batch_no") >= 1) & (F.col("process_name") != REPLAY_SKIPPED))
    published = wh.published()
    ok = log.filter(selected(published, "batch_no"))
    failed_batches = log.filter(~F.col("batch_no").isin(list(published))).groupBy("batch_no").agg(
        F.max("attempt").alias("attempt")
    )
    failed = log.join(failed_batches, ["batch_no", "attempt"], "left_semi")
    return ok.unionByName(failed).select(
        F.col("batch_no").cast("int"), "process_name", "log_message", F.col("error_code").cast("int")
    )


# The loaded tables

def _view(spark, input_dir, table) -> DataFrame:
    return shared_warehouse(spark, input_dir).view(table)


def load_hub_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "hub_customer").select("hub_customer_id", "customer_id", "load_date", "record_source")


def load_hub_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "hub_product").select("hub_product_id", "product_id", "load_date", "record_source")


SAT_CUSTOMER_COLUMNS = ["sat_customer_id", "hub_customer_id", "hub_personal_id", "hub_country",
                        "hub_year_of_birth", "hub_income_range", "hub_first_name", "hub_last_name",
                        "effective_from", "effective_to", "is_current"]
SAT_PRODUCT_COLUMNS = ["sat_product_id", "hub_product_id", "hub_company", "hub_premium",
                       "hub_product_category", "hub_product_detail", "effective_from", "effective_to", "is_current"]
LINK_COLUMNS = ["sales_link_id", "hub_customer_id", "hub_product_id", "quantity", "sale_date", "sale_range"]
UNMATCHED_COLUMNS = ["log_id", "customer_id", "product_id", "quantity", "sale_date", "reason", "log_date"]


def load_sat_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "sat_customer").select(*SAT_CUSTOMER_COLUMNS)


def load_sat_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "sat_product").select(*SAT_PRODUCT_COLUMNS)


def load_link_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "link_sales").select(*LINK_COLUMNS)


def log_unmatched_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return _view(spark, input_dir, "unmatched_sales_log").select(*UNMATCHED_COLUMNS)


def _batch0(spark, input_dir, table) -> DataFrame:
    wh = shared_warehouse(spark, input_dir, through=0)
    return wh.stored(table).filter(F.col("batch_id") == 0)


def bulk_hub_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    return _batch0(spark, input_dir, "hub_customer").select("hub_customer_id", "customer_id", "load_date", "record_source")


def bulk_hub_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return _batch0(spark, input_dir, "hub_product").select("hub_product_id", "product_id", "load_date", "record_source")


def _as_first_versions(df: DataFrame, columns) -> DataFrame:
    """Versions as they stood right after batch 0: all open and current."""
    return df.withColumn("effective_to", ntz(OPEN_END)).withColumn(
        "is_current", F.lit(True)
    ).select(*columns)


def bulk_sat_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    return _as_first_versions(_batch0(spark, input_dir, "sat_customer"), SAT_CUSTOMER_COLUMNS)


def bulk_sat_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return _as_first_versions(_batch0(spark, input_dir, "sat_product"), SAT_PRODUCT_COLUMNS)


def bulk_link_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return _batch0(spark, input_dir, "link_sales").select(*LINK_COLUMNS)


def insert_returning_keys(spark: SparkSession, input_dir: str, k: int = 1) -> DataFrame:
    """Business keys batch k added to each hub, with their new surrogate keys."""
    wh = shared_warehouse(spark, input_dir, through=k)
    load_ts = Inputs(spark, input_dir).calendar()[k]
    parts = []
    for hub, table, bk, hk in (("customer", "hub_customer", "customer_id", "hub_customer_id"),
                               ("product", "hub_product", "product_id", "hub_product_id")):
        parts.append(
            wh.view(table).filter(F.col("load_date") == ntz(load_ts)).select(
                F.lit(hub).alias("hub"), F.col(bk).alias("business_key"), F.col(hk).alias("hub_key")
            )
        )
    return parts[0].unionByName(parts[1])


def backfill_hub_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every admitted customer feed row stamped with the hub key of its customer."""
    from sparkvault.operators.staging import admit

    wh = shared_warehouse(spark, input_dir)
    feed = Inputs(spark, input_dir).customer_feed()
    admitted, _ = admit(feed, "customer")
    published = [b for b in wh.published() if b >= 1]
    hub = wh.view("hub_customer").select("customer_id", "hub_customer_id")
    return admitted.filter(F.col("batch_no").isin(published)).join(hub, "customer_id", "inner").select(
        F.col("batch_no").cast("int"), "customer_id", F.col("received_at").cast("timestamp_ntz"),
        "hub_customer_id",
    )


# Integrity checks

def _check_tables(spark, input_dir) -> dict[str, DataFrame]:
    wh = shared_warehouse(spark, input_dir)
    tables = {t: wh.view(t) for t in VAULT_TABLES}
    tables["load_log"] = wh.log().filter(selected(wh.published(), "batch_no"))
    return tables


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.check_unique(_check_tables(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_check_tables(spark, input_dir))


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.check_not_null(_check_tables(spark, input_dir))


def check_column_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.check_column_domains(_check_tables(spark, input_dir))


def validate_vault(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.validate(_check_tables(spark, input_dir))






# The loaded hubs, link and reject log stated in SQL over the input tables, for a warehouse where
# every batch publishes. A key belongs to the first batch that admits it; a sale resolves a key
# of its own or an earlier batch; ids follow batch order, then the load's own order.


ADMITTED_CUSTOMERS_SQL = f"""
  parsed_customers AS ({PARSED_CUSTOMER_LINES_SQL}),
  staged_customers AS (
    SELECT 0 AS batch_no, customer_id, personal_id, country, income_range, first_name, last_name FROM parsed_customers
    UNION ALL
    SELECT batch_no, customer_id, personal_id, country, income_range, first_name, last_name FROM customer_feed),
  admitted_customers AS (
    SELECT * FROM staged_customers
    WHERE customer_id IS NOT NULL AND personal_id IS NOT NULL
      AND coalesce(length(rtrim(personal_id)) <= 50, true) AND coalesce(length(rtrim(country)) <= 50, true)
      AND coalesce(length(rtrim(income_range)) <= 50, true) AND coalesce(length(rtrim(first_name)) <= 100, true)
      AND coalesce(length(rtrim(last_name)) <= 100, true)),
  hub_c AS (
    SELECT row_number() OVER (ORDER BY f.batch_no, f.customer_id) AS hub_customer_id, f.customer_id,
           b.load_ts AS load_date,
           CASE WHEN f.batch_no = 0 THEN 'InitialLoad' ELSE 'Staging' END AS record_source, f.batch_no AS hub_batch
    FROM (SELECT customer_id, min(batch_no) AS batch_no FROM admitted_customers GROUP BY customer_id) f
    JOIN load_batches b USING (batch_no))"""

ADMITTED_PRODUCTS_SQL = f"""
  parsed_products AS ({PARSED_PRODUCT_LINES_SQL}),
  staged_products AS (
    SELECT 0 AS batch_no, product_id, company, product_category, product_detail FROM parsed_products
    UNION ALL
    SELECT batch_no, product_id, company, product_category, product_detail FROM product_feed),
  admitted_products AS (
    SELECT * FROM staged_products
    WHERE product_id IS NOT NULL AND coalesce(length(rtrim(company)) <= 100, true)
      AND coalesce(length(rtrim(product_category)) <= 100, true) AND coalesce(length(rtrim(product_detail)) <= 100, true)),
  hub_p AS (
    SELECT row_number() OVER (ORDER BY f.batch_no, f.product_id) AS hub_product_id, f.product_id,
           b.load_ts AS load_date,
           CASE WHEN f.batch_no = 0 THEN 'InitialLoad' ELSE 'Staging' END AS record_source, f.batch_no AS hub_batch
    FROM (SELECT product_id, min(batch_no) AS batch_no FROM admitted_products GROUP BY product_id) f
    JOIN load_batches b USING (batch_no))"""

RESOLVED_SALES_SQL = f"""
  parsed_sales AS ({PARSED_SALES_LINES_SQL}),
  admitted_sales AS (
    SELECT 0 AS batch_no, customer_id, product_id, quantity, sale_date FROM parsed_sales
    WHERE quantity IS NOT NULL AND sale_date IS NOT NULL
    UNION ALL
    SELECT batch_no, customer_id, product_id, quantity, sale_date FROM sales_feed
    WHERE quantity IS NOT NULL AND sale_date IS NOT NULL),
  resolved_sales AS (
    SELECT s.*, c.hub_customer_id, p.hub_product_id
    FROM admitted_sales s
    LEFT JOIN hub_c c ON c.customer_id = s.customer_id AND c.hub_batch <= s.batch_no
    LEFT JOIN hub_p p ON p.product_id = s.product_id AND p.hub_batch <= s.batch_no)"""

WAREHOUSE_CTES = f"WITH {ADMITTED_CUSTOMERS_SQL},\n{ADMITTED_PRODUCTS_SQL},\n{RESOLVED_SALES_SQL}"

LINK_ROWS_SQL = """
  link AS (
    SELECT row_number() OVER (ORDER BY batch_no, hub_customer_id, hub_product_id, quantity, sale_date) AS sales_link_id,
           hub_customer_id, hub_product_id, quantity, sale_date,
           CASE WHEN sale_date < TIMESTAMP '2022-01-01' THEN 1 WHEN sale_date < TIMESTAMP '2023-01-01' THEN 2
                WHEN sale_date < TIMESTAMP '2024-01-01' THEN 3 ELSE 4 END AS sale_range, batch_no
    FROM resolved_sales WHERE hub_customer_id IS NOT NULL AND hub_product_id IS NOT NULL)"""

REJECT_ROWS_SQL = """
  rejects AS (
    SELECT batch_no, customer_id, product_id, quantity, sale_date, 'Missing customer_id' AS reason
    FROM resolved_sales WHERE batch_no >= 1 AND hub_customer_id IS NULL
    UNION ALL
    SELECT batch_no, customer_id, product_id, quantity, sale_date, 'Missing product_id'
    FROM resolved_sales WHERE batch_no >= 1 AND hub_product_id IS NULL),
  reject_log AS (
    SELECT row_number() OVER (ORDER BY r.batch_no, r.reason, r.customer_id NULLS FIRST, r.product_id NULLS FIRST,
                                       r.quantity NULLS FIRST, r.sale_date NULLS FIRST) AS log_id,
           r.customer_id, r.product_id, r.quantity, r.sale_date, r.reason, b.load_ts AS log_date, r.batch_no
    FROM rejects r JOIN load_batches b USING (batch_no))"""

HUB_CUSTOMER_SQL = WAREHOUSE_CTES + "\nSELECT hub_customer_id, customer_id, load_date, record_source FROM hub_c"
HUB_PRODUCT_SQL = WAREHOUSE_CTES + "\nSELECT hub_product_id, product_id, load_date, record_source FROM hub_p"
BULK_HUB_CUSTOMER_SQL = HUB_CUSTOMER_SQL + " WHERE hub_batch = 0"
BULK_HUB_PRODUCT_SQL = HUB_PRODUCT_SQL + " WHERE hub_batch = 0"
LINK_SALES_SQL = (WAREHOUSE_CTES + "," + LINK_ROWS_SQL
                  + "\nSELECT sales_link_id, hub_customer_id, hub_product_id, quantity, sale_date, sale_range FROM link")
BULK_LINK_SALES_SQL = LINK_SALES_SQL + " WHERE batch_no = 0"
UNMATCHED_SALES_SQL = (WAREHOUSE_CTES + "," + REJECT_ROWS_SQL
                       + "\nSELECT log_id, customer_id, product_id, quantity, sale_date, reason, log_date FROM reject_log")
NEW_HUB_KEYS_OF_BATCH_1_SQL = (WAREHOUSE_CTES + """
SELECT 'customer' AS hub, customer_id AS business_key, hub_customer_id AS hub_key FROM hub_c WHERE hub_batch = 1
UNION ALL
SELECT 'product', product_id, hub_product_id FROM hub_p WHERE hub_batch = 1""")
