"""Upkeep of a warehouse: emptying and reloading it, clearing away what stopped loads left behind,
storing rejected sales once they can be linked, taking a batch back, and erasing personal data.

Files are deleted only where this process wrote them itself: a `Warehouse` remembers the attempts it
has written, and nothing else is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.columns import ntz, sale_range
from sparkvault.model import CUSTOMER_SAT, ERASURE, MISSING_PRODUCT, REPLACED, TABLES, WITHDRAWAL
from sparkvault.plans.build import SAT_CUSTOMER_COLUMNS, build, load_pending, scratch_root, shared_warehouse
from sparkvault.plans.warehouse import (
    BatchFailed,
    LoadInterrupted,
    LoadState,
    Warehouse,
    new_attempt_id,
    run_batch,
    warehouse_lock,
)
from sparkvault.sources.feeds import Inputs, staged_batch

RETRIED = "retried_sales"
RETRIED_SCHEMA = ("reject_log_id long, hub_customer_id long, hub_product_id long, quantity decimal(10,2), "
                  "sale_date timestamp_ntz, retried_batch int")
RETRY_PROCESS = "RetryRejectedSales"


def folders(wh: Warehouse, pattern: str) -> list[str]:
    """Folders below the warehouse's root that fit a pattern."""
    path = wh.spark._jvm.org.apache.hadoop.fs.Path(f"{wh.root}/{pattern}")
    found = path.getFileSystem(wh.spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    return sorted(f.getPath().toString() for f in found)


def delete_attempts(wh: Warehouse, attempts: set[tuple[str, str]]) -> None:
    """Delete (table, attempt) pairs that `wh` wrote in this process, in all batches."""
    hadoop = wh.spark._jvm.org.apache.hadoop.fs
    for table, attempt in sorted(attempts & wh.written):
        pattern = hadoop.Path(f"{wh.path(table)}/batch_id=*/attempt={attempt}")
        files = pattern.getFileSystem(wh.spark._jsc.hadoopConfiguration())
        for found in files.globStatus(pattern) or ():
            if not files.delete(found.getPath(), True):
                raise OSError(f"could not delete {found.getPath()}")
        wh.written.discard((table, attempt))


def discard_unpublished(wh: Warehouse) -> None:
    """Delete the rows of attempts that were stopped or failed. Published batches and the load log
    stay as they are; a second call finds nothing to do."""
    kept = set(wh.published().values()) | set(wh.rewritten.values())
    delete_attempts(wh, {(t, a) for t, a in wh.written if a not in kept and t in TABLES})


def reset(wh: Warehouse) -> None:
    """Empty a warehouse that this process has loaded: all tables and the load log. Raises an error,
    and deletes nothing, if some of its batches were loaded by another process."""
    wh.unpin()
    foreign = [b for b, a in wh.published().items() if ("load_log", a) not in wh.written]
    if foreign:
        raise RuntimeError(f"batches {foreign} of {wh.root} were loaded elsewhere; nothing was reset")
    delete_attempts(wh, {(t, a) for t, a in wh.written if t == "load_log"})  # readers see an empty warehouse from here on
    delete_attempts(wh, set(wh.written))


def _content(wh: Warehouse) -> dict[str, tuple]:
    """Row count of every table and a digest of its rows, whatever their order."""
    parts = None
    for t in TABLES:
        rows = wh.stored(t)
        digests = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
        part = rows.agg(F.count("*").alias("n"), *(d.alias(f"d{i}") for i, d in enumerate(digests))).withColumn("t", F.lit(t))
        parts = part if parts is None else parts.unionByName(part)
    return {r["t"]: (r["n"], r["d0"], r["d1"]) for r in parts.collect()}


def reset_and_reload_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a warehouse of its own, empty it, load it again, and compare every table."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, scratch_root(spark, input_dir, "reset"))
    build(wh, inputs)
    before = _content(wh)
    reset(wh)
    emptied = _content(wh)
    build(wh, inputs)
    after = _content(wh)
    return spark.createDataFrame(
        [(t, before[t][0], emptied[t][0], after[t][0], before[t] == after[t]) for t in TABLES],
        "table_name string, rows_before long, rows_after_reset long, rows_after_reload long, same_rows boolean")


def _load_stopped_in(wh: Warehouse, inputs: Inputs, last: int) -> bool:
    """Load the batches before `last`, then `last` itself until just before it is published. False if one of
    them fails."""
    calendar = inputs.calendar()
    if min(calendar) < last and build(wh, inputs, through=last - 1) is not None:
        return False
    try:
        run_batch(wh, staged_batch(inputs, last), calendar[last], initial=last == 0, stop_after="writes")
    except LoadInterrupted:
        return True
    except BatchFailed:
        pass
    return False


def discard_unpublished_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stop a load just before its last batch is published, then clear away what that attempt wrote."""
    inputs = Inputs(spark, input_dir)
    removed, after = dict.fromkeys(TABLES, 0), dict.fromkeys(TABLES, 0)
    wh, last = Warehouse(spark, scratch_root(spark, input_dir, "stopped")), max(inputs.calendar())
    stopped = _load_stopped_in(wh, inputs, last)
    if not stopped and wh.published():
        # Some batch fails, so the last one to publish is the one before it.
        last = max(wh.published())
        wh = Warehouse(spark, scratch_root(spark, input_dir, "stopped"))
        stopped = _load_stopped_in(wh, inputs, last)
    if stopped:
        kept = wh.published()
        attempts = {a for _, a in wh.written} - set(kept.values())

        def leftovers() -> dict[str, int]:
            return {t: sum(wh.stored(t, {last: a}).count() for a in attempts) for t in TABLES}

        there = leftovers()
        discard_unpublished(wh)
        left = leftovers()
        removed = {t: there[t] - left[t] for t in TABLES}
        after = wh.row_counts()
    return spark.createDataFrame([(t, removed[t], after[t]) for t in TABLES], "table_name string, removed_rows long, rows_after long")


def _retried_at(wh: Warehouse) -> str:
    """Where retried sales are stored. A withdrawn batch renumbers rejects, so they are retried anew after it."""
    corrections = len(wh.withdrawn())
    return wh.path(f"{RETRIED}_{corrections}" if corrections else RETRIED)


def _retried(wh: Warehouse) -> DataFrame:
    try:
        return wh.spark.read.schema(RETRIED_SCHEMA).parquet(_retried_at(wh))
    except AnalysisException:
        return wh.spark.createDataFrame([], RETRIED_SCHEMA)


def retry_rejects(wh: Warehouse) -> DataFrame:
    """Store every rejected sale whose customer and product are in the hubs by now, once, apart from
    the link, with the reject it stems from and the batch that made it possible. Returns all
    retried sales."""
    hub_c = wh.stored("hub_customer").select("customer_id", "hub_customer_id", F.col("batch_id").alias("_c"))
    hub_p = wh.stored("hub_product").select("product_id", "hub_product_id", F.col("batch_id").alias("_p"))
    rejects = wh.stored("unmatched_sales_log").filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
    ready = rejects.join(hub_c, "customer_id").join(hub_p, "product_id")
    # A sale that missed both ids was logged twice; the row for the customer stands for it.
    twice = (F.col("reason") == MISSING_PRODUCT) & (F.col("_c") > F.col("batch_id"))
    ready = ready.filter(~twice).select(
        F.col("log_id").alias("reject_log_id"), "hub_customer_id", "hub_product_id", "quantity", "sale_date",
        F.greatest("_c", "_p").cast("int").alias("retried_batch"))
    with warehouse_lock(wh.root):
        new = ready.join(_retried(wh).select("reject_log_id"), "reject_log_id", "left_anti").persist()
        try:
            count = new.count()
            if count:
                new.write.mode("append").parquet(_retried_at(wh))
                wh.append_log(max(wh.published()), f"r{uuid.uuid4().hex}", [(RETRY_PROCESS, f"{count} rejected sales linked", None)])
        finally:
            new.unpersist()
    return _retried(wh)


def link_with_retried_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sales link together with the retried rejects, each naming the batch that let it be retried."""
    wh = shared_warehouse(spark, input_dir)
    retried = retry_rejects(wh)
    link = wh.view("link_sales").select(
        "sales_link_id", F.lit(None).cast("long").alias("reject_log_id"), "hub_customer_id", "hub_product_id", "quantity",
        "sale_date", F.col("sale_range").cast("int"), F.lit(None).cast("int").alias("retried_batch"))
    return link.unionByName(retried.select(
        F.lit(None).cast("long").alias("sales_link_id"), "reject_log_id", "hub_customer_id", "hub_product_id", "quantity",
        "sale_date", sale_range("sale_date").cast("int").alias("sale_range"), "retried_batch"))


def withdraw(wh: Warehouse, inputs: Inputs, k: int) -> None:
    """Take batch k back, as if it had delivered nothing. From then on no load reads its feed rows.

    The batches from k on are loaded again beside the published ones, on top of the batches before
    k. One log file then puts them in place of the old ones. A run that stops earlier changes nothing for
    readers. Withdrawing a batch again does nothing. Customers erased in later batches come back
    as delivered, so erase them again afterwards."""
    if k < 1:
        raise ValueError("the initial load cannot be withdrawn; reset the warehouse instead")
    with warehouse_lock(wh.root):
        wh.unpin()
        gone = wh.withdrawn()
        if k in gone:
            return
        wh.order = sorted(inputs.calendar())
        published = wh.published()
        old = wh.successes(since=k)
        before = {b: a for b, a in published.items() if b < k}
        load_pending(wh, inputs.without(gone | {k}), LoadState(dict(before), wh.max_ids(before)), [b for b in published if b >= k])
        wh.append_log(k, new_attempt_id(), [(WITHDRAWAL, f"batch {k} withdrawn", None), *((REPLACED, a, None) for a in sorted(old))])


def withdraw_batch(spark: SparkSession, input_dir: str, k: int = 2) -> DataFrame:
    """Load a warehouse of its own and withdraw batch k; rows that each batch added before and after."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, scratch_root(spark, input_dir, "withdrawn"))
    build(wh, inputs)
    before = wh.rows_added().withColumnRenamed("rows_added", "rows_before")
    withdraw(wh, inputs, k)
    build(wh, inputs)  # batches that could not load because of batch k
    after = wh.rows_added().withColumnRenamed("rows_added", "rows_after")
    return before.join(after, ["batch_no", "table_name"], "full").select(
        "batch_no", "table_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")))


def expired_customers(wh: Warehouse, limit: Column) -> DataFrame:
    """Hub keys of customers whose latest sale, linked or rejected, is older than `limit`. Customers
    without any sale have not expired."""
    linked = wh.stored("link_sales").groupBy("hub_customer_id").agg(F.max("sale_date").alias("latest"))
    rejected = wh.stored("unmatched_sales_log").groupBy("customer_id").agg(F.max("sale_date").alias("latest"))
    rejected = rejected.join(wh.stored("hub_customer"), "customer_id").select("hub_customer_id", "latest")
    latest = linked.unionByName(rejected).groupBy("hub_customer_id").agg(F.max("latest").alias("latest"))
    return latest.filter(F.col("latest") < limit).select("hub_customer_id")


def erase_expired(wh: Warehouse, inputs: Inputs, months: int) -> list[str]:
    """Erase personal id, names and birth year of expired customers in all their versions. The limit lies
    `months` calendar months before the load time of the last published batch.

    The customer satellite is written anew, published by one log file, and its older copies are
    deleted. Only copies that this process wrote can be: folders written by others that may still
    hold personal data, such as earlier publications, are returned for the operator to delete. The other
    tables hold no personal data; the quarantine keeps a refused row's business key and reason only.
    A second run changes nothing."""
    with warehouse_lock(wh.root):
        wh.unpin()
        published = wh.published()
        if published:
            limit = ntz(inputs.calendar()[max(published)]) - F.make_ym_interval(F.lit(0), F.lit(months))
            # Sales are read once, though the customers are first counted and then written.
            expired = expired_customers(wh, limit).withColumn("expired", F.lit(True)).persist()
            rows = wh.stored(CUSTOMER_SAT.table).join(expired, "hub_customer_id", "left")
            alias = F.concat(F.lit("erased-"), F.col("hub_customer_id"))
            due = rows.filter(F.col("expired") & ~F.col("hub_personal_id").eqNullSafe(alias))
            customers = due.select("hub_customer_id").distinct().count()
            if customers:
                attempt = new_attempt_id()
                erased = {"hub_personal_id": alias} | dict.fromkeys(("hub_first_name", "hub_last_name", "hub_year_of_birth"), F.lit(None))
                wh.write_batches(CUSTOMER_SAT.table, rows.withColumns(
                    {c: F.when(F.col("expired"), value).otherwise(F.col(c)) for c, value in erased.items()}), attempt)
                wh.append_log(max(published), attempt, [(ERASURE, a, None) for a in sorted(set(published.values()))])
                wh.published()
            expired.unpersist()
        kept = {wh.rewritten.get(a, a) for a in published.values()}
        delete_attempts(wh, {(t, a) for t, a in wh.written if t == CUSTOMER_SAT.table and a not in kept})
        copies = folders(wh, f"{CUSTOMER_SAT.table}/batch_id=*/attempt=*")
        return [f for f in copies if f.rpartition("=")[2] not in kept] + folders(wh, "publications/*")


def erase_expired_customers(spark: SparkSession, input_dir: str, months: int = 12) -> DataFrame:
    """Load a warehouse of its own and erase its expired customers; the customer satellite afterwards."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, scratch_root(spark, input_dir, "erased"))
    build(wh, inputs)
    erase_expired(wh, inputs, months)
    return wh.view(CUSTOMER_SAT.table).select(*SAT_CUSTOMER_COLUMNS)
