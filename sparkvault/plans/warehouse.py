"""Warehouse storage and the all-or-nothing batch load.

Layout. Every table lives under `<root>/<table>/batch_id=<n>/attempt=<id>/`; the sales link adds
`sale_range=<r>/` below that, so a read filtered on a range touches only that range's files. An
attempt folder is written once and never overwritten or deleted.

Publishing. A batch attempt writes its new rows for every table, runs the integrity checks over
what it added, and only then appends its audit-log rows, the last of which is the batch row
(`IncrementalLoad_All_Tables`, or `InitialLoad_All_Tables` for batch 0). Readers see exactly the
attempts that have a successful batch row, so a failed or interrupted attempt leaves every table
as it was, its staged input stays pending (its batch is unpublished), and a retry writes a fresh
attempt. A batch that is already published is skipped, so re-running a load is a no-op.

Corrections. A withdrawn batch or erased customers need rows replaced that are already published. The
new rows are written as further attempts, which readers ignore as long as an older attempt of the
batch counts. One log file then names the attempts that no longer do, which switches readers over at once.

History without UPDATE. Satellites store the versions they insert. A version's effective_to is
the effective_from of the next version of the same hub key (open end when there is none); since a
batch opens at most one version per key and opens it exactly when it closes the previous one,
this equals closing the old row at the batch's load time.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
import time
import uuid
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.functions.columns import ntz
from sparkvault.model import (
    BATCH_PROCESSES,
    CUSTOMER_HUB,
    CUSTOMER_SAT,
    ERROR_FOREIGN_KEY,
    ERROR_OTHER,
    ERASURE,
    INCREMENTAL_BATCH,
    INCREMENTAL_STEPS,
    INITIAL_BATCH,
    INITIAL_STEPS,
    LOAD_SUCCESS,
    LOG_MESSAGE_WIDTH,
    PRODUCT_HUB,
    PRODUCT_SAT,
    RECORD_SOURCE_INITIAL,
    RECORD_SOURCE_STAGING,
    REPLACED,
    REPLAY_SKIPPED,
    STORED_SCHEMAS,
    TABLES,
    VAULT_TABLES,
    WITHDRAWAL,
)
from sparkvault.operators import checks
from sparkvault.operators.keys import number_rows
from sparkvault.operators.staging import collapse
from sparkvault.operators.vault import (
    LINK_ORDER,
    REJECT_ORDER,
    compare_with_current,
    hub_rows,
    link_candidates,
    link_rows,
    new_versions,
    reject_candidates,
    resolve_sales,
    satellite_rows,
    unseen_keys,
    versions,
)

PARTITION_FIELDS = [T.StructField("batch_id", T.IntegerType()), T.StructField("attempt", T.StringType())]
ID_COLUMNS = {
    "hub_customer": "hub_customer_id",
    "hub_product": "hub_product_id",
    "sat_customer": "sat_customer_id",
    "sat_product": "sat_product_id",
    "link_sales": "sales_link_id",
    "unmatched_sales_log": "log_id",
}


class BatchFailed(Exception):
    """A batch could not be published. Nothing of it is visible to readers."""

    def __init__(self, batch_no: int, code: int, message: str, step: int | None = None):
        super().__init__(f"batch {batch_no} failed (error_code {code}): {message}")
        self.batch_no = batch_no
        self.code = code
        self.message = message
        self.step = step


class LoadInterrupted(Exception):
    """Raised by a requested stop point, to model a job killed in the middle of a batch."""


@dataclass
class StagedBatch:
    """Admitted staged rows of one batch and the rows refused by the staging rules.

    customers/products carry an `_arrival` column ordering repeated rows of one key (the
    arrival time for feeds; file and line for landing files)."""

    batch_no: int
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    refused: DataFrame
    failing_files: DataFrame | None = None


def selected(batches: dict[int, str], batch_col: str = "batch_id") -> Column:
    """Rows of the given (batch, attempt) pairs."""
    if not batches:
        return F.lit(False)
    terms = [f"({batch_col} = {int(b)} AND attempt = '{a}')" for b, a in sorted(batches.items())]
    return F.expr(" OR ".join(terms))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table that Spark knows to be empty, so that it leaves out joins with it."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_attempt_id() -> str:
    return f"a{int(time.time() * 1000):x}{uuid.uuid4().hex[:10]}"


class Warehouse:
    """A warehouse rooted at a folder, read through its published batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order: list[int] | None = None  # batch numbers of the calendar, as far as known
        self._pinned: dict[int, str] | None = None
        self.rewritten: dict[str, str] = {}  # attempt -> the one that now holds its customer satellite
        self.written: set[tuple[str, str]] = set()  # (table, attempt) pairs written through this object

    def pin(self) -> Warehouse:
        """Fix the published batches as they are now: what is read from here on belongs to one
        state, whatever is published meanwhile."""
        self._pinned = self.published()
        return self

    def unpin(self) -> None:
        self._pinned = None

    # storage

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _schema(self, table: str) -> T.StructType:
        return T.StructType(list(STORED_SCHEMAS[table].fields) + PARTITION_FIELDS)

    def stored(self, table: str, batches: dict[int, str] | None = None, join: str | None = "merge") -> DataFrame:
        """Stored rows of the given batches, each read from its attempt (default: the published
        batches), with batch_id. The filter is on partition columns only, so it prunes folders.

        Joins with stored rows sort and merge. Keys compress so well that Spark takes their files for small
        enough to broadcast, and would gather every key of a hub in the driver. `join=None` leaves the choice to
        the table on the other side."""
        if batches is None:
            batches = self.published()
        schema = self._schema(table)
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException:
            return no_rows(self.spark, schema).drop("attempt")
        if table == CUSTOMER_SAT.table:
            batches = {b: self.rewritten.get(a, a) for b, a in batches.items()}
        rows = df.filter(selected(batches)).drop("attempt")
        return rows.hint(join) if join else rows

    def write(self, table: str, rows: DataFrame, batch_no: int, attempt: str) -> None:
        target = f"{self.path(table)}/batch_id={batch_no}/attempt={attempt}"
        self.written.add((table, attempt))
        columns = [f.name for f in STORED_SCHEMAS[table].fields]
        writer = rows.select(*columns).write.mode("errorifexists").option("compression", "zstd")
        if table == "link_sales":
            writer = writer.partitionBy("sale_range")
        writer.parquet(target)

    def write_batches(self, table: str, rows: DataFrame, attempt: str) -> None:
        """Append rows of several batches (a `batch_id` column) under one attempt id."""
        self.written.add((table, attempt))
        columns = [f.name for f in STORED_SCHEMAS[table].fields]
        parts = ["batch_id", "attempt"] + (["sale_range"] if table == "link_sales" else [])
        out = rows.select(*columns, F.col("batch_id").cast("int")).withColumn("attempt", F.lit(attempt))
        out.write.mode("append").option("compression", "zstd").partitionBy(*parts).parquet(self.path(table))

    def log(self) -> DataFrame:
        """Every audit-log row ever written, published or not, with batch_no and attempt."""
        schema = self._schema("load_log")
        try:
            df = self.spark.read.schema(schema).parquet(self.path("load_log"))
        except AnalysisException:
            df = no_rows(self.spark, schema)
        return df.withColumnRenamed("batch_id", "batch_no")

    def append_log(self, batch_no: int, attempt: str, rows: list[tuple[str, str, int | None]]) -> None:
        """Append audit rows (process_name, message, error_code) as one file; the last row of a
        successful batch is what publishes it."""
        self.written.add(("load_log", attempt))
        now = datetime.now().replace(microsecond=0)
        data = [
            (name, now, (msg or "")[:LOG_MESSAGE_WIDTH], code, i)
            for i, (name, msg, code) in enumerate(rows)
        ]
        df = self.spark.createDataFrame(data, STORED_SCHEMAS["load_log"]).coalesce(1)
        df.write.mode("errorifexists").parquet(f"{self.path('load_log')}/batch_id={batch_no}/attempt={attempt}")

    def append_logs(self, entries: list[tuple[int, str, list[tuple[str, str, int | None]]]]) -> None:
        """Audit rows of several batches (batch_no, attempt, rows) in one write."""
        self.written |= {("load_log", attempt) for _, attempt, _ in entries}
        now = datetime.now().replace(microsecond=0)
        data = [
            (name, now, (msg or "")[:LOG_MESSAGE_WIDTH], code, i, int(batch_no), attempt)
            for batch_no, attempt, rows in entries
            for i, (name, msg, code) in enumerate(rows)
        ]
        schema = T.StructType(list(STORED_SCHEMAS["load_log"].fields) + PARTITION_FIELDS)
        df = self.spark.createDataFrame(data, schema).coalesce(1)
        df.write.mode("append").partitionBy("batch_id", "attempt").parquet(self.path("load_log"))

    def _milestones(self) -> list[Row]:
        """Log rows that decide what readers see, oldest attempt first: a few per batch or correction."""
        kinds = [*BATCH_PROCESSES, REPLACED, ERASURE]
        rows = self.log().filter(F.col("process_name").isin(kinds) & F.col("error_code").isNull())
        return sorted(rows.select("batch_no", "attempt", "process_name", "log_message").collect(), key=lambda r: r["attempt"])

    def successes(self, since: int) -> set[str]:
        """Attempts that loaded a batch from `since` on, whether or not they count any more."""
        return {r["attempt"] for r in self._milestones() if r["process_name"] in BATCH_PROCESSES and r["batch_no"] >= since}

    def withdrawn(self) -> set[int]:
        """Batches whose delivered rows must not be loaded."""
        return {r[0] for r in self.log().filter(F.col("process_name") == WITHDRAWAL).select("batch_no").collect()}

    def published(self) -> dict[int, str]:
        """batch_no -> attempt of every published batch (a small table: one row per batch).

        Batches publish in the order of the calendar, so only its unbroken run of successful
        batches counts; a later batch whose log landed before an earlier one's stays invisible."""
        if self._pinned is not None:
            return dict(self._pinned)
        log = self._milestones()
        replaced = [(r["batch_no"], r["log_message"]) for r in log if r["process_name"] == REPLACED]
        self.rewritten = {r["log_message"]: r["attempt"] for r in log if r["process_name"] == ERASURE}
        done: dict[int, str] = {}
        for r in log:
            batch, attempt = r["batch_no"], r["attempt"]
            if r["process_name"] in BATCH_PROCESSES and not any(batch >= b and attempt == a for b, a in replaced):
                done.setdefault(batch, attempt)
        order = sorted(done) if self.order is None else self.order
        return {b: done[b] for b in takewhile(done.__contains__, order)}

    def awaited(self, batch_no: int, published: dict[int, str]) -> int | None:
        """The batch that must publish before this one can, if it has not."""
        earlier = [b for b in (self.order or range(batch_no)) if b < batch_no]
        return earlier[-1] if earlier and earlier[-1] not in published else None

    # reading the published warehouse

    def view(self, table: str, batches: dict[int, str] | None = None) -> DataFrame:
        """A table as readers see it. Satellites gain effective_to and is_current."""
        df = self.stored(table, batches)
        if table == "sat_customer":
            return versions(df, CUSTOMER_SAT)
        if table == "sat_product":
            return versions(df, PRODUCT_SAT)
        return df

    def tables(self, batches: dict[int, str] | None = None) -> dict[str, DataFrame]:
        if batches is None:
            batches = self.published()
        return {t: self.view(t, batches) for t in TABLES}

    def current(self, spec) -> DataFrame:
        return self.view(spec.table).filter("is_current")

    def is_empty(self) -> bool:
        return not self.published()

    def rows_added(self, tables=TABLES) -> DataFrame:
        """Rows each published batch added to each table (closing a version adds no row)."""
        published = self.published()
        grid = self.spark.createDataFrame(
            [(b, t) for b in sorted(published) for t in tables], "batch_no int, table_name string"
        )
        counts = None
        for t in tables:
            part = self.stored(t, published).groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("rows_added")
            ).select(F.col("batch_id").alias("batch_no"), F.lit(t).alias("table_name"), "rows_added")
            counts = part if counts is None else counts.unionByName(part)
        return grid.join(counts, ["batch_no", "table_name"], "left").select(
            "batch_no", "table_name", F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("rows_added")
        )

    def row_counts(self, tables=TABLES) -> dict[str, int]:
        """Current row count of every table, in one job."""
        published = self.published()
        parts = None
        for t in tables:
            part = self.stored(t, published).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
            parts = part if parts is None else parts.unionByName(part)
        return {r["t"]: int(r["n"]) for r in parts.collect()}

    def max_ids(self, batches: dict[int, str]) -> dict[str, int]:
        """Highest surrogate id of every table, in one job."""
        parts = None
        for t, c in ID_COLUMNS.items():
            part = self.stored(t, batches).agg(F.max(c).alias("m")).select(F.lit(t).alias("t"), "m")
            parts = part if parts is None else parts.unionByName(part)
        return {r["t"]: int(r["m"] or 0) for r in parts.collect()}


def nonempty(df: DataFrame) -> bool:
    return bool(df.limit(1).collect())


def _error_text(err: Exception) -> str:
    cond = getattr(err, "getCondition", None)
    prefix = ""
    if callable(cond):
        try:
            prefix = f"[{cond()}] " if cond() else ""
        except Exception:
            prefix = ""
    return (prefix + str(err).split("\n")[0])[:LOG_MESSAGE_WIDTH]


@dataclass
class LoadState:
    """What a run of consecutive batches knows between batches: the published attempts and the
    highest surrogate id of every table. Carrying it saves re-reading both for every batch."""

    published: dict[int, str]
    maxes: dict[str, int]


def load_state(wh: Warehouse) -> LoadState:
    published = wh.published()
    return LoadState(published, wh.max_ids(published))


def run_parallel(tasks: dict[int, callable]) -> dict[int, BaseException]:
    """Run independent steps as concurrent Spark jobs; returns the errors by step."""
    errors: dict[int, BaseException] = {}
    if len(tasks) == 1:
        (step, task), = tasks.items()
        try:
            task()
        except BaseException as err:
            errors[step] = err
        return errors
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {step: pool.submit(task) for step, task in tasks.items()}
        for step, fut in futures.items():
            err = fut.exception()
            if err is not None:
                errors[step] = err
    return errors


def run_batch(
    wh: Warehouse,
    staged: StagedBatch,
    load_ts: datetime,
    initial: bool = False,
    fault: str | None = None,
    stop_after: str | None = None,
    state: LoadState | None = None,
) -> str | None:
    """Load one batch and publish it all or nothing. Returns the attempt id, or None when the batch
    was already published (a replay, which changes nothing and is logged as skipped).

    Steps keep the order customer hub, product hub, customer satellite, product satellite, then
    rejects and link, so sales resolve against keys added by the same batch. Steps that do not
    depend on each other run as concurrent jobs: the two hubs, then the two satellites and the
    sales. `fault='duplicate_hub_key'` plants a repeated business key after the hub writes and
    `stop_after='hubs'` or `'writes'` stops the job after the hub writes, or after all writes once their
    checks have passed; both exist to exercise recovery.
    `state` is updated in place when the batch publishes."""
    k = staged.batch_no
    if state is None:
        state = load_state(wh)
    published = state.published
    if k in published:
        wh.append_log(k, new_attempt_id(), [(REPLAY_SKIPPED, f"batch {k} is already published; nothing loaded", None)])
        return None
    if initial and published:
        raise BatchFailed(k, ERROR_OTHER, "the initial load needs an empty warehouse")
    awaited = wh.awaited(k, published)
    if awaited is not None:
        raise BatchFailed(k, ERROR_OTHER, f"batch {awaited} is not published yet")

    attempt = new_attempt_id()
    steps = INITIAL_STEPS if initial else INCREMENTAL_STEPS
    batch_process = INITIAL_BATCH if initial else INCREMENTAL_BATCH
    record_source = RECORD_SOURCE_INITIAL if initial else RECORD_SOURCE_STAGING
    attempts = dict(published)
    mine = {k: attempt}
    maxes = dict(state.maxes)
    added: dict[str, int] = {}
    snapshot = {t: wh.stored(t, attempts) for t in VAULT_TABLES}

    def numbered_write(table, rows, order, id_col, shape, distinct) -> None:
        nr = number_rows(rows, order, id_col, maxes[table], distinct_rows=distinct)
        try:
            wh.write(table, shape(nr.frame), k, attempt)
            added[table] = nr.count
        finally:
            nr.release()

    def hub_step(spec, rows):
        def task():
            unseen = unseen_keys(rows, snapshot[spec.table], spec)
            numbered_write(spec.table, unseen, [spec.business_key], spec.hub_key,
                           lambda f: hub_rows(f, spec, load_ts, record_source), True)
            if fault == "duplicate_hub_key" and spec is CUSTOMER_HUB:
                _plant_duplicate_hub_key(wh, snapshot[spec.table], spec, k, attempt, load_ts)
        return task

    winners = {}

    def collapse_check(spec, rows, step):
        def task():
            win, conflicts = collapse(rows, spec, F.col("_arrival"))
            if nonempty(conflicts):
                keys = [r[spec.hub.business_key] for r in conflicts.limit(5).collect()]
                raise BatchFailed(
                    k, ERROR_OTHER,
                    f"differing staged rows share the latest arrival for {spec.hub.business_key} {keys}", step,
                )
            winners[spec.table] = win
        return task

    def sat_step(spec, hub):
        def task():
            # Only staged customers or products are compared, so only their versions are read in order.
            staged_keys = winners[spec.table].join(hub, spec.hub.business_key).select(spec.hub.hub_key)
            stored = snapshot[spec.table].join(staged_keys, spec.hub.hub_key, "left_semi")
            current = versions(stored, spec).filter("is_current")
            compared = compare_with_current(winners[spec.table], hub, current, spec)
            numbered_write(spec.table, new_versions(compared, spec), [spec.hub.hub_key], spec.sat_key,
                           lambda f: satellite_rows(f, spec, load_ts), True)
        return task

    def sales_step(hub_c, hub_p):
        def task():
            resolved = resolve_sales(staged.sales, hub_c, hub_p).persist()
            try:
                if initial:
                    unresolved = resolved.filter(
                        F.col("hub_customer_id").isNull() | F.col("hub_product_id").isNull()
                    )
                    if nonempty(unresolved):
                        raise BatchFailed(k, ERROR_FOREIGN_KEY,
                                          f"{unresolved.count()} sales of the initial load do not resolve to hub keys", 4)
                    jobs = {}
                else:
                    jobs = {0: lambda: numbered_write("unmatched_sales_log", reject_candidates(resolved, load_ts),
                                                      REJECT_ORDER, "log_id", lambda f: f, False)}
                jobs[1] = lambda: numbered_write("link_sales", link_candidates(resolved), LINK_ORDER,
                                                 "sales_link_id", link_rows, False)
                errs = run_parallel(jobs)
                if errs:
                    raise errs[min(errs)]
            finally:
                resolved.unpersist()
        return task

    def quarantine_step():
        wh.write("quarantine", staged.refused, k, attempt)

    def files_check():
        if staged.failing_files is not None and nonempty(staged.failing_files):
            bad = [r["file_name"] for r in staged.failing_files.limit(5).collect()]
            raise BatchFailed(k, ERROR_OTHER, f"files with more than the tolerated malformed lines: {bad}", 0)

    def fail(errors: dict[int, BaseException], done: list[int]):
        step = min(errors)
        err = errors[step]
        if isinstance(err, LoadInterrupted):
            raise err
        if isinstance(err, BatchFailed):
            code, message = err.code, err.message
        else:
            code, message = ERROR_OTHER, _error_text(err)
        step_no = None if step >= len(steps) else max(step, 0)
        _log_failure(wh, k, attempt, steps, batch_process, [d for d in done if d < step], step_no, code, message)
        if isinstance(err, BatchFailed):
            raise err
        raise BatchFailed(k, code, message, step_no) from err

    # Phase 1: both hubs, the staging checks and the quarantine write.
    phase1 = {0: hub_step(CUSTOMER_HUB, staged.customers), 1: hub_step(PRODUCT_HUB, staged.products),
              2: collapse_check(CUSTOMER_SAT, staged.customers, 2),
              3: collapse_check(PRODUCT_SAT, staged.products, 3),
              10: quarantine_step}
    if initial:
        phase1[-1] = files_check
    errors = run_parallel(phase1)
    done = [0, 1]
    if errors and min(errors) == 3:
        # The product satellite fails; the customer satellite comes before it and is still loaded and logged.
        errors |= run_parallel({2: sat_step(CUSTOMER_SAT, wh.stored("hub_customer", {**attempts, **mine}))})
        done.append(2)
    if errors:
        fail(errors, done)
    if stop_after == "hubs":
        raise LoadInterrupted(f"stopped after the hub writes of batch {k}")
    hub_c = wh.stored("hub_customer", {**attempts, **mine})
    hub_p = wh.stored("hub_product", {**attempts, **mine})

    # Phase 2: both satellites and the sales, which only need the hubs.
    errors = run_parallel({2: sat_step(CUSTOMER_SAT, hub_c), 3: sat_step(PRODUCT_SAT, hub_p),
                            4: sales_step(hub_c, hub_p)})
    if errors:
        fail(errors, [0, 1, 2, 3, 4])

    # Checks over what this attempt adds, then publish.
    try:
        # Stored rows suffice: effective_to and is_current are derived and never NULL.
        candidate = {t: wh.stored(t, {**attempts, **mine}) for t in VAULT_TABLES}
        new_rows = {t: wh.stored(t, mine) for t in VAULT_TABLES}
        failed = checks.validate(candidate, new_rows, state.maxes).filter(~F.col("passed")).orderBy("error_code").collect()
    except Exception as err:
        fail({len(steps): err}, list(range(len(steps))))
    if failed:
        summary = "; ".join(f"{r['check_name']} check failed on {r['table_name']} ({r['violations']})" for r in failed)
        fail({len(steps): BatchFailed(k, int(failed[0]["error_code"]), summary)}, list(range(len(steps))))

    if stop_after == "writes":
        raise LoadInterrupted(f"stopped before batch {k} was published")
    rows = [(name, LOAD_SUCCESS, None) for name in steps] + [(batch_process, LOAD_SUCCESS, None)]
    wh.append_log(k, attempt, rows)
    state.published[k] = attempt
    for table, n in added.items():
        state.maxes[table] = maxes[table] + n
    return attempt


def _log_failure(wh, k, attempt, steps, batch_process, done, step, code, message) -> None:
    rows = [(steps[i], LOAD_SUCCESS, None) for i in done]
    if step is not None and step not in done:
        rows.append((steps[step], message, code))
    rows.append((batch_process, message, code))
    wh.append_log(k, attempt, rows)


def _plant_duplicate_hub_key(wh: Warehouse, hub: DataFrame, spec, k: int, attempt: str, load_ts) -> None:
    """Fault injection: store one more hub row repeating an existing business key."""
    existing = hub.orderBy(spec.hub_key).limit(1)
    extra = existing.select(
        (F.col(spec.hub_key) + F.lit(10**12)).alias(spec.hub_key), spec.business_key,
        ntz(load_ts).alias("load_date"), F.lit(RECORD_SOURCE_STAGING).alias("record_source"),
    )
    target = f"{wh.path(spec.table)}/batch_id={k}/attempt={attempt}"
    extra.write.mode("append").parquet(target)


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def warehouse_lock(root: str) -> threading.Lock:
    """One writer per warehouse inside this process."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())
