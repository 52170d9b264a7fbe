"""Loading several pending batches in one set-based pass.

Loading batches j..k one at a time repeats every step per batch. When a run has several pending
batches, the same result follows from one pass over all of them:

- a hub key first staged (and admitted) in batch b gets its row in batch b; new keys are
  numbered in (batch, key) order, which is exactly the order batch-by-batch loads give them;
- a satellite key's staged rows are folded in batch order, starting from its current version,
  and open a version where a tracked column changes; new versions are numbered in (batch, hub
  key) order;
- a sale of batch b resolves a key whose hub row belongs to a batch no later than b; link rows and
  rejects are numbered in batch order, then in the order a single batch uses.

Every table is written once for all batches under one attempt id, partitioned by batch, and the
integrity checks run once over everything added. The batches' audit-log rows are then written in
one go; readers count a batch as published only when every earlier batch is, so they never see a
batch before its predecessors. A batch
whose staged rows conflict, or an initial load that would fail, is left to the batch-at-a-time
path, which fails it and logs why.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.functions.columns import sale_range
from sparkvault.model import (
    CUSTOMER_HUB,
    CUSTOMER_SAT,
    INCREMENTAL_BATCH,
    INCREMENTAL_STEPS,
    INITIAL_BATCH,
    INITIAL_STEPS,
    LOAD_SUCCESS,
    MISSING_CUSTOMER,
    MISSING_PRODUCT,
    PRODUCT_HUB,
    PRODUCT_SAT,
    RECORD_SOURCE_INITIAL,
    RECORD_SOURCE_STAGING,
    VAULT_TABLES,
    SatelliteSpec,
)
from sparkvault.operators import checks
from sparkvault.operators.keys import number_rows
from sparkvault.operators.staging import admit, judged, latest_variants
from sparkvault.operators.vault import LINK_ORDER, REJECT_ORDER, versions
from sparkvault.plans.warehouse import LoadState, Warehouse, nonempty, run_parallel, new_attempt_id
from sparkvault.sources.feeds import Inputs, feed_rows, feed_staged, landing_staged


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Groups of neighbouring customers, over all batches, by which sales are counted before they are numbered.
MOST_STEPS = 16_384


def _fold_sql(spec: SatelliteSpec) -> str:
    value_type = ", ".join(f"{a.name}: {a.dtype.simpleString()}" for a in spec.attributes)
    changed = " OR ".join(f"coalesce(acc.cur.{c} != x.v.{c}, false)" for c in spec.tracked)
    out_type = f"ARRAY<STRUCT<batch_no: int, v: STRUCT<{value_type}>>>"
    return f"""aggregate(seq,
        named_struct('cur', CAST(NULL AS STRUCT<{value_type}>), 'out', CAST(array() AS {out_type})),
        (acc, x) -> CASE
            WHEN x.existing THEN named_struct('cur', x.v, 'out', acc.out)
            WHEN acc.cur IS NULL OR ({changed})
            THEN named_struct('cur', x.v, 'out', array_append(acc.out, named_struct('batch_no', x.batch_no, 'v', x.v)))
            ELSE acc END,
        acc -> acc.out)"""


def opened_versions(staged: DataFrame, current: DataFrame | None, spec: SatelliteSpec) -> DataFrame:
    """New versions (batch_no, hub key, stored attributes) from collapsed staged rows of several
    batches, given each key's current version (None: no key has one). One fold per key over at most one
    row per batch."""
    hk = spec.hub.hub_key
    names = spec.attribute_names
    value = F.struct(*[F.col(n) for n in names]).alias("v")
    rows = staged.select(hk, F.col("batch_no").cast("int").alias("batch_no"), F.lit(False).alias("existing"), value)
    if current is not None:
        rows = rows.unionByName(current.select(
            hk, F.lit(-1).alias("batch_no"), F.lit(True).alias("existing"),
            F.struct(*[F.col(a.stored).alias(a.name) for a in spec.attributes]).alias("v"),
        ))
    seq = rows.groupBy(hk).agg(
        F.array_sort(F.collect_list(F.struct("batch_no", "existing", "v"))).alias("seq")
    )
    opened = seq.select(hk, F.explode(F.expr(_fold_sql(spec))).alias("o"))
    return opened.select(
        F.col("o.batch_no").alias("batch_no"), F.col(hk).cast("long"),
        *[F.col(f"o.v.{a.name}").cast(a.dtype).alias(a.stored) for a in spec.attributes],
    )


def _resolve(sales: DataFrame, hub: DataFrame, key: str, hub_key: str) -> DataFrame:
    """Hub key of each sale's id if its hub row belongs to the sale's batch or an earlier one.

    Sales without an id find nothing. `_spread` deals them out over all partitions, which a NULL alone
    would not. Each partition looks its sales up in a hash table of its share of the hub, so sales need no sort."""
    known = hub.select(F.col(key).alias("_id"), F.lit(0).alias("_none"), F.col(hub_key).alias("_hk"), F.col("batch_id").alias("_hb"))
    spread = F.when(F.col(key).isNull(), F.hash("transaction_id", "quantity", "sale_date")).otherwise(F.lit(0))
    found = sales.withColumn("_spread", spread).join(
        known.hint("shuffle_hash"), (F.col(key) == F.col("_id")) & (F.col("_spread") == F.col("_none")), "left")
    return found.withColumn(hub_key, F.when(F.col("_hb") <= F.col("batch_no"), F.col("_hk"))).drop(
        "_id", "_none", "_spread", "_hk", "_hb")


class _InitialLoadFails(Exception):
    """Batch 0 cannot load, as some of its sales do not resolve; the batch-at-a-time path fails it and
    logs why."""


def catch_up(wh: Warehouse, inputs: Inputs, state: LoadState, pending: list[int],
             feeds: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> list[int]:
    """Load and publish the pending batches in one pass. Returns the batches published, which
    stop before the first batch the batch-at-a-time path has to handle (possibly none). Landing files
    over the malformed-line tolerance are the caller's to keep away.

    `feeds` (customer, product and sales rows shaped like the feed tables) replaces the input
    feeds, for example with rows a stream has landed."""
    pending = sorted(pending)
    if not pending:
        return []
    initial = pending[0] == 0
    if initial and state.published:
        return []

    cached: list[DataFrame] = []
    before = wh.spark.conf.get(OPEN_FILES)
    try:
        # Rows are numbered in order; sorting them again by the folder they go to would cost as much.
        wh.spark.conf.set(OPEN_FILES, 64)
        return _catch_up(wh, inputs, state, pending, feeds, initial, cached)
    finally:
        wh.spark.conf.set(OPEN_FILES, before)
        for df in cached:
            df.unpersist()


def _catch_up(wh, inputs, state, pending, feeds, initial, cached) -> list[int]:
    feed_batches = [b for b in pending if b > 0]
    c, p, s = feed_staged(inputs) if feeds is None else feed_rows(*feeds)
    pick = F.col("batch_no").isin(feed_batches)
    c, p, s = c.filter(pick), p.filter(pick), s.filter(pick)
    ok_c, ref_c = admit(c, "customer")
    ok_p, ref_p = admit(p, "product")
    ok_s, ref_s = admit(s, "sale")
    refused = ref_c.unionByName(ref_p).unionByName(ref_s)
    top_c = latest_variants(ok_c, CUSTOMER_SAT, F.col("_arrival"))
    top_p = latest_variants(ok_p, PRODUCT_SAT, F.col("_arrival"))
    if initial:
        c0, p0, s0 = landing_staged(inputs)
        ok_c0, ref_c0 = admit(c0, "customer")
        ok_p0, ref_p0 = admit(p0, "product")
        ok_s0, ref_s0 = admit(s0, "sale")
        top_c = latest_variants(ok_c0, CUSTOMER_SAT, F.col("_arrival")).unionByName(top_c)
        top_p = latest_variants(ok_p0, PRODUCT_SAT, F.col("_arrival")).unionByName(top_p)
        ok_s = ok_s0.unionByName(ok_s)
        refused = ref_c0.unionByName(ref_p0).unionByName(ref_s0).unionByName(refused)
    # Customers and products are collapsed once; conflicts, hubs and satellites all read the result.
    top_c, top_p = top_c.persist(StorageLevel.MEMORY_AND_DISK), top_p.persist(StorageLevel.MEMORY_AND_DISK)
    cached.extend([top_c, top_p])
    (win_c, con_c), (win_p, con_p) = judged(top_c, CUSTOMER_SAT), judged(top_p, PRODUCT_SAT)

    # A batch with conflicting staged rows fails; stop the pass before it.
    bad = con_c.select("batch_no").unionByName(con_p.select("batch_no")).agg(F.min("batch_no")).collect()[0][0]
    if bad is not None:
        pending = [b for b in pending if b < bad]
        if not pending:
            return []
    upto = F.col("batch_no") <= F.lit(pending[-1])
    ok_s, refused = ok_s.filter(upto), refused.filter(upto)
    win_c, win_p = win_c.filter(upto), win_p.filter(upto)

    calendar = inputs.batches().filter(F.col("batch_no").isin(pending)).select("batch_no", "load_ts")
    attempt = new_attempt_id()
    mine = {b: attempt for b in pending}
    published = dict(state.published)
    both = {**published, **mine}
    maxes = dict(state.maxes)
    added: dict[str, int] = {}

    def numbered_write(table, rows, order, id_col, shape, distinct, lead=None, steps=None):
        nr = number_rows(rows, order, id_col, maxes[table], distinct_rows=distinct, lead=lead, steps=steps)
        try:
            wh.write_batches(table, shape(nr.frame), attempt)
            added[table] = nr.count
        finally:
            nr.release()

    def hub_task(spec, rows):
        key = spec.business_key
        first = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("batch_no").alias("batch_no"))
        unseen = first.join(wh.stored(spec.table, published).select(key), key, "left_anti") if published else first
        source = F.when(F.col("batch_no") == 0, F.lit(RECORD_SOURCE_INITIAL)).otherwise(F.lit(RECORD_SOURCE_STAGING))

        def shape(f):
            return f.join(F.broadcast(calendar), "batch_no").select(
                F.col(spec.hub_key).cast("long"), F.col(spec.business_key).cast("long"),
                F.col("load_ts").cast("timestamp_ntz").alias("load_date"), source.alias("record_source"),
                F.col("batch_no").cast("int").alias("batch_id"),
            )

        return lambda: numbered_write(spec.table, unseen, ["batch_no", key], spec.hub_key, shape, True)

    def quarantine_task():
        wh.write_batches("quarantine", refused.withColumn("batch_id", F.col("batch_no")), attempt)

    # Hubs first (each unseen key in the first batch that stages it), with the quarantine.
    phase1 = {0: hub_task(CUSTOMER_HUB, win_c), 1: hub_task(PRODUCT_HUB, win_p), 2: quarantine_task}
    errors = run_parallel(phase1)
    if errors:
        raise errors[min(errors)]
    hubs = {t: wh.stored(t, both) for t in ("hub_customer", "hub_product")}

    def sat_task(spec, winners):
        keyed = winners.join(hubs[spec.hub.table].select(spec.hub.business_key, spec.hub.hub_key), spec.hub.business_key)
        current = None
        if published:
            stored = wh.stored(spec.table, published).join(keyed.select(spec.hub.hub_key), spec.hub.hub_key, "left_semi")
            current = versions(stored, spec).filter("is_current")
        opened = opened_versions(keyed, current, spec)

        def shape(f):
            return f.join(F.broadcast(calendar), "batch_no").select(
                F.col(spec.sat_key).cast("long"), F.col(spec.hub.hub_key).cast("long"), *spec.stored_names,
                F.col("load_ts").cast("timestamp_ntz").alias("effective_from"), F.col("batch_no").cast("int").alias("batch_id"),
            )

        return lambda: numbered_write(spec.table, opened, ["batch_no", spec.hub.hub_key], spec.sat_key, shape, True)

    cols = ["customer_id", "product_id", "quantity", "sale_date"]

    def sales_task():
        resolved = _resolve(_resolve(ok_s, hubs["hub_customer"], "customer_id", "hub_customer_id"),
                            hubs["hub_product"], "product_id", "hub_product_id").drop("transaction_id").persist()
        try:
            unresolved = F.col("hub_customer_id").isNull() | F.col("hub_product_id").isNull()
            if initial and nonempty(resolved.filter((F.col("batch_no") == 0) & unresolved)):
                raise _InitialLoadFails()
            reasons = F.array_compact(F.array(F.when(F.col("hub_customer_id").isNull(), MISSING_CUSTOMER),
                                              F.when(F.col("hub_product_id").isNull(), MISSING_PRODUCT)))
            rejects = resolved.filter(unresolved).select("batch_no", *cols, F.explode(reasons).alias("reason"))

            def reject_shape(f):
                return f.join(F.broadcast(calendar), "batch_no").select(
                    "log_id", *cols, "reason", F.col("load_ts").cast("timestamp_ntz").alias("log_date"),
                    F.col("batch_no").cast("int").alias("batch_id"),
                )

            def link_shape(f):
                return f.select(
                    "sales_link_id", "hub_customer_id", "hub_product_id", "quantity", "sale_date",
                    sale_range("sale_date").alias("sale_range"), F.col("batch_no").cast("int").alias("batch_id"),
                )

            link = resolved.filter(~unresolved).select("batch_no", *LINK_ORDER)
            # Hub keys are dense, so they stay far below 2^40.
            batch_then_customer = F.shiftleft(F.col("batch_no").cast("long"), 40) + F.col("hub_customer_id")
            keys = maxes["hub_customer"] + added["hub_customer"]
            some_customers = F.shiftright(batch_then_customer, (keys * len(pending) // MOST_STEPS).bit_length())
            errs = run_parallel({
                0: lambda: numbered_write("unmatched_sales_log", rejects, ["batch_no"] + REJECT_ORDER, "log_id",
                                          reject_shape, False),
                1: lambda: numbered_write("link_sales", link, ["batch_no"] + LINK_ORDER, "sales_link_id",
                                          link_shape, False, batch_then_customer, some_customers),
            })
            if errs:
                raise errs[min(errs)]
        finally:
            resolved.unpersist()

    # Then both satellites and the sales, which only need the hubs.
    errors = run_parallel({0: sat_task(CUSTOMER_SAT, win_c), 1: sat_task(PRODUCT_SAT, win_p), 2: sales_task})
    if errors:
        err = errors[min(errors)]
        if isinstance(err, _InitialLoadFails):
            return []
        raise err

    new_rows = {t: wh.stored(t, mine) for t in VAULT_TABLES}
    if published:
        found = checks.validate({t: wh.stored(t, both) for t in VAULT_TABLES}, new_rows, state.maxes)
    else:
        found = checks.validate(new_rows)
    failed = found.filter(~F.col("passed")).limit(1).collect()
    if failed:
        return []

    entries = []
    for b in pending:
        steps, batch_row = (INITIAL_STEPS, INITIAL_BATCH) if b == 0 else (INCREMENTAL_STEPS, INCREMENTAL_BATCH)
        entries.append((b, attempt, [(n, LOAD_SUCCESS, None) for n in steps] + [(batch_row, LOAD_SUCCESS, None)]))
    wh.append_logs(entries)
    state.published.update(mine)
    for table, n in added.items():
        state.maxes[table] = maxes[table] + n
    return pending
