"""Feeding the warehouse continuously from the three feeds read as streams.

The feeds are read as one stream (each row tagged with its source) in arrival order. Every
micro-batch is first landed exactly once in a staging area (`EpochSink`), apart by feed and delivery batch, with a
note of the batches that it held. A delivery batch is complete once every feed has delivered a row of a
later batch, or when the streams end. Only then are its rows read, and loaded in batch_no order by the
same all-or-nothing batch load as a scheduled run. Rows that arrive for a batch already loaded are
not staged but counted. The warehouse's published batches make a restart safe: a batch is never
loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.model import CUSTOMER_STAGED, PRODUCT_STAGED, SALES_STAGED
from sparkvault.plans.build import build, scratch_root
from sparkvault.plans.catchup import OPEN_FILES, catch_up
from sparkvault.plans.warehouse import BatchFailed, LoadState, Warehouse, load_state, run_batch
from sparkvault.sources.feeds import Inputs, staged_from_feeds
from sparkvault.streaming.feeds import EpochSink, read_feed_stream, run_stream

SOURCES = {"customer_feed": CUSTOMER_STAGED, "product_feed": PRODUCT_STAGED, "sales_feed": SALES_STAGED}
PRESENCE = T.StructType([T.StructField("source", T.StringType()), T.StructField("batch_no", T.IntegerType())])
LATE = T.StructType([*PRESENCE.fields, T.StructField("late_rows", T.LongType())])


def _wide_schema(spark: SparkSession, input_dir: str) -> T.StructType:
    fields: dict[str, T.StructField] = {}
    for name in SOURCES:
        for f in spark.read.parquet(f"{input_dir}/{name}.parquet").schema.fields:
            fields.setdefault(f.name, f)
    return T.StructType([T.StructField("source", T.StringType())] + list(fields.values()))


def tagged_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three feeds as one stream with a common, wide schema and a `source` column."""
    wide = _wide_schema(spark, input_dir)
    streams = []
    for name in SOURCES:
        s = read_feed_stream(spark, input_dir, name)
        streams.append(s.select(
            *[F.lit(name).alias("source") if f.name == "source"
              else (F.col(f.name) if f.name in s.columns else F.lit(None).cast(f.dataType)).alias(f.name)
              for f in wide.fields]
        ))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _complete(presence: set[tuple[str, int]], ended: bool) -> list[int]:
    """Batches that all feeds have moved past (every batch once the streams end). A feed that has
    sent nothing yet may still bring rows of any batch."""
    latest: dict[str, int] = {}
    batches = set()
    for source, b in presence:
        latest[source] = max(latest.get(source, b), b)
        batches.add(b)
    if ended:
        return sorted(batches)
    return [b for b in sorted(batches) if all(s in latest and latest[s] > b for s in SOURCES)]


def feed_warehouse(spark: SparkSession, input_dir: str, root: str) -> Warehouse:
    """Initial load, then the streamed feeds applied batch by batch into the warehouse at `root`."""
    inputs = Inputs(spark, input_dir)
    wh = Warehouse(spark, f"{root}/warehouse")
    err = build(wh, inputs, through=0)
    if err is not None:
        raise err
    calendar = inputs.calendar()
    staging = EpochSink(spark, f"{root}/staging")
    schema = _wide_schema(spark, input_dir)
    state: LoadState = load_state(wh)
    failed: set[int] = set()

    # Which feeds have sent rows of which batches: at most three entries per batch of the calendar.
    presence = {tuple(r) for r in staging.read("present", PRESENCE).distinct().collect()}

    def apply(ended: bool) -> None:
        ready = [b for b in _complete(presence, ended)
                 if b not in state.published and b in calendar and not failed]
        # Complete batches that follow the published ones load in one pass; whatever that pass
        # leaves (a batch that fails) goes through the batch-at-a-time load, which logs it.
        run = []
        for b in ready:
            if wh.awaited(b, {**state.published, **dict.fromkeys(run, "")}) is not None:
                break
            run.append(b)
        if not run:
            return
        rows = staging.read("rows", schema).filter(F.col("batch_no").isin(run))
        feeds = tuple(rows.filter(F.col("source") == name) for name in SOURCES)
        catch_up(wh, inputs, state, run, feeds)
        for b in run:
            if b in state.published:
                continue
            try:
                run_batch(wh, staged_from_feeds(*feeds, b), calendar[b], state=state)
            except BatchFailed:
                # The failure is logged; later batches wait for it, as in a scheduled run.
                failed.add(b)
                break

    def handle(df: DataFrame, epoch: int) -> None:
        applied = max(state.published) if state.published else -1
        fresh = df.filter(F.col("batch_no") > F.lit(applied))
        # Every use of a micro-batch reads all of its files, so one count tells both what is new and what is late.
        counts = df.filter(F.col("batch_no").isNotNull()).groupBy("source", F.col("batch_no").cast("int")).count().collect()
        present = [(source, b) for source, b, _ in counts if b > applied]
        late = [tuple(r) for r in counts if r["batch_no"] <= applied]
        # The micro-batch has settings of its own. Its rows come in order of their batches and need no sort.
        df.sparkSession.conf.set(OPEN_FILES, 64)
        staging.write(epoch, {"rows": fresh, "late": spark.createDataFrame(late, LATE).coalesce(1),
                              "present": spark.createDataFrame(present, PRESENCE).coalesce(1)},
                      partition_by={"rows": ["source", "batch_no"]})
        presence.update(map(tuple, present))
        apply(ended=False)

    run_stream(tagged_feeds(spark, input_dir), handle, f"{root}/checkpoint")
    apply(ended=True)
    return wh


def stream_feeds_into_vault(spark: SparkSession, input_dir: str) -> DataFrame:
    """The warehouse fed from the three feeds as streams: rows added per incremental batch."""
    wh = feed_warehouse(spark, input_dir, scratch_root(spark, input_dir, "stream-vault"))
    return wh.rows_added().filter(F.col("batch_no") >= 1)
