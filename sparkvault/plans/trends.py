"""Sales over time: the expected final volume of recent quarters, lasting shifts in a product's sales,
and distinct customers of any span of batches from stored summaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.plans.build import shared_warehouse
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs
from sparkvault.streaming.feeds import EpochSink

#: Standard deviations on either side of a forecast that hold 80 % of a normal distribution.
BAND = 1.2816
#: Sketches keep up to 2**13 customers exactly and are within about 1.1 % beyond.
SKETCH_SIZE = 13
SKETCHES = "customer_sketches"


def _quarter_number(ts):
    return F.year(ts) * 4 + F.quarter(ts) - 1


def forecast_volumes(added: DataFrame, first: int, last: int) -> DataFrame:
    """(quarter, so_far, expected, low, high) from `added` (quarter, loaded, quantity): what batches loaded in
    quarter `loaded` added to each sale quarter, for loads from quarter `first` to `last`.

    Each past quarter shows how much a volume still grew from one age to the next. The growth of all
    past quarters together carries a young quarter's volume on; how far single quarters strayed
    from it, on a logarithmic scale and summed over the ages to come, gives the band. An age seen only
    once borrows the spread of the oldest age seen more often."""
    added = added.filter(F.col("loaded") <= last)
    quarters = added.groupBy("quarter").agg(F.sum("quantity").alias("so_far"))
    # The triangle has a cell per sale quarter and load quarter, however many sales there are.
    ages = quarters.select("quarter", F.explode(F.filter(
        F.sequence(F.lit(1), F.greatest(F.lit(1), last - F.col("quarter"))),
        lambda a: (a >= first - F.col("quarter")) & (a <= last - F.col("quarter")))).alias("age"))
    volumes = ages.join(added, "quarter").groupBy("quarter", "age").agg(F.coalesce(
        F.sum(F.when(F.col("loaded") <= F.col("quarter") + F.col("age"), F.col("quantity"))), F.lit(0)).cast("double").alias("volume"))
    steps = volumes.withColumn("next", F.lead("volume").over(Window.partitionBy("quarter").orderBy("age"))).filter("next is not null")
    total = F.sum("volume").over(Window.partitionBy("age"))
    growth = F.when(total != 0, F.sum("next").over(Window.partitionBy("age")) / total).otherwise(1.0)
    strayed = F.when((F.col("volume") > 0) & (F.col("next") > 0) & (F.col("growth") > 0), F.log(F.col("next") / F.col("volume") / F.col("growth")))
    seen = F.count("strayed")
    factors = steps.withColumn("growth", growth).withColumn("strayed", strayed).groupBy("age").agg(
        F.first("growth").alias("growth"),
        F.when(seen > 1, F.sum(F.col("strayed") ** 2) / (seen - 1) * (1 + 1 / seen)).alias("spread"))
    oldest = factors.filter("spread is not null").agg(F.max_by("spread", "age")).scalar()
    factors = factors.withColumn("spread", F.coalesce("spread", oldest, F.lit(0.0)))
    ahead = quarters.join(factors, factors["age"] >= last - quarters["quarter"], "left").groupBy("quarter", "so_far").agg(
        F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"), F.coalesce(F.sum("spread"), F.lit(0.0)).alias("spread"))
    expected = F.col("so_far").cast("double") * F.col("growth")
    bounds = [expected * F.exp(F.lit(side * BAND) * F.sqrt("spread")) for side in (-1, 1)]
    return ahead.select("quarter", "so_far", expected.alias("expected"), F.least(*bounds).alias("low"), F.greatest(*bounds).alias("high"))


def added_by_quarter(wh: Warehouse, inputs: Inputs) -> tuple[DataFrame, int, int]:
    """What each load quarter added to each sale quarter, and the first and last load quarter."""
    published = wh.published()
    loads = inputs.batches().filter(F.col("batch_no").isin(sorted(published))).select(
        F.col("batch_no").alias("batch_id"), _quarter_number("load_ts").alias("loaded"))
    first, last = loads.agg(F.min("loaded"), F.max("loaded")).first()
    per_batch = wh.stored("link_sales").groupBy("batch_id", _quarter_number("sale_date").alias("quarter")).agg(F.sum("quantity").alias("quantity"))
    return per_batch.join(loads, "batch_id").groupBy("quarter", "loaded").agg(F.sum("quantity").alias("quantity")), first, last


def quarter_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """The volume each sale quarter is expected to reach once all late sales are in, with an 80 % band."""
    added, first, last = added_by_quarter(shared_warehouse(spark, input_dir), Inputs(spark, input_dir))
    name = F.concat(F.floor(F.col("quarter") / 4).cast("string"), F.lit("-Q"), (F.col("quarter") % 4 + 1).cast("string"))
    return forecast_volumes(added, first, last).select(
        name.alias("sale_quarter"), F.col("so_far").cast("decimal(20,2)").alias("quantity_so_far"),
        F.col("expected").alias("expected_quantity"), "low", "high")


def cut_series(counts: np.ndarray) -> list[int]:
    """Where to cut a series into segments of steady level at the least cost: the squared distance
    from each segment's mean, plus a price per cut that grows with the series' short-term noise. Among
    equal costs the fewest cuts win, then the earliest."""
    n = len(counts)
    if n < 2:
        return []
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts.astype(float), counts.astype(float) ** 2))
    price = np.log(n) * np.mean(np.diff(counts.astype(float)) ** 2)
    rounding = 1e-9 * (1 + squares[-1])
    # best[i] is the least cost of the weeks from i on; the last entry ends the series without a cut.
    best, cuts, follow = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    best[n], cuts[n] = -price, -1
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        costs = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + price + best[ends]
        equal = ends[costs <= costs.min() + rounding]
        follow[i] = equal[np.argmin(cuts[equal])]
        best[i], cuts[i] = costs[follow[i] - i - 1], cuts[follow[i]] + 1
    found, at = [], follow[0]
    while at < n:
        found.append(int(at))
        at = follow[at]
    return found


def product_sales_change_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weeks in which a product's weekly number of sales moved to another level for good."""
    import pandas as pd

    wh = shared_warehouse(spark, input_dir)
    week = F.floor(F.datediff("sale_date", F.lit("1970-01-05").cast("date")) / 7).cast("int").alias("week")
    weekly = wh.view("link_sales").groupBy("hub_product_id", week).agg(F.count("*").alias("sales"))
    # A product's series has one entry per week, however many sales it has.
    series = weekly.groupBy("hub_product_id").agg(F.sort_array(F.collect_list(F.struct("week", "sales"))).alias("weeks")).select(
        "hub_product_id", "weeks.week", "weeks.sales")

    def cut(frames):
        for frame in frames:
            out = []
            for product, weeks, sales in frame.itertuples(index=False):
                counts = np.zeros(weeks[-1] - weeks[0] + 1, dtype=np.int64)
                counts[np.asarray(weeks) - weeks[0]] = sales
                cuts = [0, *cut_series(counts), len(counts)]
                levels = [float(counts[a:b].mean()) for a, b in zip(cuts, cuts[1:])]
                out += [(product, int(weeks[0]) + c, before, after) for c, before, after in zip(cuts[1:-1], levels, levels[1:])]
            yield pd.DataFrame(out, columns=["hub_product_id", "week", "level_before", "level_after"])

    found = series.mapInPandas(cut, "hub_product_id long, week int, level_before double, level_after double")
    return found.join(wh.view("hub_product").select("hub_product_id", "product_id"), "hub_product_id").select(
        "product_id", F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("week_start"), "level_before", "level_after")


def customer_sketches(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """(batch_no, attempt, product_category, sketch): the customers of the sales that each published batch added,
    by the category that the product had right after it. Summaries are stored beside the warehouse; only
    batches without one are read."""
    spark, published = wh.spark, wh.published()
    sink = EpochSink(spark, wh.path(SKETCHES))
    schema = "batch_no int, attempt_id string, product_category string, sketch binary"
    kept = sink.read("sketches", spark.createDataFrame([], schema).schema)
    have = {(r["batch_no"], r["attempt_id"]) for r in kept.select("batch_no", "attempt_id").distinct().collect()}
    missing = {b: a for b, a in published.items() if (b, a) not in have}
    if missing:
        loads = inputs.batches().select(F.col("batch_no").alias("batch_id"), "load_ts")
        versions = wh.view("sat_product").select("hub_product_id", "effective_from", "effective_to", F.col("hub_product_category").alias("product_category"))
        sales = wh.stored("link_sales", missing).select("batch_id", "hub_product_id", "hub_customer_id").join(F.broadcast(loads), "batch_id")
        in_force = (sales["load_ts"] >= versions["effective_from"]) & (sales["load_ts"] < versions["effective_to"])
        attempts = F.create_map(*(F.lit(x) for item in missing.items() for x in item))
        made = sales.join(versions, (sales["hub_product_id"] == versions["hub_product_id"]) & in_force, "left").groupBy(
            F.col("batch_id").cast("int").alias("batch_no"), "product_category").agg(
            F.theta_sketch_agg("hub_customer_id", SKETCH_SIZE).alias("sketch"))
        sink.write(sink.commits().count(), {"sketches": made.select(
            "batch_no", attempts[F.col("batch_no")].alias("attempt_id"), "product_category", "sketch")})
        kept = sink.read("sketches", spark.createDataFrame([], schema).schema)
    wanted = F.concat_ws(" ", "batch_no", "attempt_id").isin([f"{b} {a}" for b, a in published.items()])
    return kept.filter(wanted)


def distinct_customers_any_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct customers of every span of published batches, by product category and in all."""
    wh = shared_warehouse(spark, input_dir)
    stored = customer_sketches(wh, Inputs(spark, input_dir))
    by_category = stored.select("batch_no", F.lit(False).alias("all_categories"), "product_category", "sketch")
    in_all = stored.groupBy("batch_no").agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch")).select(
        "batch_no", F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("product_category"), "sketch")
    batches = F.array(*map(F.lit, sorted(wh.published())))
    group = ["from_batch", "all_categories", "product_category"]
    # One row per start, end and category: spans grow batch by batch, each adding one summary.
    cells = by_category.unionByName(in_all).withColumn("from_batch", F.explode(F.filter(batches, lambda b: b <= F.col("batch_no"))))
    spans = cells.groupBy(*group).agg(F.min("batch_no").alias("first"), F.map_from_entries(F.collect_list(F.struct("batch_no", "sketch"))).alias("sketches"))
    ends = spans.select(*group, F.explode(F.filter(batches, lambda b: b >= F.col("first"))).alias("to_batch"), "sketches")
    upto = Window.partitionBy(*group).orderBy("to_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.theta_union_agg("sketch", SKETCH_SIZE).over(upto)
    return ends.withColumn("sketch", F.col("sketches")[F.col("to_batch")]).drop("sketches").select(
        "from_batch", "to_batch", "all_categories", "product_category", F.theta_sketch_estimate(merged).cast("double").alias("approx_customers"))
