"""Input tables of a load: the batch calendar, the landing files of batch 0 and the three
incremental feeds, turned into staged batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.model import CUSTOMER_STAGED, PRODUCT_STAGED, SALES_STAGED
from sparkvault.operators.staging import admit
from sparkvault.plans.warehouse import StagedBatch
from sparkvault.sources.landing import (
    CUSTOMER_FILE,
    LAYOUTS,
    PRODUCT_FILE,
    SALES_FILE,
    FileLayout,
    failing_files,
    split_lines,
    well_formed,
)

INPUT_TABLES = ("load_batches", "landing_lines", "customer_feed", "product_feed", "sales_feed")


class Inputs:
    """The input tables in one folder, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str, withdrawn: frozenset[int] = frozenset()):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.withdrawn = withdrawn
        self._frames: dict[str, DataFrame] = {}
        self._split: dict[str, DataFrame] = {}  # landing lines held split, by kind of file

    def without(self, batches: set[int]) -> Inputs:
        """The same tables, with the feed rows of some batches set aside."""
        if not batches:
            return self
        rest = Inputs(self.spark, self.folder, self.withdrawn | batches)
        rest._split = self._split
        return rest

    @contextmanager
    def landing_held(self) -> Iterator[None]:
        """Meanwhile, the landing lines are split and typed once, however many steps read them."""
        self._split.update({x.kind: split_lines(self.landing(), x).persist(StorageLevel.MEMORY_AND_DISK) for x in LAYOUTS})
        try:
            yield
        finally:
            while self._split:
                self._split.popitem()[1].unpersist()

    def split(self, layout: FileLayout) -> DataFrame:
        """The lines of one kind of landing file as `split_lines` gives them."""
        held = self._split.get(layout.kind)
        return split_lines(self.landing(), layout) if held is None else held

    def table(self, name: str) -> DataFrame:
        # Input tables do not change during a load, so their file listing is done once.
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def version(self) -> tuple[int, int]:
        """Changes whenever a file of the input tables is added, removed or rewritten."""
        paths = [f"{self.folder}/{name}.parquet" for name in INPUT_TABLES]
        files = self.spark.read.format("binaryFile").load(paths)  # lists the files, reads none
        row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
        return row[0], row[1]

    def landing(self) -> DataFrame:
        return self.table("landing_lines").select("file_name", "line_no", "line")

    def _feed(self, name: str) -> DataFrame:
        rows = self.table(name)
        return rows.filter(~F.col("batch_no").isin(sorted(self.withdrawn))) if self.withdrawn else rows

    def customer_feed(self) -> DataFrame:
        return self._feed("customer_feed")

    def product_feed(self) -> DataFrame:
        return self._feed("product_feed")

    def sales_feed(self) -> DataFrame:
        return self._feed("sales_feed")

    def batches(self) -> DataFrame:
        return self.table("load_batches").select(
            F.col("batch_no").cast("int"), F.col("load_ts").cast("timestamp_ntz"), "batch_kind"
        )

    def calendar(self) -> dict[int, datetime]:
        """batch_no -> load_ts; the calendar has one row per batch."""
        return {int(r["batch_no"]): r["load_ts"] for r in self.batches().collect()}


def parsed_customers(inputs: Inputs) -> DataFrame:
    return well_formed(inputs.split(CUSTOMER_FILE), CUSTOMER_FILE)


def parsed_products(inputs: Inputs) -> DataFrame:
    return well_formed(inputs.split(PRODUCT_FILE), PRODUCT_FILE)


def parsed_sales(inputs: Inputs) -> DataFrame:
    return well_formed(inputs.split(SALES_FILE), SALES_FILE)


def landing_staged(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed landing rows shaped like feed rows of batch 0; a later (file, line) arrives later."""
    arrival = F.struct("file_name", "line_no")
    customers = parsed_customers(inputs).select(
        *CUSTOMER_STAGED, F.lit(0).alias("batch_no"), arrival.alias("_arrival")
    )
    products = parsed_products(inputs).select(
        *PRODUCT_STAGED, F.lit(0).alias("batch_no"), arrival.alias("_arrival")
    )
    sales = parsed_sales(inputs).select(*SALES_STAGED, F.lit(0).alias("batch_no"))
    return customers, products, sales


def feed_staged(inputs: Inputs, batch_no: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed rows (of one batch, or all), with `_arrival` = received_at."""
    return feed_rows(inputs.customer_feed(), inputs.product_feed(), inputs.sales_feed(), batch_no)


def feed_rows(customer_rows: DataFrame, product_rows: DataFrame, sales_rows: DataFrame,
              batch_no: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed-shaped rows of any origin as staged columns, with `_arrival` = received_at."""
    def pick(df: DataFrame) -> DataFrame:
        return df if batch_no is None else df.filter(F.col("batch_no") == F.lit(batch_no))

    customers = pick(customer_rows).select(
        *CUSTOMER_STAGED, F.col("batch_no").cast("int"), F.col("received_at").cast("timestamp_ntz").alias("_arrival")
    )
    products = pick(product_rows).select(
        *PRODUCT_STAGED, F.col("batch_no").cast("int"), F.col("received_at").cast("timestamp_ntz").alias("_arrival")
    )
    sales = pick(sales_rows).select(*SALES_STAGED, F.col("batch_no").cast("int"))
    return customers, products, sales


def staged_from_feeds(customers: DataFrame, products: DataFrame, sales: DataFrame, batch_no: int) -> StagedBatch:
    """A staged batch from feed-shaped rows of any origin (tables or a stream's landing area)."""
    pick = F.col("batch_no") == F.lit(batch_no)
    c = customers.filter(pick).select(
        *CUSTOMER_STAGED, F.col("batch_no").cast("int"), F.col("received_at").cast("timestamp_ntz").alias("_arrival"))
    p = products.filter(pick).select(
        *PRODUCT_STAGED, F.col("batch_no").cast("int"), F.col("received_at").cast("timestamp_ntz").alias("_arrival"))
    s = sales.filter(pick).select(*SALES_STAGED, F.col("batch_no").cast("int"))
    ok_c, ref_c = admit(c, "customer")
    ok_p, ref_p = admit(p, "product")
    ok_s, ref_s = admit(s, "sale")
    return StagedBatch(batch_no, ok_c, ok_p, ok_s, ref_c.unionByName(ref_p).unionByName(ref_s))


def staged_batch(inputs: Inputs, batch_no: int) -> StagedBatch:
    """Admitted rows and refusals of one batch: batch 0 from the landing files, later batches
    from the feeds."""
    if batch_no == 0:
        customers, products, sales = landing_staged(inputs)
        bad_files = failing_files(inputs.landing())
    else:
        customers, products, sales = feed_staged(inputs, batch_no)
        bad_files = None
    ok_c, ref_c = admit(customers, "customer")
    ok_p, ref_p = admit(products, "product")
    ok_s, ref_s = admit(sales, "sale")
    refused = ref_c.unionByName(ref_p).unionByName(ref_s)
    return StagedBatch(batch_no, ok_c, ok_p, ok_s, refused, bad_files)


def admitted_all(inputs: Inputs):
    """Admitted rows of every incremental batch, and every refused feed row."""
    customers, products, sales = feed_staged(inputs)
    ok_c, ref_c = admit(customers, "customer")
    ok_p, ref_p = admit(products, "product")
    ok_s, ref_s = admit(sales, "sale")
    return ok_c, ok_p, ok_s, ref_c.unionByName(ref_p).unionByName(ref_s)
