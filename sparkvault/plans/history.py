"""Reading history out of the warehouse: current views, numbered version histories, as-of
views, change detection, and satellites rebuilt under other change rules.

Satellite validity is load time: a version is in force from its effective_from up to (not
including) its effective_to.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.columns import quarter_label, ntz
from sparkvault.model import CUSTOMER_SAT, PRODUCT_SAT, SatelliteSpec
from sparkvault.operators.keys import number_rows
from sparkvault.operators.staging import admit, collapse
from sparkvault.plans.build import WAREHOUSE_CTES, shared_warehouse
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs, feed_staged, landing_staged

DEFAULT_AS_OF = datetime(2023, 6, 30, 0, 0, 0)


def current_view(wh: Warehouse, spec: SatelliteSpec) -> DataFrame:
    """Hub rows joined to their open version: business key, hub key, attributes, valid_since."""
    hub = wh.view(spec.hub.table).select(spec.hub.business_key, spec.hub.hub_key)
    current = wh.view(spec.table).filter("is_current")
    return hub.join(current, spec.hub.hub_key).select(
        spec.hub.business_key, spec.hub.hub_key,
        *[F.col(a.stored).alias(a.name) for a in spec.attributes],
        F.col("effective_from").alias("valid_since"),
    )


def current_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return current_view(shared_warehouse(spark, input_dir), CUSTOMER_SAT)


def current_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return current_view(shared_warehouse(spark, input_dir), PRODUCT_SAT)


def numbered_versions(wh: Warehouse, spec: SatelliteSpec) -> DataFrame:
    """Every version with its business key and version_no (1 = earliest) per entity."""
    hub = wh.view(spec.hub.table).select(spec.hub.business_key, spec.hub.hub_key)
    w = Window.partitionBy(spec.hub.hub_key).orderBy("effective_from")
    return wh.view(spec.table).join(hub, spec.hub.hub_key).withColumn(
        "version_no", F.row_number().over(w).cast("int")
    )


def customer_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    v = numbered_versions(shared_warehouse(spark, input_dir), CUSTOMER_SAT)
    return v.select(
        "customer_id", "version_no",
        F.col("hub_income_range").alias("income_range"), F.col("hub_first_name").alias("first_name"),
        F.col("hub_last_name").alias("last_name"), F.col("hub_country").alias("country"),
        F.col("hub_year_of_birth").alias("year_of_birth"), "effective_from", "effective_to", "is_current",
    )


def product_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    v = numbered_versions(shared_warehouse(spark, input_dir), PRODUCT_SAT)
    return v.select(
        "product_id", "version_no",
        F.col("hub_company").alias("company"), F.col("hub_premium").alias("premium"),
        F.col("hub_product_category").alias("product_category"),
        F.col("hub_product_detail").alias("product_detail"),
        "effective_from", "effective_to", "is_current",
    )


def as_of_view(wh: Warehouse, spec: SatelliteSpec, as_of) -> DataFrame:
    """Attributes in force at a load time: the version with effective_from <= as_of < effective_to."""
    ts = ntz(as_of)
    hub = wh.view(spec.hub.table).select(spec.hub.business_key, spec.hub.hub_key)
    valid = wh.view(spec.table).filter((F.col("effective_from") <= ts) & (ts < F.col("effective_to")))
    return valid.join(hub, spec.hub.hub_key).select(
        spec.hub.business_key, *[F.col(a.stored).alias(a.name) for a in spec.attributes]
    )


def customers_as_of(spark: SparkSession, input_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return as_of_view(shared_warehouse(spark, input_dir), CUSTOMER_SAT, as_of)


def products_as_of(spark: SparkSession, input_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return as_of_view(shared_warehouse(spark, input_dir), PRODUCT_SAT, as_of)


_DAWN = datetime(1, 1, 1)


def _in_force_ranges(wh: Warehouse, spec: SatelliteSpec) -> DataFrame:
    """Versions with the range of business dates they apply to: the earliest version also
    covers every date before it, so a sale older than the warehouse takes first-known values."""
    w = Window.partitionBy(spec.hub.hub_key).orderBy("effective_from")
    v = wh.view(spec.table).withColumn("_first", F.row_number().over(w) == 1)
    return v.withColumn(
        "_from", F.when(F.col("_first"), ntz(_DAWN)).otherwise(F.col("effective_from"))
    )


def _joined_as_of_sale(sales: DataFrame, wh: Warehouse, spec: SatelliteSpec, columns: list[str]) -> DataFrame:
    """`sales` with columns of the version in force at each sale's date, and the business key.

    The hub joins its few versions first, so the sales are dealt out by the hub key only once, and look
    their version up in a hash table instead of being sorted. Adaptive execution splits a hot key's sales
    across tasks."""
    hub = wh.view(spec.hub.table).select(spec.hub.hub_key, spec.hub.business_key)
    in_force = _in_force_ranges(wh, spec).join(hub, spec.hub.hub_key).select(
        F.col(spec.hub.hub_key).alias("_key"), F.col("_from"), F.col("effective_to").alias("_to"), spec.hub.business_key,
        *(F.col(f"hub_{c}").alias(c) for c in columns),
    ).hint("shuffle_hash")
    at_sale = (sales[spec.hub.hub_key] == in_force["_key"]) & (in_force["_from"] <= sales["sale_date"]) & (
        sales["sale_date"] < in_force["_to"])
    return sales.join(in_force, at_sale, "left").drop("_key", "_from", "_to")


def sales_with_customer_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each linked sale with its customer and product as they stood at the sale's date."""
    wh = shared_warehouse(spark, input_dir)
    link = wh.stored("link_sales", join=None)
    with_customer = _joined_as_of_sale(link, wh, CUSTOMER_SAT, ["income_range", "country"])
    return _joined_as_of_sale(with_customer, wh, PRODUCT_SAT, ["product_category", "company"]).select(
        "sales_link_id", "customer_id", "product_id", "sale_date", "quantity",
        "income_range", "country", "product_category", "company",
    )


def category_sales_as_of_sale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Linked sales per product category as it stood at each sale's date, by sale year."""
    wh = shared_warehouse(spark, input_dir)
    return _joined_as_of_sale(wh.stored("link_sales", join=None), wh, PRODUCT_SAT, ["product_category"]).groupBy(
        "product_category", F.year("sale_date").cast("int").alias("sale_year")
    ).agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
    )


def customer_history_as_of_sale_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per customer and calendar quarter with linked sales: the versions in force at any moment of it."""
    wh = shared_warehouse(spark, input_dir)
    start = F.date_trunc("quarter", "sale_date").cast("timestamp_ntz")
    quarters = wh.view("link_sales").select(
        "hub_customer_id", quarter_label("sale_date").alias("sale_quarter"), start.alias("_start")).distinct()
    order = Window.partitionBy("hub_customer_id").orderBy("effective_from")
    known = _in_force_ranges(wh, CUSTOMER_SAT).withColumn("version_no", F.row_number().over(order).cast("int"))
    hub = wh.view("hub_customer").select("hub_customer_id", "customer_id")
    return quarters.join(known, "hub_customer_id").filter(
        (F.col("_from") < F.col("_start") + F.expr("INTERVAL 3 MONTHS")) & (F.col("effective_to") > F.col("_start"))
    ).join(hub, "hub_customer_id").select(
        "customer_id", "sale_quarter", "version_no",
        *(F.col(f"hub_{c}").alias(c) for c in ("income_range", "first_name", "last_name", "country", "year_of_birth")),
        "effective_from", "effective_to",
    )


# Change detection against the version in force before each batch

def _published_batches(wh: Warehouse, inputs: Inputs) -> DataFrame:
    published = wh.published()
    return inputs.batches().filter(F.col("batch_no").isin(list(published))).select("batch_no", "load_ts")


def collapsed_staged(wh: Warehouse, inputs: Inputs, spec: SatelliteSpec, with_initial: bool) -> DataFrame:
    """One staged row per published batch and key (batch 0 from the landing files), with the
    batch's load_ts and the key's hub key."""
    c, p, _ = feed_staged(inputs)
    rows = admit(c if spec is CUSTOMER_SAT else p, spec.hub.entity)[0]
    winners, _ = collapse(rows, spec, F.col("_arrival"))
    if with_initial:
        c0, p0, _ = landing_staged(inputs)
        rows0 = admit(c0 if spec is CUSTOMER_SAT else p0, spec.hub.entity)[0]
        w0, _ = collapse(rows0, spec, F.col("_arrival"))
        winners = w0.unionByName(winners)
    hub = wh.view(spec.hub.table).select(spec.hub.business_key, spec.hub.hub_key)
    return winners.join(_published_batches(wh, inputs), "batch_no").join(hub, spec.hub.business_key)


def _before_batch(wh: Warehouse, inputs: Inputs, spec: SatelliteSpec) -> DataFrame:
    """Staged rows of batches 1+ with the version that was current just before their batch."""
    staged = collapsed_staged(wh, inputs, spec, with_initial=False)
    versions = wh.view(spec.table).select(
        F.col(spec.hub.hub_key).alias("_key"), F.col("effective_from").alias("_from"),
        F.col("effective_to").alias("_to"), *[F.col(a.stored).alias(f"_old_{a.name}") for a in spec.attributes],
    )
    cond = (
        (staged[spec.hub.hub_key] == versions["_key"]) & (versions["_from"] < staged["load_ts"])
        & (versions["_to"] >= staged["load_ts"])
    )
    return staged.join(versions, cond, "left")


def detect_customer_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each staged customer of each batch: new, changed (with the tracked columns that changed)
    or unchanged, against its version before the batch."""
    wh = shared_warehouse(spark, input_dir)
    joined = _before_batch(wh, Inputs(spark, input_dir), CUSTOMER_SAT)
    flags = [
        F.when(F.coalesce(F.col(f"_old_{c}") != F.col(c), F.lit(False)), F.lit(c))
        for c in CUSTOMER_SAT.tracked
    ]
    changed_cols = F.concat_ws(",", *flags)
    has_old = F.col("_key").isNotNull()
    outcome = F.when(~has_old, "new").when(changed_cols != "", "changed").otherwise("unchanged")
    return joined.select(
        F.col("batch_no").cast("int"), "customer_id", outcome.alias("outcome"),
        F.when(has_old, changed_cols).otherwise(F.lit("")).alias("changed_columns"),
    )


def untracked_changes_dropped(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged values that differ from the current version but were discarded because no tracked
    column changed with them."""
    wh = shared_warehouse(spark, input_dir)
    inputs = Inputs(spark, input_dir)
    parts = []
    for spec in (CUSTOMER_SAT, PRODUCT_SAT):
        joined = _before_batch(wh, inputs, spec).filter(F.col("_key").isNotNull())
        tracked_change = None
        for c in spec.tracked:
            flag = F.coalesce(F.col(f"_old_{c}") != F.col(c), F.lit(False))
            tracked_change = flag if tracked_change is None else tracked_change | flag
        kept = joined.filter(~tracked_change)
        cells = F.explode(F.array(*[
            F.struct(
                F.lit(a.name).alias("column_name"),
                F.col(f"_old_{a.name}").cast("string").alias("old_value"),
                F.col(a.name).cast("string").alias("new_value"),
                (~F.col(f"_old_{a.name}").eqNullSafe(F.col(a.name))).alias("differs"),
            )
            for a in spec.attributes
        ])).alias("_cell")
        parts.append(
            kept.select(F.lit(spec.hub.entity).alias("entity"), F.col("batch_no").cast("int"),
                        F.col(spec.hub.business_key).alias("business_key"), cells)
            .filter("_cell.differs")
            .select("entity", "batch_no", "business_key", "_cell.column_name", "_cell.old_value", "_cell.new_value")
        )
    return parts[0].unionByName(parts[1])


def expire_changed_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every closed version with the batch that closed it and the version that replaced it."""
    wh = shared_warehouse(spark, input_dir)
    calendar = Inputs(spark, input_dir).batches().select(
        F.col("load_ts").alias("closed_at"), "batch_no"
    )
    parts = []
    for spec in (CUSTOMER_SAT, PRODUCT_SAT):
        w = Window.partitionBy(spec.hub.hub_key).orderBy("effective_from")
        v = wh.view(spec.table).withColumn("successor_sat_id", F.lead(spec.sat_key).over(w))
        parts.append(
            v.filter(~F.col("is_current")).select(
                F.lit(spec.hub.entity).alias("entity"), F.col(spec.hub.hub_key).alias("hub_key"),
                F.col(spec.sat_key).alias("closed_sat_id"), F.col("effective_to").alias("closed_at"),
                "successor_sat_id",
            )
        )
    closed = parts[0].unionByName(parts[1])
    return closed.join(F.broadcast(calendar), "closed_at", "left").select(
        "entity", "hub_key", "closed_sat_id", "closed_at", F.col("batch_no").cast("int"), "successor_sat_id"
    )


def customer_change_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many customers have 1, 2, ... satellite versions, and their share of all customers."""
    wh = shared_warehouse(spark, input_dir)
    per_customer = wh.view("sat_customer").groupBy("hub_customer_id").agg(F.count(F.lit(1)).alias("versions"))
    dist = per_customer.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))
    total = wh.view("hub_customer").agg(F.count(F.lit(1))).scalar()
    return dist.select(
        F.col("versions").cast("int"), F.col("customers").cast("long"),
        (F.col("customers") / total).cast("double").alias("share"),
    )


# Satellites rebuilt under another change rule

def _changed_sql(spec: SatelliteSpec, rule: str) -> str:
    parts = []
    for c in spec.tracked:
        a, b = f"acc.cur.{c}", f"x.v.{c}"
        if rule == "exact":
            parts.append(f"coalesce({a} != {b}, false)")
        elif rule == "null_safe":
            parts.append(f"NOT ({a} <=> {b})")
        elif rule == "case_blind":
            parts.append(f"coalesce(lower(rtrim({a})) != lower(rtrim({b})), false)")
        else:
            raise ValueError(rule)
    return " OR ".join(parts)


def satellite_history(staged: DataFrame, spec: SatelliteSpec, rule: str = "exact") -> DataFrame:
    """Version rows of a satellite built from every batch's collapsed staged rows at once.

    `staged` has the hub key, batch_no, load_ts and the attributes, one row per batch and key.
    Per key, the rows (at most one per batch) are folded in batch order: a row opens a version
    when the key has none yet or a tracked column changed under `rule` against the version
    opened last. The fold is a SQL higher-order `aggregate`, so it runs in the JVM, one key at a
    time, over a list bounded by the number of batches."""
    hk = spec.hub.hub_key
    names = spec.attribute_names
    value_type = ", ".join(f"{a.name}: {a.dtype.simpleString()}" for a in spec.attributes)
    seq = staged.groupBy(hk).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("batch_no").alias("batch_no"), F.col("load_ts").alias("load_ts"),
            F.struct(*[F.col(n) for n in names]).alias("v"),
        ))).alias("seq")
    )
    fold = f"""aggregate(seq,
        named_struct('cur', CAST(NULL AS STRUCT<{value_type}>),
                     'out', CAST(array() AS ARRAY<STRUCT<load_ts: timestamp_ntz, v: STRUCT<{value_type}>>>)),
        (acc, x) -> CASE WHEN acc.cur IS NULL OR ({_changed_sql(spec, rule)})
                         THEN named_struct('cur', x.v, 'out', array_append(acc.out, named_struct('load_ts', x.load_ts, 'v', x.v)))
                         ELSE acc END,
        acc -> acc.out)"""
    opened = seq.select(hk, F.explode(F.expr(fold)).alias("o"))
    return opened.select(
        F.col(hk), F.col("o.load_ts").alias("effective_from"),
        *[F.col(f"o.v.{n}").alias(f"hub_{n}") for n in names],
    )


def rebuilt_satellite(wh: Warehouse, inputs: Inputs, spec: SatelliteSpec, rule: str) -> DataFrame:
    """A satellite rebuilt over the published batches under `rule`, numbered like the loaded one
    (ids continue batch by batch, in hub key order within a batch), with validity columns."""
    from sparkvault.operators.vault import versions

    staged = collapsed_staged(wh, inputs, spec, with_initial=True)
    opened = satellite_history(staged, spec, rule)
    nr = number_rows(opened, ["effective_from", spec.hub.hub_key], spec.sat_key, 0, distinct_rows=True)
    return versions(nr.frame, spec)


def null_safe_customer_history(spark: SparkSession, input_dir: str) -> DataFrame:
    from sparkvault.plans.build import SAT_CUSTOMER_COLUMNS

    wh = shared_warehouse(spark, input_dir)
    return rebuilt_satellite(wh, Inputs(spark, input_dir), CUSTOMER_SAT, "null_safe").select(*SAT_CUSTOMER_COLUMNS)


def case_blind_customer_history(spark: SparkSession, input_dir: str) -> DataFrame:
    from sparkvault.plans.build import SAT_CUSTOMER_COLUMNS

    wh = shared_warehouse(spark, input_dir)
    return rebuilt_satellite(wh, Inputs(spark, input_dir), CUSTOMER_SAT, "case_blind").select(*SAT_CUSTOMER_COLUMNS)



# Satellites stated in SQL over the input tables (every batch published): collapse each batch to
# the latest row per key, then walk each key's rows in batch order with a recursive query,
# opening a version where a tracked column changes against the version opened last.

def _changed_pred(spec: SatelliteSpec, rule: str, old: str, new: str) -> str:
    parts = []
    for c in spec.tracked:
        a, b = f"{old}.{c}", f"{new}.{c}"
        if rule == "exact":
            parts.append(f"coalesce({a} <> {b}, false)")
        elif rule == "null_safe":
            parts.append(f"({a} IS DISTINCT FROM {b})")
        else:
            parts.append(f"coalesce(lower(rtrim({a})) <> lower(rtrim({b})), false)")
    return "(" + " OR ".join(parts) + ")"


def _only(spec: SatelliteSpec, column: str) -> SatelliteSpec:
    from dataclasses import replace

    return replace(spec, tracked=(column,))


def satellite_sql_ctes(spec: SatelliteSpec, rule: str = "exact", prefix: str = "s") -> str:
    """CTEs (to follow the warehouse CTEs) ending in `{prefix}_versions`: the satellite of `spec`
    with ids and validity, built under `rule`."""
    hk, bk = spec.hub.hub_key, spec.hub.business_key
    hub = "hub_c" if spec.hub.entity == "customer" else "hub_p"
    feed = "customer_feed" if spec.hub.entity == "customer" else "product_feed"
    parsed = "parsed_customers" if spec.hub.entity == "customer" else "parsed_products"
    names = spec.attribute_names
    cols = ", ".join(names)
    widths = " AND ".join(f"coalesce(length(rtrim({a.name})) <= {a.width}, true)" for a in spec.attributes if a.width)
    required = "".join(f" AND {r} IS NOT NULL" for r in spec.required)
    changed = _changed_pred(spec, rule, "w", "q")
    carried = ", ".join(f"CASE WHEN {changed} THEN q.{n} ELSE w.{n} END" for n in names)
    changes = "concat_ws(',', " + ", ".join(
        f"CASE WHEN {_changed_pred(_only(spec, c), rule, 'w', 'q')} THEN '{c}' END" for c in spec.tracked) + ")"
    return f""",
  {prefix}_rows AS (
    SELECT 0 AS batch_no, {bk}, {cols}, file_name || lpad(CAST(line_no AS VARCHAR), 20, '0') AS arrival FROM {parsed}
    UNION ALL
    SELECT batch_no, {bk}, {cols}, strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') FROM {feed}),
  {prefix}_admitted AS (
    SELECT * FROM {prefix}_rows WHERE {bk} IS NOT NULL{required} AND {widths}),
  {prefix}_collapsed AS (
    SELECT batch_no, {bk}, unnest(arg_max(struct_pack({cols}), arrival)) FROM {prefix}_admitted GROUP BY batch_no, {bk}),
  {prefix}_seq AS (
    SELECT h.{hk}, c.batch_no, b.load_ts, {", ".join("c." + n for n in names)},
           row_number() OVER (PARTITION BY h.{hk} ORDER BY c.batch_no) AS i
    FROM {prefix}_collapsed c JOIN {hub} h ON h.{bk} = c.{bk} JOIN load_batches b ON b.batch_no = c.batch_no),
  {prefix}_walk({hk}, i, batch_no, load_ts, opened, changes, {cols}) AS (
    SELECT {hk}, i, batch_no, load_ts, true, '', {cols} FROM {prefix}_seq WHERE i = 1
    UNION ALL
    SELECT q.{hk}, q.i, q.batch_no, q.load_ts, {changed}, {changes}, {carried}
    FROM {prefix}_walk w JOIN {prefix}_seq q ON q.{hk} = w.{hk} AND q.i = w.i + 1),
  {prefix}_versions AS (
    SELECT row_number() OVER (ORDER BY batch_no, {hk}) AS {spec.sat_key}, {hk},
           {", ".join(f"{n} AS hub_{n}" for n in names)}, load_ts AS effective_from,
           coalesce(lead(load_ts) OVER (PARTITION BY {hk} ORDER BY load_ts), TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
           lead(load_ts) OVER (PARTITION BY {hk} ORDER BY load_ts) IS NULL AS is_current, batch_no
    FROM {prefix}_walk WHERE opened)"""


def with_satellites(*parts: str) -> str:
    return "WITH RECURSIVE " + WAREHOUSE_CTES[len("WITH "):] + "".join(parts)


CUSTOMER_SATELLITE_CTES = satellite_sql_ctes(CUSTOMER_SAT, "exact", "sc")
PRODUCT_SATELLITE_CTES = satellite_sql_ctes(PRODUCT_SAT, "exact", "sp")
_SAT_C_COLS = ("sat_customer_id, hub_customer_id, hub_personal_id, hub_country, hub_year_of_birth, hub_income_range, "
               "hub_first_name, hub_last_name, effective_from, effective_to, is_current")
_SAT_P_COLS = ("sat_product_id, hub_product_id, hub_company, hub_premium, hub_product_category, hub_product_detail, "
               "effective_from, effective_to, is_current")

SAT_CUSTOMER_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + f"\nSELECT {_SAT_C_COLS} FROM sc_versions"
SAT_PRODUCT_SQL = with_satellites(PRODUCT_SATELLITE_CTES) + f"\nSELECT {_SAT_P_COLS} FROM sp_versions"
NULL_SAFE_SAT_CUSTOMER_SQL = (with_satellites(satellite_sql_ctes(CUSTOMER_SAT, "null_safe", "sc"))
                              + f"\nSELECT {_SAT_C_COLS} FROM sc_versions")
CASE_BLIND_SAT_CUSTOMER_SQL = (with_satellites(satellite_sql_ctes(CUSTOMER_SAT, "case_blind", "sc"))
                               + f"\nSELECT {_SAT_C_COLS} FROM sc_versions")

CURRENT_CUSTOMERS_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT h.customer_id, h.hub_customer_id, v.hub_personal_id AS personal_id, v.hub_country AS country,
       v.hub_year_of_birth AS year_of_birth, v.hub_income_range AS income_range, v.hub_first_name AS first_name,
       v.hub_last_name AS last_name, v.effective_from AS valid_since
FROM hub_c h JOIN sc_versions v USING (hub_customer_id) WHERE v.is_current"""

CURRENT_PRODUCTS_SQL = with_satellites(PRODUCT_SATELLITE_CTES) + """
SELECT h.product_id, h.hub_product_id, v.hub_company AS company, v.hub_premium AS premium,
       v.hub_product_category AS product_category, v.hub_product_detail AS product_detail, v.effective_from AS valid_since
FROM hub_p h JOIN sp_versions v USING (hub_product_id) WHERE v.is_current"""

CUSTOMER_HISTORY_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT h.customer_id, CAST(row_number() OVER (PARTITION BY h.customer_id ORDER BY v.effective_from) AS INTEGER) AS version_no,
       v.hub_income_range AS income_range, v.hub_first_name AS first_name, v.hub_last_name AS last_name,
       v.hub_country AS country, v.hub_year_of_birth AS year_of_birth, v.effective_from, v.effective_to, v.is_current
FROM hub_c h JOIN sc_versions v USING (hub_customer_id)"""

CUSTOMERS_AS_OF_2023_06_30_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT h.customer_id, v.hub_personal_id AS personal_id, v.hub_country AS country, v.hub_year_of_birth AS year_of_birth,
       v.hub_income_range AS income_range, v.hub_first_name AS first_name, v.hub_last_name AS last_name
FROM hub_c h JOIN sc_versions v USING (hub_customer_id)
WHERE v.effective_from <= TIMESTAMP '2023-06-30 00:00:00' AND TIMESTAMP '2023-06-30 00:00:00' < v.effective_to"""

CUSTOMER_VERSION_COUNTS_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT CAST(versions AS INTEGER) AS versions, count(*) AS customers,
       count(*) / (SELECT count(*) FROM hub_c) AS share
FROM (SELECT hub_customer_id, count(*) AS versions FROM sc_versions GROUP BY 1) GROUP BY versions"""

CLOSED_VERSIONS_SQL = with_satellites(CUSTOMER_SATELLITE_CTES, PRODUCT_SATELLITE_CTES) + """,
  closed AS (
    SELECT 'customer' AS entity, hub_customer_id AS hub_key, sat_customer_id AS closed_sat_id, effective_to AS closed_at,
           lead(sat_customer_id) OVER (PARTITION BY hub_customer_id ORDER BY effective_from) AS successor_sat_id, is_current
    FROM sc_versions
    UNION ALL
    SELECT 'product', hub_product_id, sat_product_id, effective_to,
           lead(sat_product_id) OVER (PARTITION BY hub_product_id ORDER BY effective_from), is_current
    FROM sp_versions)
SELECT c.entity, c.hub_key, c.closed_sat_id, c.closed_at, b.batch_no, c.successor_sat_id
FROM closed c LEFT JOIN load_batches b ON b.load_ts = c.closed_at WHERE NOT c.is_current"""

PRODUCT_HISTORY_SQL = with_satellites(PRODUCT_SATELLITE_CTES) + """
SELECT h.product_id, CAST(row_number() OVER (PARTITION BY h.product_id ORDER BY v.effective_from) AS INTEGER) AS version_no,
       v.hub_company AS company, v.hub_premium AS premium, v.hub_product_category AS product_category,
       v.hub_product_detail AS product_detail, v.effective_from, v.effective_to, v.is_current
FROM hub_p h JOIN sp_versions v USING (hub_product_id)"""

PRODUCTS_AS_OF_2023_06_30_SQL = with_satellites(PRODUCT_SATELLITE_CTES) + """
SELECT h.product_id, v.hub_company AS company, v.hub_premium AS premium, v.hub_product_category AS product_category,
       v.hub_product_detail AS product_detail
FROM hub_p h JOIN sp_versions v USING (hub_product_id)
WHERE v.effective_from <= TIMESTAMP '2023-06-30 00:00:00' AND TIMESTAMP '2023-06-30 00:00:00' < v.effective_to"""

BULK_SAT_CUSTOMER_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT sat_customer_id, hub_customer_id, hub_personal_id, hub_country, hub_year_of_birth, hub_income_range,
       hub_first_name, hub_last_name, effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to, true AS is_current
FROM sc_versions WHERE batch_no = 0"""

BULK_SAT_PRODUCT_SQL = with_satellites(PRODUCT_SATELLITE_CTES) + """
SELECT sat_product_id, hub_product_id, hub_company, hub_premium, hub_product_category, hub_product_detail,
       effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to, true AS is_current
FROM sp_versions WHERE batch_no = 0"""

CUSTOMER_CHANGES_SQL = with_satellites(CUSTOMER_SATELLITE_CTES) + """
SELECT w.batch_no, h.customer_id,
       CASE WHEN w.i = 1 THEN 'new' WHEN w.opened THEN 'changed' ELSE 'unchanged' END AS outcome,
       CASE WHEN w.i = 1 THEN '' ELSE w.changes END AS changed_columns
FROM sc_walk w JOIN hub_c h USING (hub_customer_id) WHERE w.batch_no >= 1"""


def _untracked_sql(spec: SatelliteSpec, prefix: str) -> str:
    hub = "hub_c" if spec.hub.entity == "customer" else "hub_p"
    cells = " UNION ALL ".join(
        f"SELECT '{spec.hub.entity}' AS entity, w.batch_no, h.{spec.hub.business_key} AS business_key, "
        f"'{n}' AS column_name, CAST(w.{n} AS VARCHAR) AS old_value, CAST(q.{n} AS VARCHAR) AS new_value "
        f"FROM {prefix}_walk w JOIN {prefix}_seq q ON q.{spec.hub.hub_key} = w.{spec.hub.hub_key} AND q.i = w.i "
        f"JOIN {hub} h ON h.{spec.hub.hub_key} = w.{spec.hub.hub_key} "
        f"WHERE w.i > 1 AND NOT w.opened AND w.{n} IS DISTINCT FROM q.{n}"
        for n in spec.attribute_names
    )
    return cells


UNTRACKED_CHANGES_SQL = (with_satellites(CUSTOMER_SATELLITE_CTES, PRODUCT_SATELLITE_CTES) + "\n"
                         + _untracked_sql(CUSTOMER_SAT, "sc") + " UNION ALL " + _untracked_sql(PRODUCT_SAT, "sp"))


def _rows_added_sql(where: str, value: str) -> str:
    refused0 = """
  refused_initial AS (
    SELECT 0 AS batch_no FROM parsed_customers
    WHERE NOT (customer_id IS NOT NULL AND personal_id IS NOT NULL
      AND coalesce(length(rtrim(personal_id)) <= 50, true) AND coalesce(length(rtrim(country)) <= 50, true)
      AND coalesce(length(rtrim(income_range)) <= 50, true) AND coalesce(length(rtrim(first_name)) <= 100, true)
      AND coalesce(length(rtrim(last_name)) <= 100, true))
    UNION ALL
    SELECT 0 FROM parsed_products
    WHERE NOT (product_id IS NOT NULL AND coalesce(length(rtrim(company)) <= 100, true)
      AND coalesce(length(rtrim(product_category)) <= 100, true) AND coalesce(length(rtrim(product_detail)) <= 100, true))
    UNION ALL
    SELECT 0 FROM parsed_sales WHERE quantity IS NULL OR sale_date IS NULL)"""
    from sparkvault.plans.build import LINK_ROWS_SQL, REJECT_ROWS_SQL
    from sparkvault.plans.ingest import REFUSED_FEED_ROWS_SQL

    return with_satellites(CUSTOMER_SATELLITE_CTES, PRODUCT_SATELLITE_CTES) + "," + LINK_ROWS_SQL + "," + REJECT_ROWS_SQL + "," + refused0 + f""",
  refused AS (SELECT batch_no FROM ({REFUSED_FEED_ROWS_SQL}) UNION ALL SELECT batch_no FROM refused_initial),
  counts AS (
    SELECT hub_batch AS batch_no, 'hub_customer' AS table_name, count(*) AS n FROM hub_c GROUP BY 1
    UNION ALL SELECT hub_batch, 'hub_product', count(*) FROM hub_p GROUP BY 1
    UNION ALL SELECT batch_no, 'sat_customer', count(*) FROM sc_versions GROUP BY 1
    UNION ALL SELECT batch_no, 'sat_product', count(*) FROM sp_versions GROUP BY 1
    UNION ALL SELECT batch_no, 'link_sales', count(*) FROM link GROUP BY 1
    UNION ALL SELECT batch_no, 'unmatched_sales_log', count(*) FROM reject_log GROUP BY 1
    UNION ALL SELECT batch_no, 'quarantine', count(*) FROM refused GROUP BY 1),
  grid AS (
    SELECT b.batch_no, t.table_name, coalesce(c.n, 0) AS n
    FROM load_batches b
    CROSS JOIN (VALUES ('hub_customer'), ('hub_product'), ('sat_customer'), ('sat_product'), ('link_sales'),
                       ('unmatched_sales_log'), ('quarantine')) t(table_name)
    LEFT JOIN counts c USING (batch_no, table_name))
SELECT {value} FROM grid WHERE {where}"""


ROWS_ADDED_PER_BATCH_SQL = _rows_added_sql("true", "batch_no, table_name, n AS rows_added")
INITIAL_LOAD_COUNTS_SQL = _rows_added_sql("batch_no = 0 AND table_name <> 'quarantine'", "table_name, n AS row_count")
BATCH_1_ROWS_ADDED_SQL = _rows_added_sql("batch_no = 1", "table_name, n AS rows_added")
STREAMED_ROWS_ADDED_SQL = _rows_added_sql("batch_no >= 1", "batch_no, table_name, n AS rows_added")
TABLE_TOTALS_SQL = _rows_added_sql("true GROUP BY table_name", "table_name, sum(n) AS rows_before, sum(n) AS rows_after")
TOTALS_AFTER_BATCH_0_SQL = _rows_added_sql("batch_no = 0 AND table_name <> 'quarantine'",
                                           "table_name, n AS rows_before, n AS rows_after")
