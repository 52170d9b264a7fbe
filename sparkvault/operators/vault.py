"""Hub, satellite and link loads as pure functions from DataFrames to DataFrames.

Nothing here writes; the batch runner numbers the rows these functions return and stores them.
Every join is an equi-join on a business or hub key, written so Catalyst can pick the physical
join (adaptive execution turns a small hub side into a broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.functions.columns import any_changed, column_changed, ntz, sale_range
from sparkvault.model import (
    MISSING_CUSTOMER,
    MISSING_PRODUCT,
    OPEN_END,
    HubSpec,
    SatelliteSpec,
)


# Hubs

def unseen_keys(staged: DataFrame, hub: DataFrame, spec: HubSpec) -> DataFrame:
    """Distinct non-NULL business keys of the staged rows that the hub does not hold yet."""
    key = spec.business_key
    keys = staged.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.join(hub.select(key), key, "left_anti")


def hub_rows(numbered_keys: DataFrame, spec: HubSpec, load_ts, record_source: str) -> DataFrame:
    return numbered_keys.select(
        F.col(spec.hub_key).cast("long"),
        F.col(spec.business_key).cast("long"),
        ntz(load_ts).alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def stamp_hub_keys(staged: DataFrame, hub: DataFrame, spec: HubSpec) -> DataFrame:
    """Staged rows with the hub key of their business key (NULL when the hub lacks it)."""
    key = spec.business_key
    present = staged.filter(F.col(key).isNotNull()).join(hub.select(key, spec.hub_key), key, "left")
    missing = staged.filter(F.col(key).isNull()).withColumn(spec.hub_key, F.lit(None).cast("long"))
    return present.unionByName(missing)


# Satellites

def versions(stored: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Satellite versions with their validity: a version is closed by the next version of the
    same hub key, at that version's effective_from; the last one is open and current."""
    w = Window.partitionBy(spec.hub.hub_key).orderBy("effective_from")
    nxt = F.lead("effective_from").over(w)
    return stored.withColumn(
        "effective_to", F.coalesce(nxt, ntz(OPEN_END))
    ).withColumn("is_current", nxt.isNull())


def compare_with_current(
    staged: DataFrame, hub: DataFrame, current: DataFrame, spec: SatelliteSpec, rule: str = "exact"
) -> DataFrame:
    """Collapsed staged rows joined to their hub key and current version.

    Adds `_has_current`, `_changed` (a tracked column changed under `rule`) and one
    `_changed_<column>` flag per tracked column. Staged rows whose key is not in the hub are
    dropped (the hub load runs first, so this only happens for refused keys)."""
    key, hk = spec.hub.business_key, spec.hub.hub_key
    keyed = staged.join(hub.select(key, hk), key, "inner")
    old = current.select(
        hk, F.lit(True).alias("_has_current"),
        *[F.col(a.stored).alias(f"_old_{a.name}") for a in spec.attributes],
    )
    joined = keyed.join(old, hk, "left")
    pairs = [(F.col(f"_old_{c}"), F.col(c)) for c in spec.tracked]
    flags = {f"_changed_{c}": column_changed(F.col(f"_old_{c}"), F.col(c), rule) for c in spec.tracked}
    return (
        joined.withColumn("_has_current", F.coalesce(F.col("_has_current"), F.lit(False)))
        .withColumn("_changed", F.col("_has_current") & any_changed(pairs, rule))
        .withColumns(flags)
    )


def new_versions(compared: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Rows to insert: keys without a current version, and keys whose tracked columns changed.
    Every staged value is copied, tracked or not."""
    return compared.filter(~F.col("_has_current") | F.col("_changed")).select(
        F.col(spec.hub.hub_key).cast("long"),
        *[F.col(a.name).cast(a.dtype).alias(a.stored) for a in spec.attributes],
    )


def satellite_rows(numbered: DataFrame, spec: SatelliteSpec, load_ts) -> DataFrame:
    return numbered.select(
        F.col(spec.sat_key).cast("long"),
        F.col(spec.hub.hub_key).cast("long"),
        *spec.stored_names,
        ntz(load_ts).alias("effective_from"),
    )


# Link

def resolve_sales(sales: DataFrame, hub_customer: DataFrame, hub_product: DataFrame) -> DataFrame:
    """Staged sales with both hub keys looked up; a key the hub lacks, or a NULL id, stays NULL.
    NULL ids skip the join, so they never pile up in one shuffle partition."""
    from sparkvault.model import CUSTOMER_HUB, PRODUCT_HUB

    with_customer = stamp_hub_keys(sales, hub_customer, CUSTOMER_HUB)
    return stamp_hub_keys(with_customer, hub_product, PRODUCT_HUB)


def link_candidates(resolved: DataFrame) -> DataFrame:
    """Sales whose customer and product both resolve, as unnumbered link rows."""
    return resolved.filter(
        F.col("hub_customer_id").isNotNull() & F.col("hub_product_id").isNotNull()
    ).select("hub_customer_id", "hub_product_id", "quantity", "sale_date")


def link_rows(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "sales_link_id", "hub_customer_id", "hub_product_id", "quantity", "sale_date",
        sale_range("sale_date").alias("sale_range"),
    )


def reject_candidates(resolved: DataFrame, load_ts) -> DataFrame:
    """One reject per unresolvable key of a sale: a sale missing both keys gives two rows."""
    cols = ["customer_id", "product_id", "quantity", "sale_date"]
    log_date = ntz(load_ts).alias("log_date")
    no_customer = resolved.filter(F.col("hub_customer_id").isNull()).select(
        *cols, F.lit(MISSING_CUSTOMER).alias("reason"), log_date
    )
    no_product = resolved.filter(F.col("hub_product_id").isNull()).select(
        *cols, F.lit(MISSING_PRODUCT).alias("reason"), log_date
    )
    return no_customer.unionByName(no_product)


REJECT_ORDER = ["reason", "customer_id", "product_id", "quantity", "sale_date"]
LINK_ORDER = ["hub_customer_id", "hub_product_id", "quantity", "sale_date"]
