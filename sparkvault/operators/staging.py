"""Staging rules: admit or refuse staged rows, and collapse each batch to one row per entity.

Refused rows go to a quarantine table with the first rule they break. Admitted rows are kept
unchanged (no trimming or case folding). Collapsing then reduces a batch to one staged row per
business key, which the satellite load needs so that one batch opens at most one version per key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.functions.columns import too_wide
from sparkvault.model import CUSTOMER_SAT, PRODUCT_SAT, SatelliteSpec

MISSING_KEY = "missing business key"
MISSING_PERSONAL_ID = "missing personal_id"
VALUE_TOO_LONG = "value too long"
MISSING_QUANTITY = "missing quantity"
MISSING_SALE_DATE = "missing sale_date"


def _reason(rules: list[tuple[Column, str]]) -> Column:
    """The first rule that fails gives the reason; NULL when every rule passes."""
    expr = None
    for broken, reason in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def _entity_rules(sat: SatelliteSpec) -> list[tuple[Column, str]]:
    rules = [(F.col(sat.hub.business_key).isNull(), MISSING_KEY)]
    for name in sat.required:
        rules.append((F.col(name).isNull(), f"missing {name}"))
    wide = [too_wide(a.name, a.width) for a in sat.attributes if a.width is not None]
    rules.append((reduce(or_, wide), VALUE_TOO_LONG))
    return rules


def _sale_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("quantity").isNull(), MISSING_QUANTITY),
        (F.col("sale_date").isNull(), MISSING_SALE_DATE),
    ]


def refusal_reason(source: str) -> Column:
    """Reason a staged row of `source` ('customer', 'product' or 'sale') is refused, else NULL."""
    if source == "customer":
        return _reason(_entity_rules(CUSTOMER_SAT))
    if source == "product":
        return _reason(_entity_rules(PRODUCT_SAT))
    if source == "sale":
        return _reason(_sale_rules())
    raise ValueError(f"unknown source {source!r}")


BUSINESS_KEYS = {"customer": "customer_id", "product": "product_id", "sale": "transaction_id"}


def admit(rows: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (admitted, refused). Refused rows carry source, batch_no,
    business_key and reason; repeated rows stay repeated."""
    tagged = rows.withColumn("_refused", refusal_reason(source))
    admitted = tagged.filter(F.col("_refused").isNull()).drop("_refused")
    refused = tagged.filter(F.col("_refused").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col(BUSINESS_KEYS[source]).cast("long").alias("business_key"),
        F.col("_refused").alias("reason"),
    )
    return admitted, refused


def collapse(admitted: DataFrame, sat: SatelliteSpec, arrival: Column) -> tuple[DataFrame, DataFrame]:
    """Reduce admitted rows to one per (batch_no, business key).

    Rows equal in every attribute (NULL equal to NULL, exact text) collapse. Among differing rows
    the one with the latest `arrival` wins. When differing rows share that latest arrival the key
    is a conflict; the caller fails that batch. Returns (winners, conflicts), where conflicts has
    one row per conflicting (batch_no, key).

    Grouping by the full row first collapses copies map-side, so a key with many repeated rows
    reaches the window as a handful of distinct variants."""
    return judged(latest_variants(admitted, sat, arrival), sat)


def latest_variants(admitted: DataFrame, sat: SatelliteSpec, arrival: Column) -> DataFrame:
    """The differing rows that share the latest arrival of their (batch_no, business key), with their
    number in `_top_variants`; `judged` tells winners from conflicts."""
    key = sat.hub.business_key
    attrs = sat.attribute_names
    variants = admitted.groupBy("batch_no", key, *attrs).agg(F.max(arrival).alias("_arrival"))
    per_key = Window.partitionBy("batch_no", key)
    return (
        variants.withColumn("_latest", F.max("_arrival").over(per_key))
        .filter(F.col("_arrival") == F.col("_latest"))
        .withColumn("_top_variants", F.count(F.lit(1)).over(per_key))
        .select("batch_no", key, *attrs, "_top_variants")
    )


def judged(latest: DataFrame, sat: SatelliteSpec) -> tuple[DataFrame, DataFrame]:
    """(winners, conflicts) of `latest_variants`."""
    key = sat.hub.business_key
    winners = latest.filter(F.col("_top_variants") == 1).select("batch_no", key, *sat.attribute_names)
    conflicts = latest.filter(F.col("_top_variants") > 1).select("batch_no", key).distinct()
    return winners, conflicts


def variants_report(admitted: DataFrame, sat: SatelliteSpec, arrival: str = "received_at") -> DataFrame:
    """Keys staged with more than one distinct attribute combination in one batch."""
    key = sat.hub.business_key
    attrs = sat.attribute_names
    variants = admitted.groupBy("batch_no", key, *attrs).agg(
        F.max(arrival).alias("_arrival"), F.count(F.lit(1)).alias("_rows")
    )
    per_key = variants.groupBy("batch_no", key).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").alias("rows"),
        F.max("_arrival").alias("winner_received_at"),
    )
    top = (
        variants.join(per_key.select("batch_no", key, "winner_received_at"), ["batch_no", key])
        .filter(F.col("_arrival") == F.col("winner_received_at"))
        .groupBy("batch_no", key)
        .agg((F.count(F.lit(1)) > 1).alias("tie"))
    )
    return (
        per_key.filter(F.col("variants") >= 2)
        .join(top, ["batch_no", key])
        .select(
            F.col("batch_no").cast("int").alias("batch_no"),
            F.col(key).alias(key),
            F.col("variants").cast("long").alias("variants"),
            F.col("rows").cast("long").alias("rows"),
            F.col("winner_received_at").cast("timestamp_ntz").alias("winner_received_at"),
            "tie",
        )
    )

