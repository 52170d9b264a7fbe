"""The warehouse model: entity specs, stored table schemas and the constants loads depend on.

Customers and products are hubs with a type-2 satellite each; sales are a link between the two
hubs. Loaders are written once and driven by these specs, so the customer and product paths
differ only in names and column lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import types as T

# Open end of a current satellite version.
OPEN_END = datetime(9999, 12, 31, 0, 0, 0)

# Stored date ranges of the sales link: range 1 lies before the first bound, a sale exactly on a
# bound belongs to the later range, so 1 January 2022, 2023 and 2024 start ranges 2, 3 and 4.
SALE_RANGE_BOUNDS = (datetime(2022, 1, 1), datetime(2023, 1, 1), datetime(2024, 1, 1))

# Lineage tags written to hub.record_source.
RECORD_SOURCE_INITIAL = "InitialLoad"
RECORD_SOURCE_STAGING = "Staging"

# Reasons of the reject log, one row per unresolvable key of a sale.
MISSING_CUSTOMER = "Missing customer_id"
MISSING_PRODUCT = "Missing product_id"

# Audit log messages and step names of an incremental batch, in run order.
LOAD_SUCCESS = "Load successful."
INCREMENTAL_STEPS = (
    "IncrementalLoad_Hub_Customer",
    "IncrementalLoad_Hub_Product",
    "IncrementalLoad_Sat_Customer",
    "IncrementalLoad_Sat_Product",
    "IncrementalLoad_Link_Sales",
)
INCREMENTAL_BATCH = "IncrementalLoad_All_Tables"
INITIAL_STEPS = (
    "InitialLoad_Hub_Customer",
    "InitialLoad_Hub_Product",
    "InitialLoad_Sat_Customer",
    "InitialLoad_Sat_Product",
    "InitialLoad_Link_Sales",
)
INITIAL_BATCH = "InitialLoad_All_Tables"
REPLAY_SKIPPED = "Replay_Skipped"
BATCH_PROCESSES = (INCREMENTAL_BATCH, INITIAL_BATCH)

# Audit log rows of corrections. WITHDRAWAL names a batch taken back. REPLACED names an attempt whose rows
# from that batch on no longer count. ERASURE names an attempt whose customer satellite was rewritten.
WITHDRAWAL = "Withdraw_Batch"
REPLACED = "Replaced_Attempt"
ERASURE = "Erase_Customers"

# error_code values of the audit log: one per integrity check, 99 for anything else.
ERROR_UNIQUE = 1
ERROR_FOREIGN_KEY = 2
ERROR_NOT_NULL = 3
ERROR_DOMAIN = 4
ERROR_OTHER = 99
LOG_MESSAGE_WIDTH = 500

# Tolerated malformed lines per landing file before the initial load fails.
MAX_MALFORMED_LINES = 10


@dataclass(frozen=True)
class Attribute:
    """A staged attribute, its stored satellite column and its declared type and width."""

    name: str
    dtype: T.DataType
    width: int | None = None

    @property
    def stored(self) -> str:
        return f"hub_{self.name}"


@dataclass(frozen=True)
class HubSpec:
    entity: str
    table: str
    business_key: str
    hub_key: str


@dataclass(frozen=True)
class SatelliteSpec:
    hub: HubSpec
    table: str
    sat_key: str
    attributes: tuple[Attribute, ...]
    tracked: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def attribute_names(self) -> list[str]:
        return [a.name for a in self.attributes]

    @property
    def stored_names(self) -> list[str]:
        return [a.stored for a in self.attributes]


CUSTOMER_HUB = HubSpec("customer", "hub_customer", "customer_id", "hub_customer_id")
PRODUCT_HUB = HubSpec("product", "hub_product", "product_id", "hub_product_id")

CUSTOMER_SAT = SatelliteSpec(
    hub=CUSTOMER_HUB,
    table="sat_customer",
    sat_key="sat_customer_id",
    attributes=(
        Attribute("personal_id", T.StringType(), 50),
        Attribute("country", T.StringType(), 50),
        Attribute("year_of_birth", T.IntegerType()),
        Attribute("income_range", T.StringType(), 50),
        Attribute("first_name", T.StringType(), 100),
        Attribute("last_name", T.StringType(), 100),
    ),
    tracked=("first_name", "last_name", "income_range"),
    required=("personal_id",),
)

PRODUCT_SAT = SatelliteSpec(
    hub=PRODUCT_HUB,
    table="sat_product",
    sat_key="sat_product_id",
    attributes=(
        Attribute("company", T.StringType(), 100),
        Attribute("premium", T.IntegerType()),
        Attribute("product_category", T.StringType(), 100),
        Attribute("product_detail", T.StringType(), 100),
    ),
    tracked=("company", "product_category"),
)

SATELLITES = {"customer": CUSTOMER_SAT, "product": PRODUCT_SAT}

TS = T.TimestampNTZType()
QUANTITY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)


def hub_schema(hub: HubSpec) -> T.StructType:
    return T.StructType([
        T.StructField(hub.hub_key, T.LongType()),
        T.StructField(hub.business_key, T.LongType()),
        T.StructField("load_date", TS),
        T.StructField("record_source", T.StringType()),
    ])


def satellite_schema(sat: SatelliteSpec) -> T.StructType:
    """Stored satellite rows; effective_to and is_current are derived when read."""
    return T.StructType(
        [T.StructField(sat.sat_key, T.LongType()), T.StructField(sat.hub.hub_key, T.LongType())]
        + [T.StructField(a.stored, a.dtype) for a in sat.attributes]
        + [T.StructField("effective_from", TS)]
    )


LINK_SCHEMA = T.StructType([
    T.StructField("sales_link_id", T.LongType()),
    T.StructField("hub_customer_id", T.LongType()),
    T.StructField("hub_product_id", T.LongType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("sale_date", TS),
    T.StructField("sale_range", T.IntegerType()),
])

UNMATCHED_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("sale_date", TS),
    T.StructField("reason", T.StringType()),
    T.StructField("log_date", TS),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("business_key", T.LongType()),
    T.StructField("reason", T.StringType()),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("process_name", T.StringType()),
    T.StructField("log_date", TS),
    T.StructField("log_message", T.StringType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("step_no", T.IntegerType()),
])

# Staged inputs, as delivered by the feeds (merge_key is carried but never loaded).
CUSTOMER_STAGED = ["customer_id"] + CUSTOMER_SAT.attribute_names
PRODUCT_STAGED = ["product_id"] + PRODUCT_SAT.attribute_names
SALES_STAGED = ["transaction_id", "customer_id", "product_id", "quantity", "sale_date"]

# Stored tables of a warehouse, in load order.
TABLES = (
    "hub_customer", "hub_product", "sat_customer", "sat_product",
    "link_sales", "unmatched_sales_log", "quarantine",
)
VAULT_TABLES = TABLES[:6]

STORED_SCHEMAS = {
    "hub_customer": hub_schema(CUSTOMER_HUB),
    "hub_product": hub_schema(PRODUCT_HUB),
    "sat_customer": satellite_schema(CUSTOMER_SAT),
    "sat_product": satellite_schema(PRODUCT_SAT),
    "link_sales": LINK_SCHEMA,
    "unmatched_sales_log": UNMATCHED_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
}
