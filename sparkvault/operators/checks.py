"""Integrity checks of the warehouse, as queries that return the violating rows.

Parquet tables do not enforce primary keys, foreign keys, NOT NULL or column widths, so each
declared constraint is a job whose result must be empty. Every check is an aggregation with a
map-side partial step; foreign keys pre-aggregate the referencing keys before the anti join, so a
hot key costs one row in the shuffle.

Given the rows a batch adds (`new`), the checks look only at what the batch can break: the new
rows themselves, and stored rows that share a unique key with a new row. A warehouse that passed
before the batch passes after it exactly when these restricted checks pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.functions.columns import decimal_fits, text_width
from sparkvault.model import ERROR_DOMAIN, ERROR_FOREIGN_KEY, ERROR_NOT_NULL, ERROR_UNIQUE, VAULT_TABLES

# Primary keys, the link's composite key and the hubs' unique business keys.
UNIQUE_SETS = (
    ("hub_customer", ("hub_customer_id",)),
    ("hub_customer", ("customer_id",)),
    ("hub_product", ("hub_product_id",)),
    ("hub_product", ("product_id",)),
    ("sat_customer", ("sat_customer_id",)),
    ("sat_product", ("sat_product_id",)),
    ("link_sales", ("sales_link_id", "sale_date")),
    ("unmatched_sales_log", ("log_id",)),
)

# (referencing table, column, referenced hub)
FOREIGN_KEYS = (
    ("sat_customer", "hub_customer_id", "hub_customer"),
    ("sat_product", "hub_product_id", "hub_product"),
    ("link_sales", "hub_customer_id", "hub_customer"),
    ("link_sales", "hub_product_id", "hub_product"),
)

REQUIRED = {
    "hub_customer": ("hub_customer_id", "customer_id", "load_date", "record_source"),
    "hub_product": ("hub_product_id", "product_id", "load_date", "record_source"),
    "sat_customer": ("sat_customer_id", "hub_customer_id", "hub_personal_id",
                     "effective_from", "effective_to", "is_current"),
    "sat_product": ("sat_product_id", "hub_product_id", "effective_from", "effective_to", "is_current"),
    "link_sales": ("sales_link_id", "hub_customer_id", "hub_product_id", "quantity", "sale_date"),
    "unmatched_sales_log": ("log_id", "reason"),
}

# Declared text widths, in Unicode characters after removing trailing blanks.
WIDTHS = {
    "hub_customer": {"record_source": 50},
    "hub_product": {"record_source": 50},
    "sat_customer": {"hub_personal_id": 50, "hub_country": 50, "hub_income_range": 50,
                     "hub_first_name": 100, "hub_last_name": 100},
    "sat_product": {"hub_company": 100, "hub_product_category": 100, "hub_product_detail": 100},
    "unmatched_sales_log": {"reason": 50},
    "load_log": {"log_message": 500},
}

# DECIMAL(10,2) columns: 8 integer and 2 fractional digits.
PRECISION = {"link_sales": ("quantity",), "unmatched_sales_log": ("quantity",)}

ID_COLUMNS = {
    "hub_customer": "hub_customer_id", "hub_product": "hub_product_id",
    "sat_customer": "sat_customer_id", "sat_product": "sat_product_id",
    "link_sales": "sales_link_id", "unmatched_sales_log": "log_id",
}

CHECK_CODES = {"unique": ERROR_UNIQUE, "foreign_key": ERROR_FOREIGN_KEY,
               "not_null": ERROR_NOT_NULL, "domain": ERROR_DOMAIN}


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def _union(parts: list[DataFrame], schema: T.StructType, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


UNIQUE_OUT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("columns", T.StringType()),
    T.StructField("key_value", T.StringType()), T.StructField("occurrences", T.LongType()),
])
FK_OUT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("key_value", T.LongType()), T.StructField("rows", T.LongType()),
])
NULL_OUT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("null_rows", T.LongType()),
])
DOMAIN_OUT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("bad_rows", T.LongType()),
])


def check_unique(
    tables: dict[str, DataFrame],
    new: dict[str, DataFrame] | None = None,
    floors: dict[str, int] | None = None,
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table, cols in UNIQUE_SETS:
        if table not in tables:
            continue
        rows = tables[table].select(*cols)
        if new is not None:
            if table not in new:
                continue
            if floors is not None and table in floors and cols[0] == ID_COLUMNS.get(table):
                # New surrogate ids start above the floor, so only ids above it can repeat.
                rows = rows.filter(F.col(cols[0]) > F.lit(floors[table]))
                parts.append(_repeats(rows, table, cols))
                continue
            # Stored rows sharing a key with a new row, plus the new rows themselves. The key
            # match is null-safe, since NULL counts as a value of a unique key.
            touched = new[table].select(*[F.col(c).alias(f"_t_{c}") for c in cols]).distinct()
            cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in cols])
            rows = rows.join(touched, cond, "left_semi")
        parts.append(_repeats(rows, table, cols))
    return _union(parts, UNIQUE_OUT, spark)


def _suspects(rows: DataFrame, id_col: str) -> DataFrame:
    """The rows among which an id may occur twice: none in a sound table.

    Every 64 consecutive ids share one long with a bit each, so a table stored in order of its ids shuffles
    a row for 64. Fewer bits than rows give away a repeated id, and its block of a million ids is looked at."""
    block = F.shiftright(F.col(id_col), 20)
    bits = rows.groupBy(F.shiftright(F.col(id_col), 6).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST({id_col} & 63 AS INT))")).alias("_bits"), F.count(F.lit(1)).alias("_n"))
    repeated = bits.filter(F.coalesce(F.bit_count("_bits"), F.lit(0)) < F.col("_n"))
    blocks = repeated.select(F.shiftright("_word", 14).alias("_block")).distinct()
    return rows.join(F.broadcast(blocks), block.eqNullSafe(F.col("_block")), "left_semi")


def _repeats(rows: DataFrame, table: str, cols) -> DataFrame:
    if cols[0] == ID_COLUMNS.get(table):
        rows = _suspects(rows, cols[0])
    return (
        rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
            F.concat_ws(",", *[_text(c) for c in cols]).alias("key_value"),
            F.col("occurrences").cast("long"),
        )
    )


def check_foreign_keys(tables: dict[str, DataFrame], new: dict[str, DataFrame] | None = None) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table, col, parent in FOREIGN_KEYS:
        if table not in tables or parent not in tables:
            continue
        source = tables[table] if new is None else new.get(table)
        if source is None:
            continue
        keys = (
            source.filter(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        )
        # An anti join would be moved below the aggregation, and shuffle every referencing row.
        known = tables[parent].select(col).withColumn("_known", F.lit(True))
        parts.append(
            keys.join(known, col, "left").filter(F.col("_known").isNull()).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(col).cast("long").alias("key_value"), F.col("rows").cast("long"),
            )
        )
    return _union(parts, FK_OUT, spark)


def _flag_counts(df: DataFrame, table: str, flags: dict[tuple[str, str], Column]) -> DataFrame:
    """One aggregate pass over a table counting rows per (check, column) flag, then one row per
    flag that is set somewhere: check_name, table_name, column_name, n."""
    names = {key: f"_f{i}" for i, key in enumerate(flags)}
    sums = df.agg(*[F.sum(F.when(flag, 1).otherwise(0)).alias(names[key]) for key, flag in flags.items()])
    stacked = sums.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                F.coalesce(F.col(names[(check, column)]), F.lit(0)).cast("long").alias("n"),
            )
            for check, column in flags
        ])).alias("_c")
    )
    return stacked.select(
        F.col("_c.check_name").alias("check_name"), F.lit(table).alias("table_name"),
        F.col("_c.column_name").alias("column_name"), F.col("_c.n").alias("n"),
    ).filter(F.col("n") > 0)


def _row_flags(table: str, columns: list[str], which=("not_null", "domain")) -> dict[tuple[str, str], Column]:
    flags = {}
    if "not_null" in which:
        for c in REQUIRED.get(table, ()):
            if c in columns:
                flags[("not_null", c)] = F.col(c).isNull()
    if "domain" in which:
        for c, w in WIDTHS.get(table, {}).items():
            if c in columns:
                flags[("domain", c)] = F.coalesce(text_width(c) > F.lit(w), F.lit(False))
        for c in PRECISION.get(table, ()):
            if c in columns:
                flags[("domain", c)] = ~decimal_fits(c)
    return flags


def _row_checks(tables, new, which) -> DataFrame | None:
    parts = []
    for table in sorted(set(REQUIRED) | set(WIDTHS) | set(PRECISION)):
        source = tables.get(table) if new is None else new.get(table)
        if source is None:
            continue
        flags = _row_flags(table, source.columns, which)
        if flags:
            parts.append(_flag_counts(source, table, flags))
    return reduce(lambda a, b: a.unionByName(b), parts) if parts else None


def check_not_null(tables: dict[str, DataFrame], new: dict[str, DataFrame] | None = None) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    found = _row_checks(tables, new, ("not_null",))
    if found is None:
        return spark.createDataFrame([], NULL_OUT)
    return found.select("table_name", "column_name", F.col("n").alias("null_rows"))


def check_column_domains(tables: dict[str, DataFrame], new: dict[str, DataFrame] | None = None) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    found = _row_checks(tables, new, ("domain",))
    if found is None:
        return spark.createDataFrame([], DOMAIN_OUT)
    return found.select("table_name", "column_name", F.col("n").alias("bad_rows"))


CHECKS = {
    "unique": check_unique,
    "foreign_key": check_foreign_keys,
    "not_null": check_not_null,
    "domain": check_column_domains,
}


def validate(
    tables: dict[str, DataFrame],
    new: dict[str, DataFrame] | None = None,
    floors: dict[str, int] | None = None,
) -> DataFrame:
    """One row per check and vault table: violations (rows the check reports) and passed.

    With `new` (rows a batch adds) and `floors` (the highest surrogate id of each table before
    the batch), surrogate-id uniqueness is checked on ids above the floor only, which a Parquet
    filter on the id column keeps to the batch's own files."""
    spark = next(iter(tables.values())).sparkSession
    per_table = [
        check_unique(tables, new, floors).select(F.lit("unique").alias("check_name"), "table_name"),
        check_foreign_keys(tables, new).select(F.lit("foreign_key").alias("check_name"), "table_name"),
    ]
    rows = _row_checks(tables, new, ("not_null", "domain"))
    if rows is not None:
        per_table.append(rows.select("check_name", "table_name"))
    found = reduce(lambda a, b: a.unionByName(b), per_table).groupBy("check_name", "table_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    grid = spark.createDataFrame(
        [(n, CHECK_CODES[n], t) for n in CHECKS for t in VAULT_TABLES],
        "check_name string, error_code int, table_name string",
    )
    return grid.join(found, ["check_name", "table_name"], "left").select(
        "check_name", "error_code", "table_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )
