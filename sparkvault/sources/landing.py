"""Initial-load CSV files, parsed by position under a declared layout.

The landing area holds every physical line of the delivered CSV files as one row
(file_name, line_no, line). A layout declares the fields of one kind of file with their types;
parsing splits each line at every comma (double quotes are ordinary characters), converts the
fields to the declared types and separates well-formed lines from malformed ones. Nothing is
inferred from the data, and all work is built-in column expressions, so the parse scales with the
number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.model import MAX_MALFORMED_LINES, QUANTITY, TS

# `\z` is the very end; `$` would also match before a final line break or carriage return.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal text of at most 8 integer and 2 fractional digits; '3' reads as 3.00.
DECIMAL_TEXT = r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?\z"
# 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' with a 24-hour clock.
DATETIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?\z"

WRONG_FIELD_COUNT = "wrong field count"
BAD_VALUE = "bad value"


@dataclass(frozen=True)
class FileLayout:
    """Fields of one kind of landing file, by position, and which of them the parse keeps."""

    kind: str
    prefix: str
    schema: T.StructType
    dropped: tuple[str, ...] = ()

    @property
    def kept(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.dropped]


CUSTOMER_FILE = FileLayout(
    "customer",
    "customers_",
    T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("personal_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("income_range", T.StringType()),
        T.StructField("merge_key", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]),
    dropped=("merge_key",),
)

PRODUCT_FILE = FileLayout(
    "product",
    "products",
    T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("premium", T.IntegerType()),
        T.StructField("merge_key", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_detail", T.StringType()),
    ]),
    dropped=("merge_key",),
)

SALES_FILE = FileLayout(
    "sale",
    "sales_",
    T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", QUANTITY),
        T.StructField("sale_date", TS),
    ]),
)

LAYOUTS = (CUSTOMER_FILE, PRODUCT_FILE, SALES_FILE)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The value of one field, or NULL if its text is empty or does not read as one."""
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(DATETIME_TEXT), text.try_cast(dtype))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return text.try_cast(dtype)
    return F.when(text != F.lit(""), text)


def _well_typed(text: Column, value: Column, dtype: T.DataType) -> Column:
    """Whether `_typed` has read the field. Empty text is NULL and always fine."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    fits = value.isNotNull()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Most integers are written as Spark writes them, which is quicker to see than the pattern.
        fits = fits & ((value.cast("string") == text) | text.rlike(INTEGER_TEXT))
    return (text == F.lit("")) | fits


def split_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Every non-header line of the layout's files with its typed fields, `_ok` and `_reason`.

    Line 1 of each file is its header. One trailing carriage return is removed."""
    rows = lines.filter(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") > 1))
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    # Exploding a one-element array keeps the split in its own operator, so the optimizer does
    # not copy the split into every expression that reads a field.
    rows = rows.select("file_name", "line_no", F.explode(F.array(F.split(text, ",", -1))).alias("_fields"))
    # For the same reason, values are read in a step of their own, before they are judged.
    fields = [(f, F.get(F.col("_fields"), i)) for i, f in enumerate(layout.schema.fields)]
    rows = rows.select("file_name", "line_no", "_fields", *[_typed(text, f.dataType).alias(f.name) for f, text in fields])
    count_ok = F.size("_fields") == F.lit(len(fields))
    values_ok = reduce(and_, [_well_typed(text, F.col(f.name), f.dataType) for f, text in fields])
    reason = (
        F.when(~count_ok, F.lit(WRONG_FIELD_COUNT))
        .when(~F.coalesce(values_ok, F.lit(False)), F.lit(BAD_VALUE))
    )
    return rows.select(
        "file_name",
        "line_no",
        *[F.when(count_ok, F.col(f.name)).alias(f.name) for f, _ in fields],
        reason.alias("_reason"),
    )


def parse_file(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Well-formed lines of the layout's files as typed rows, keyed by (file_name, line_no)."""
    return well_formed(split_lines(lines, layout), layout)


def well_formed(split: DataFrame, layout: FileLayout) -> DataFrame:
    """The typed rows among lines that `split_lines` has split."""
    return split.filter(F.col("_reason").isNull()).select("file_name", "line_no", *layout.kept)


def refused_lines(lines: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Every malformed non-header line with its reason."""
    return malformed([split_lines(lines, layout) for layout in layouts])


def malformed(splits: list[DataFrame]) -> DataFrame:
    """The malformed lines, with their reason, among lines that `split_lines` has split."""
    return reduce(DataFrame.unionByName, (
        split.filter(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))
        for split in splits
    ))


def with_file_verdict(refused: DataFrame) -> DataFrame:
    """Malformed lines, with whether their file exceeds the tolerance of malformed lines (such a file
    fails the initial load). Reads `refused` twice."""
    per_file = refused.groupBy("file_name").agg(F.count(F.lit(1)).alias("_bad"))
    return refused.join(per_file, "file_name").select(
        "file_name",
        "line_no",
        "reason",
        (F.col("_bad") > F.lit(MAX_MALFORMED_LINES)).alias("file_fails"),
    )


def malformed_lines(lines: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """One row per malformed non-header line with its reason and its file's verdict."""
    return with_file_verdict(refused_lines(lines, layouts))


def failing_files(lines: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Files with more malformed lines than tolerated."""
    return refused_lines(lines, layouts).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("malformed_lines")
    ).filter(F.col("malformed_lines") > F.lit(MAX_MALFORMED_LINES))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_name", "line_no", "line")
