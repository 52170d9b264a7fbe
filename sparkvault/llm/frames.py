"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII blanks (space, tab to carriage return).
BLANKS = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """A column name that `df` does not use yet, compared without case as Spark does."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, also when the name holds dots."""
    return df["`" + name.replace("`", "``") + "`"]


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """`df` with a new column that is computed once per row. The optimizer copies an ordinary
    column's expression into whatever filters or uses it, in lambda functions even once per array
    element; it cannot do so across this one-element explode."""
    return df.select("*", F.explode(F.array(value)).alias(name))


#: A key is hot if it holds more than one in so many rows. Fewer keys than this can be hot.
HOT_SHARE = 200


def hot_keys(rows: DataFrame, key: str) -> list:
    """The hot keys of `rows`, at most `HOT_SHARE`. Counts all rows, which should be stored."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return [r[0] for r in counts.filter(F.col("n") * HOT_SHARE > rows.count()).select(key).collect()]


def look_up(rows: DataFrame, values: DataFrame, key: str, hot: list) -> DataFrame:
    """`rows` with the columns of `values`, which has one row for every key that occurs. The rows of
    hot keys stay where they are and meet a broadcast copy of their few values; all others are shuffled."""
    if not hot:
        return rows.join(values, key)
    is_hot = F.col(key).isin(hot)
    stay = rows.filter(is_hot).join(F.broadcast(values.filter(is_hot)), key)
    return stay.unionByName(rows.filter(~is_hot).join(values.filter(~is_hot), key))
