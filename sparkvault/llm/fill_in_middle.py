"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

A model that reads the parts in the order prefix, suffix, middle learns to write what belongs
between two given texts. The cuts fall between units, by default code points. Counting the units
gives their number; the cut places then become the quantifiers of a pattern made for the row, whose
one match captures prefix, middle and suffix, and whose replacement puts them in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column, with_computed

#: One code point, line breaks included.
CODE_POINT = "(?s:.)"
#: What precedes the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Units counted at a time, so that the count of a long text keeps few matches in memory.
COUNTED = 4096


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units make up `text`: whole runs of units first, then those that are left."""
    run = f"(?:{unit}){{{COUNTED}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{run})*+", "")
    return (F.regexp_count(text, F.lit(run)) * F.lit(COUNTED).cast("long") + F.regexp_count(rest, F.lit(unit))).cast("long")


def _literally(mark: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", mark)


def rearranged(text: Column, first: Column, second: Column, form: Column, unit: str = CODE_POINT,
               marks: tuple[str, str, str] = MARKS) -> Column:
    """`text` with its parts marked and in the order of `form`: `psm` (prefix, suffix, middle) or
    `spm`. The prefix has `first` units, prefix and middle together have `second`."""
    # Possessive quantifiers never give units back, so the match takes one pass without backtracking.
    some = f"(?:{unit})"
    parts = F.concat(F.lit(rf"\A({some}{{"), first, F.lit(f"}}+)({some}{{"), second - first, F.lit(r"}+)((?s:.*+))\z"))
    p, s, m = map(_literally, marks)
    return F.regexp_replace(text, parts, F.when(form == "spm", f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an `output` in the given form."""
    p, s, m = map(re.escape, marks)
    return (
        F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z", "$2$3$1"))
        .otherwise(output)
    )


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20, unit: str = CODE_POINT, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(key, n, form, prefix_units, middle_units, output) for every row of `docs`; n is the text's units.

    About `plain_percent` of the texts keep their order (form `plain`, lengths null); of the others
    about `spm_percent` put the suffix first. Cuts and forms follow from `seed` and the key alone,
    so rows with the same key and text give the same output. `unit` is a regular expression that,
    matched again and again, covers any text.

    Null texts count as empty, and null keys as an empty key. Empty texts and texts that hold a mark
    stay plain: otherwise the original could not be told from the output. Other columns of `docs`
    are ignored. An empty table gives an empty result."""
    slim = docs.select(column(docs, key).alias("key"), F.coalesce(column(docs, text), F.lit("")).alias("text"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    counted = with_computed(with_computed(slim, "n", count_units(F.col("text"), unit)), "digest", F.sha2(name, 256))
    drawn = [F.conv(F.substring("digest", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    cuts = [d % (F.col("n") + 1) for d in drawn[:2]]
    planned = counted.select(
        "key", "text", "n", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
        F.when((F.col("n") == 0) | marked | (drawn[2] % 100 >= 100 - plain_percent), "plain")
        .when(drawn[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    cut = F.col("form") != "plain"
    moved = F.when(cut, rearranged(F.col("text"), F.col("first"), F.col("second"), F.col("form"), unit, marks))
    return with_computed(planned, "output", F.coalesce(moved, F.col("text"))).select(
        "key", "n", "form", F.when(cut, F.col("first")).alias("prefix_units"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_units"), "output")
