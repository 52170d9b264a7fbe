"""Licence texts and notices in documents, by digests of their canonical form.

A text is canonical once letter case, punctuation, spacing, copyright lines and differences of
spelling are gone. Whole documents and their single lines are digested in that form and looked up
among the digests of known texts, so a licence is found however it is set, and a text that merely
talks about licences is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column
from sparkvault.llm.licence_texts import KNOWN_TEXTS

#: Spellings that count as equal, in lower case.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "organisation": "organization",
    "acknowledgement": "acknowledgment", "noncommercial": "non commercial", "merchantibility": "merchantability",
    "https": "http",
}
#: Lines that say who holds the rights and since when, which differ from copy to copy. The sign or word
#: must be followed by a year, a name after the sign, or a place to fill in: terms also start lines with
#: "copyright" or "(c)". Blanks to fill in drawn as a line stand within sentences.
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n(©_]*(?:"
                  r"copyright\s*(?:(?:\(c\)|©)(?!\s*_)|(?:by\s+)?(?:[0-9]{4}|[\[<{]))"
                  r"|(?:\(c\)|©)\s*(?:copyright\s*)?(?:[0-9]{4}|[\[<{]))[^\n]*"
                  r"(?:\n[^\p{L}\n]*all rights reserved[^\p{L}\n]*)?$")


def canonical_lines(text: Column) -> Column:
    """Canonical form of each line of a text that has words left in it."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def find_licences(docs: DataFrame, known: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, licence, part, line) for every known text in `docs`: `part` is `document` where the whole
    text is a licence, and `line` where one line is, `line` then being its number among the lines
    with words, from 1.

    `known` holds (licence, text), by default common licences and notices. Null and empty texts
    match nothing. Repeated rows and null keys are reported like others; other columns are ignored. An
    empty table gives an empty result."""
    built_in = known is None
    if built_in:
        known = docs.sparkSession.createDataFrame(KNOWN_TEXTS, "licence string, text string")
    digests = known.select("licence", canonical_lines(F.col("text")).alias("lines")).filter(F.size("lines") > 0)
    digests = digests.groupBy(digest(F.col("lines")).alias("digest")).agg(F.min("licence").alias("licence"))
    slim = docs.select(column(docs, key).alias("key"), F.explode(F.array(canonical_lines(column(docs, text).cast("string")))).alias("lines"))
    whole = F.struct(F.lit("document").alias("part"), F.lit(None).cast("int").alias("line"), digest(F.col("lines")).alias("digest"))
    single = F.transform("lines", lambda line, i: F.struct(
        F.lit("line").alias("part"), (i + 1).alias("line"), F.sha2(line, 256).alias("digest")))
    parts = F.when(F.size("lines") > 1, F.concat(F.array(whole), single)).when(F.size("lines") == 1, F.array(whole))
    # The built-in table has a fixed size; Spark decides on others when it knows theirs.
    return slim.select("key", F.inline(parts)).join(F.broadcast(digests) if built_in else digests, "digest").select("key", "licence", "part", "line")
