"""Rule-based quality filter: a table of thresholds over length, symbol, stop-word and line ratios,
compiled into one Spark projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import BLANKS, column, free_name, with_computed

#: Words per window when looking for repetition within a text.
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "on", "are", "be", "this",
    "der", "die", "das", "und", "ist", "nicht", "von", "mit", "ein", "eine", "den", "zu", "sich", "für",
    "le", "la", "les", "des", "et", "est", "une", "que", "dans", "pour", "pas", "un", "en", "du",
    "el", "los", "las", "de", "y", "una", "por", "con", "se", "del", "para", "no",
)


class Rule(NamedTuple):
    """A text passes if `measure / per` lies between `least` and `most`. Texts of fewer than
    `from_words` words are exempt."""

    name: str
    measure: str
    per: str | None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("too short", "n_words", None, least=10),
    Rule("word length", "word_chars", "n_words", least=2, most=16),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop words", "n_stop_words", None, least=2, from_words=60),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("repeated words", "n_repeat_words", "n_words", most=0.2),
)


def _repeated_words(in_order: Column) -> Column:
    """Words inside windows that occur twice or more. `in_order` holds (hash, position) of every
    window, sorted: equal windows are neighbours."""
    repeats = F.filter(in_order, lambda w, i: (
        (i > 0) & (F.get(in_order, i - 1)["hash"] == w["hash"])
        | (F.get(in_order, i + 1)["hash"] == w["hash"]).eqNullSafe(True)
    ))
    places = F.sort_array(F.transform(repeats, lambda w: w["at"]))
    # Each window adds the words that the previous one has not covered.
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"],
    )


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct column `measures` of counts over each whole text, a null text counting as
    empty: n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>), n_lines (lines
    with a word), n_dup_lines (those equal to an earlier line), n_stop_words (different stop words)
    and n_repeat_words (words in five-word windows that occur twice or more in the text). Windows
    are compared by 64-bit hashes. An input column `measures` is replaced."""
    docs = docs.drop("measures")
    own = F.coalesce(column(docs, text).cast("string"), F.lit(""))
    parts = free_name(docs, "parts")
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = with_computed(docs, parts, F.struct(
        F.filter(F.split(own, BLANKS), lambda w: w != "").alias("words"),
        F.size(lines).alias("n_lines"), F.size(F.array_distinct(lines)).alias("n_distinct_lines"),
        (F.length(own) - F.length(F.regexp_replace(own, "[#*$%&|<>]+", ""))).alias("n_symbols"),
    ))
    words, part = F.col(f"{parts}.words"), F.col(parts)
    windows, ordered = free_name(split, "windows"), free_name(split, "ordered")
    split = with_computed(split, windows, F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )))
    # Most texts repeat no window; only the others are sorted.
    split = with_computed(split, ordered, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(F.col(windows), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    ))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": part["n_symbols"],
        "n_lines": part["n_lines"],
        "n_dup_lines": part["n_lines"] - part["n_distinct_lines"],
        "n_stop_words": F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))),
        "n_repeat_words": F.coalesce(_repeated_words(F.col(ordered)), F.lit(0)),
    }
    counted = with_computed(split, "measures", F.struct(*(c.cast("long").alias(n) for n, c in counts.items())))
    return counted.drop(parts, windows, ordered)


def broken_rules(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a text breaks, as one array expression over its measures."""
    def breaks(rule: Rule) -> Column:
        value = measured[rule.measure].cast("double")
        if rule.per:
            value = value / F.greatest(measured[rule.per], F.lit(1))
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        return F.when(outside & (measured["n_words"] >= rule.from_words), rule.name)

    return F.array_compact(F.array(*map(breaks, rules)))


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with the columns `measures` and `broken_rules`; a text is fine if it breaks none.

    Input columns of these names are replaced. Null and empty texts have no words and are too short;
    all rows are kept, null keys and repeated rows included."""
    measured = measures(docs.drop("broken_rules"), text)
    return measured.withColumn("broken_rules", broken_rules(F.col("measures"), rules))
