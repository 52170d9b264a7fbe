"""How the sources of a corpus differ in their words: distances between term distributions.

Only terms that enough documents of a language use are compared. They are found without ever
counting the long tail of rare strings: the first pass counts the documents of short byte prefixes, and
each further pass looks only at longer prefixes of those that enough documents share, until
nothing but complete terms remains. A prefix occurs in at least as many documents as any term that
starts with it, so no kept term is lost. A last pass counts the uses of the kept terms by source.

Every pass counts inside its tasks and shuffles counts, never texts. What a pass has to know of the one
before travels as a bit table of fixed size; a wrong "yes" in it only costs a counter, since all
counts are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.frames import column

#: Bytes of the first pass's prefixes; each pass doubles them.
FIRST_WIDTH = 12
#: Bits of the table of strings that the next pass looks at: 16 MB.
TABLE_BITS = 2**27
#: Counters a task holds before it passes them on.
HELD = 1_000_000
#: Bytes of a text that are split into terms at a time.
PIECE = 2**20
#: Probabilities are whole billionths.
UNIT = 1_000_000_000
#: Terms in one block of the comparison, or as many as there are sources if those are more.
BLOCK = 1024
#: Terms are runs of letters: ASCII letters, lower-cased, and everything outside ASCII.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms(text: bytes):
    """The terms of a UTF-8 text, as lists that each cover a part of it."""
    plain, start = text.translate(LETTERS), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _count(docs: DataFrame, add, start: int, table) -> DataFrame:
    """(lang, source, term, n): counters that `add(counter, text)` fills from the documents of each group, summed
    exactly. Of the strings only those count whose first `start` bytes are in the broadcast bit `table`."""
    import pyarrow as pa

    def rows(groups):
        for (lang, source), counter in groups.items():
            found = list(counter)
            if table:
                name, bits = (lang or "").encode() + b"\0", table.value
                at = np.fromiter((zlib.crc32(name + t[:start]) for t in found), np.int64, len(found)) % TABLE_BITS
                found = [found[i] for i in np.flatnonzero(bits[at >> 6] >> (at & 63) & 1)]
            for i in range(0, len(found), 65536):
                part = found[i : i + 65536]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                     pa.array(part, pa.binary()), pa.array([counter[t] for t in part], pa.int64())],
                    ["lang", "source", "term", "n"])

    def count(batches):
        groups, held = defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                counter = groups[lang, source]
                held -= len(counter)
                add(counter, text)
                held += len(counter)
                if held > HELD:
                    yield from rows(groups)
                    groups.clear()
                    held = 0
        yield from rows(groups)

    counted = docs.mapInArrow(count, "lang string, source string, term binary, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _bit_table(strings: DataFrame) -> np.ndarray | None:
    """The strings (lang, term) as a bit table; None if there are none."""
    at = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), F.col("term"))) % TABLE_BITS
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    words = strings.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    if not len(words):
        return None
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) for every term that at least `min_docs` rows of `docs` (lang, source, text) with that lang hold."""
    by_lang = docs.select("lang", F.lit(None).cast("string").alias("source"), "text")
    kept, shared, shorter, width = None, None, 0, FIRST_WIDTH
    while kept is None or shared:
        # Strings of full width are prefixes and go on; shorter ones are complete terms.
        def add(counter, text, shorter=shorter, width=width):
            seen = set()
            for some in terms(text):
                seen.update(some)
            counter.update({t[:width] for t in seen if len(t) >= shorter})

        often = _count(by_lang, add, shorter, shared).filter(F.col("n") >= min_docs).select("lang", "term").checkpoint()
        whole = often.filter(F.octet_length("term") < width)
        kept = whole if kept is None else kept.unionByName(whole)
        table = _bit_table(often.filter(F.octet_length("term") == width))
        shared = None if table is None else docs.sparkSession.sparkContext.broadcast(table)
        shorter, width = width, 2 * width
    return kept


def term_uses(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, term, uses, lang_uses) for every term of `kept` (lang, term) and every source of `docs`
    (lang, source, text) that uses it: how often the source does, and its language as a whole."""
    def add(counter, text):
        for some in terms(text):
            counter.update(some)

    table = _bit_table(kept)
    if table is None:
        return kept.select("lang", F.lit("").alias("source"), F.col("term").cast("string"), *(F.lit(0).cast("long").alias(c) for c in ("uses", "lang_uses")))
    longest = kept.agg(F.max(F.octet_length("term"))).first()[0]
    uses = _count(docs, add, longest + 1, docs.sparkSession.sparkContext.broadcast(table)).join(kept, ["lang", "term"])
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    return uses.select("lang", "source", F.col("term").cast("string"), F.col("n").alias("uses"), in_lang.alias("lang_uses")).checkpoint()


def share(uses: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """A term's smoothed probability in whole billionths, from 1, exactly: 1 + floor of
    UNIT * (uses + smoothing) / (total + smoothing * terms)."""
    wide = [c.cast("decimal(20,0)") for c in (uses + smoothing, total + smoothing * terms)]
    return (1 + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * wide[0], wide[1])).cast("long")


def source_distances(groups: DataFrame, kept: DataFrame, n_terms: int, n_sources: int) -> DataFrame:
    """(lang, source, other, value) for every ordered pair of sources of a language: the sum over all kept
    terms of the difference between their shares. `groups` has each source's share `none` of a term it does not
    use, `kept` the `share` of those it does. Blocks of terms are compared as matrices of sources by terms."""
    import pyarrow as pa

    blocks = 1 + n_terms // max(BLOCK, n_sources)
    block = F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(blocks)).alias("block")
    used = kept.select("lang", block, "source", "term", "share")
    unused = groups.select("lang", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, blocks - 1)))).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), F.col("none").alias("share"))

    def compare(block: pa.Table) -> pa.Table:
        rows = block.to_pandas()
        is_term = rows["term"].notna()
        sources = rows[~is_term].sort_values("source")
        names, cells = sources["source"].to_numpy(), rows[is_term]
        places, distinct = cells["term"].factorize()
        shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], len(distinct), axis=1)
        shares[np.searchsorted(names, cells["source"].to_numpy()), places] = cells["share"].to_numpy(np.int64)
        sums = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(names))]
        first, second = np.triu_indices(len(names), 1)
        return pa.table({"lang": pa.array([rows["lang"].iloc[0]] * len(first), pa.string()), "source": pa.array(names[first], pa.string()),
                         "other": pa.array(names[second], pa.string()), "value": pa.array(np.concatenate(sums), pa.int64())})

    sums = used.unionByName(unused).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, other string, value long")
    pairs = sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    return pairs.unionByName(pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30,
                  smoothing: int = 5, top: int = 50) -> DataFrame:
    """How each source of a language departs from the others, as (lang, source, part, item, value, rank).

    Part `pair` gives the distance to each other source of the language (0: same distribution, two billion:
    nothing in common); part `term` the `top` terms that the source uses most above the language's average, by how
    much. Values are in billionths of smoothed probability over the terms that at least `min_docs`
    documents of the language hold. Rank 1 is the largest value; ties go by item in byte order.

    Nulls in any of the three columns count as empty text, and repeated rows as documents of their own.
    Sources without any kept term take part with the smoothing alone; in a language without kept terms all
    distances are 0. Other columns are ignored. An empty table gives an empty result. The session
    needs a checkpoint folder."""
    named = docs.select(*(F.coalesce(column(docs, c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    named = named.withColumn("text", F.col("text").cast("binary"))
    groups, kept = named.select("lang", "source").distinct(), term_uses(named, frequent_terms(named, min_docs))
    # One row per language, and one per source: as few as the result's groups.
    langs = kept.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.countDistinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0).withColumn(
        "none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"), smoothing)).otherwise(0)).checkpoint()
    size = groups.agg(F.max("terms").alias("terms"), F.count("*").alias("sources")).first()

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("uses"), F.col("total"), F.col("terms"), smoothing).alias("share"),
        share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"), smoothing).alias("usual"))
    pairs = source_distances(groups, shares, size["terms"] or 0, size["sources"])
    above = shares.filter("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(name))
              for name, part in (("pair", pairs.withColumnRenamed("other", "item")), ("term", above))]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
