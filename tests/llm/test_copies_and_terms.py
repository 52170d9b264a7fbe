"""Fill-in-the-middle texts, exact copies and source divergence against brute force. All texts are made
up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvault.llm import exact_copies, fill_in_middle, queries, term_divergence

ODD = [None, "", " ", "a", "A", "É", "é", "x" * 9000, "日本語 テキスト 🎉\n", "holds a <S> mark", "$1 \\ <", "<", "é🎉\r\n" * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, null keys and columns named like those that operators add."""
    rows = [(i, t, "k", 1) for i, t in enumerate(ODD + [f"text {i} é🎉\n" * (i % 9) for i in range(80)])]
    rows += [rows[3], rows[20], (None, "a", "k", 2), (None, "only here", None, None), (None, "Only here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n int")


def moved(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle_equals_slicing_and_is_reversible(odd):
    rows = fill_in_middle.fill_in_middle(odd).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    texts = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert Counter(tuple(r)[:6] for r in rows) == Counter((k, *moved(k, t)) for k, t in texts)
    assert Counter((r["key"], r["back"]) for r in rows) == Counter((k, t or "") for k, t in texts)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_fill_in_middle_can_cut_between_words(spark):
    docs = spark.createDataFrame([(i, "one two  three four") for i in range(40)], "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs, unit=r"\S+\s*", plain_percent=0, spm_percent=0).collect()
    assert {r["n"] for r in rows} == {4}
    assert all(re.fullmatch(r"<P>(\w+\s*)*<S>(\w+\s*)*<M>(\w+\s*)*", r["output"]) for r in rows)
    assert len({r["output"] for r in rows}) > 5


def test_perfect_hash_is_minimal_and_finds_every_digest():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    sizes, bits, slots = exact_copies.perfect_hash(words)
    assert sorted(slots) == list(range(5000)) and sum(sizes) == len(bits) < 5 * 5000
    assert (exact_copies.slots_of(words, sizes, bits) == slots).all()
    assert len(exact_copies.perfect_hash(words[:0])[2]) == 0


def by_text(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(key)
    return groups


@pytest.mark.parametrize("bucket", [4096, 5])
def test_copies_equal_grouping_by_text(odd, monkeypatch, bucket):
    monkeypatch.setattr(exact_copies, "BUCKET", bucket)
    monkeypatch.setattr(exact_copies, "SHARE", 2 * bucket)
    groups = by_text((r["doc_id"], r["text"]) for r in odd.collect())
    rows = exact_copies.group_copies(odd).collect()
    assert len(rows) == odd.count()
    for r in rows:
        keys = groups[bytes(r["digest"])]
        assert (r["winner"], r["copies"]) == (max((k for k in keys if k is not None), default=None), len(keys))
        assert not r["kept"] or r["key"] == r["winner"]
    assert Counter(bytes(r["digest"]) for r in rows if r["kept"]) == dict.fromkeys(groups, 1)


def test_texts_of_earlier_deliveries_are_dropped_and_new_ones_grouped(odd):
    earlier, new = odd.filter("doc_id % 3 = 0"), odd.filter("doc_id % 3 > 0")
    index = exact_copies.build_index(exact_copies.text_digests(earlier))
    old_groups, new_groups = (by_text((r["doc_id"], r["text"]) for r in df.collect()) for df in (earlier, new))
    rows = exact_copies.group_copies(new, history=index).collect()
    assert len(rows) == new.count()
    for r in rows:
        keys = old_groups.get(bytes(r["digest"])) or new_groups[bytes(r["digest"])]
        assert (r["winner"], r["copies"]) == (max(keys), len(keys))
    assert {bytes(r["digest"]) for r in rows if r["kept"]} == new_groups.keys() - old_groups.keys()


def audited(rows, min_docs):
    """The audit, computed text by text."""
    lower = {i: i + 32 for i in range(65, 91)}
    found = [(lang or "", source or "", [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
             for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in found}:
        held = Counter(w for r in found if r[0] == lang for w in set(r[2]))
        kept = {w for w, n in held.items() if n >= min_docs}
        uses = defaultdict(Counter)
        for _, source, words in (r for r in found if r[0] == lang):
            uses[source].update(w for w in words if w in kept)

        def shares(counts):
            return {w: 1 + 10**9 * (counts[w] + 5) // (sum(counts.values()) + 5 * len(kept)) for w in kept}

        usual = shares(sum(uses.values(), Counter()))
        of = {source: shares(counts) for source, counts in uses.items()}
        for s in of:
            parts = {"pair": [(o, sum(abs(of[s][w] - of[o][w]) for w in kept)) for o in of if o != s],
                     "term": [(w, of[s][w] - usual[w]) for w in kept if uses[s][w] and of[s][w] > usual[w]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, *item, rank) for rank, item in enumerate(items[: 50 if part == "term" else None], 1)]
    return sorted(out)


@pytest.mark.parametrize("table", ["real", "odd"])
def test_source_audit_equals_counting_text_by_text(spark, data_dir, monkeypatch, table):
    if table == "real":
        docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("lang", "source", "text")
        min_docs = 10
    else:
        monkeypatch.setattr(term_divergence, "HELD", 5)
        monkeypatch.setattr(term_divergence, "PIECE", 9)
        monkeypatch.setattr(term_divergence, "BLOCK", 2)
        texts = [None, "", "12 34", "Stone stone river", "É Straße river\x85", "verylongcommonwordwithending" + "x" * 40, "a b river Ztone"]
        docs = spark.createDataFrame([(("en", None, "de")[i % 3], f"s{i % 4}" if i % 5 else None, texts[i % 7]) for i in range(90)]
                                     + [("xx", "one", "rare words"), ("xx", "two", None)], "lang string, source string, text string")
        min_docs = 3
    got = [tuple(r) for r in term_divergence.audit_sources(docs, min_docs=min_docs).collect()]
    assert sorted(got) == audited([tuple(r) for r in docs.collect()], min_docs)
    assert {r[2] for r in got} == {"pair", "term"}


def test_empty_tables_give_empty_results(odd):
    none = odd.limit(0).withColumn("lang", F.lit("en")).withColumn("source", F.lit("s"))
    for operator in (fill_in_middle.fill_in_middle, exact_copies.group_copies, term_divergence.audit_sources):
        assert operator(none).count() == 0


def test_jobs_return_a_row_per_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.fill_in_middle_texts(spark, folder).collect():
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(moved(r["doc_id"], texts[r["doc_id"]])[-1].encode()).hexdigest()
    groups = by_text(texts.items())
    rows = queries.exact_copy_groups(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    assert all(r["keep_id"] == max(groups[bytes.fromhex(r["text_sha256"])]) for r in rows)
