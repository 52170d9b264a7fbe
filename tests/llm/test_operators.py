"""Corpus operators against brute force, library results and exact round trips. All texts, personal
data and labels are made up for the tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvault.llm import (
    grade_model, licence_texts, licences, neighbours, packing, personal_data, quality_rules, sentencepiece_bpe, sharding, simhash,
    url_templates,
)

WORDS = "the of and to in is stone river light wind harbour seven maps drift over old walls quiet evening".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


ODD_TEXTS = [
    None, "", "  \t\n", "one", "a b c", "x" * 3000, "日本語 テキスト 🎉", "line\nline\n\nline", "\r\n\x0b\x0c", "a b   c",
    "<|endoftext|> and </s>", prose(1), prose(1), prose(2, 2500), prose(3) + "\n" + prose(3), "# $ % & | < > *",
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a repeated row, a null key and columns named like those that operators add."""
    rows = [(i, t, "m", 1, "s") for i, t in enumerate(ODD_TEXTS)] + [(11, ODD_TEXTS[11], "m", 1, "s"), (None, "key is null", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, measures string, shard int, key string")


def by_key(df, column="key"):
    return {r[column]: r for r in df.collect()}


def test_quality_measures_equal_brute_force(docs):
    def count(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
                len(set(words) & set(quality_rules.STOP_WORDS)), len(again))

    rows = quality_rules.apply_rules(docs).collect()
    assert len(rows) == docs.count() and any(r["measures"]["n_repeat_words"] for r in rows)
    assert all(tuple(r["measures"]) == count(r["text"]) for r in rows)


def test_rules_name_what_a_text_breaks(spark):
    texts = [("fine", " ".join(f"the {w} of" for w in WORDS)), ("symbols", " ".join(w + "###" for w in WORDS)), ("too short", "few words")]
    df = spark.createDataFrame(texts, "doc_id string, text string")
    broken = {r["doc_id"]: r["broken_rules"] for r in quality_rules.apply_rules(df).collect()}
    assert broken["fine"] == [] and "symbols" in broken["symbols"] and broken["too short"] == ["too short"]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for i in range(60):
        words = prose(100 + i, 120).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None, "", " "])], "doc_id long, text string")
    got = by_key(simhash.near_duplicates(df, radius=6))
    marks = np.array([got[i]["fingerprint"] for i in range(len(got))]).view(np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 6
    groups = np.arange(len(marks))
    for _ in marks:  # the smallest number among neighbours, until nothing changes
        groups = np.where(near, groups[None, :], len(marks)).min(axis=1)
    assert [got[i]["component"] for i in range(len(marks))] == groups.tolist()
    assert 1 < len(set(groups)) < len(marks) and marks[-1] == marks[-2] == 0
    kept = simhash.one_per_group(df, radius=6)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.tolist())) and kept.columns == df.columns


def test_small_blocks_find_the_same_groups(spark):
    marks = spark.range(400).select((F.col("id") * 3).alias("fingerprint"))
    whole, parts = ({frozenset(r) for r in simhash.connected_groups(simhash.links(marks, 1, block)).collect()} for block in (4096, 16))
    assert whole == parts


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), size=256).toPandas()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for i, text in enumerate(ODD_TEXTS):
        own = pieces[pieces["key"] == i].sort_values("start")
        copies = 2 if i == 11 else 1
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["length"].sum() == copies * len(ids) and set(own["doc_tokens"]) == {len(ids)}
        if copies == 1:
            assert np.frombuffer(b"".join(own["token_ids"]), "<u4").tolist() == ids
    for _, window in pieces.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]] and window["length"].sum() <= 256
    parts = docs.rdd.getNumPartitions()
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() / 256 + parts


def test_fast_tokenizer_path_equals_the_library():
    bpe = packing.ByteBpe(tokenizer("byte_bpe_50k.json"))
    characters = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028), 0x20AC)]
    rng = random.Random(1)
    texts = ["".join(rng.choice([rng.choice(characters), " ", "a", "1", "'s"]) for _ in range(60)) for _ in range(1500)]
    assert all(bpe.encode(t) == bpe.exact.encode(t, add_special_tokens=False).ids for t in texts)


def test_shards_have_exact_sizes(spark, docs):
    rows = spark.range(0, 1003, 1, 7).withColumn("slot", F.lit("old"))
    got = sharding.shuffle_into_shards(rows, 10, seed=3).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sorted(set(sizes["count"])) == [100, 101] and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sorted(got["id"]) == list(range(1003))
    again = sharding.shuffle_into_shards(rows, 10, seed=3).toPandas()
    assert got.equals(again)
    assert sharding.shuffle_into_shards(docs, 4).count() == docs.count()
    for size in (1, 2, 5, 64, 1000):
        assert sorted(sharding.permuted(np.arange(size), size, 9)) == list(range(size))


def test_tables_of_billions_of_rows_are_dealt_evenly(monkeypatch):
    rows = np.array([7 * 10**8, 0, 9 * 10**8, 5, 8 * 10**8 + 1])
    sent = sharding.communication_matrix(rows, 7, seed=1)
    assert (sent >= 0).all() and (sent.sum(axis=1) == rows).all() and np.ptp(sent.sum(axis=0)) <= 1
    assert np.abs(sent[0] - rows[0] / 7).max() < 10 * np.sqrt(rows[0] / 7)
    room, rng = np.array([30, 50, 0, 20]), np.random.default_rng(2)
    usual = np.array([sharding.dealt_counts(rng, room, 25) for _ in range(20000)])
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 0)
    large = np.array([sharding.dealt_counts(rng, room, 25) for _ in range(20000)])
    assert np.allclose(usual.mean(axis=0), large.mean(axis=0), atol=0.1) and np.allclose(np.cov(usual.T), np.cov(large.T), atol=0.2)


def test_pieces_equal_the_library(docs):
    rows = sentencepiece_bpe.encode_and_decode(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == docs.count() and all(r["agrees"] for r in rows)
    vocabulary = sentencepiece_bpe.MergeVocabulary(tokenizer("piece_bpe_32k.model"))
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab  ▁thein\né日🎉.1") for _ in range(rng.randrange(150))) for _ in range(800)]
    assert [x.tolist() for x in vocabulary.encode(texts)] == vocabulary.library.encode(texts, add_eos=True)
    assert all(vocabulary.by_heap(c) == ids for c, ids in list(vocabulary.known.items())[:2000])


def test_plain_personal_data_equals_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = [int(d) for d in re.sub("[^0-9]", "", text)]
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            return 14 <= len(digits) <= 19 and checked % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    rng = random.Random(4)
    parts = ["a", "1", "4", "0", "25", "5", "@", ".", "-", " ", "+", "(", ")", "%", "_", "b.c", "1.2", "4111 1111", "é"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 40)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert [s[:3] for s in personal_data.detect(text)] == sorted(expected, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


@pytest.mark.parametrize("text, found", [
    ("write to jo.doe [at] example [dot] com now", "jo.doe [at] example [dot] com"),
    ("mail jane at example dot org please", "jane at example dot org"),
    ("jоhn@exаmple.com", "jоhn@exаmple.com"),
    ("call plus four nine one seven six five five five zero one two", "plus four nine one seven six five five five zero one two"),
    ("card ４１１１ 1111 1111 1111.", "４１１１ 1111 1111 1111"),
    ("card 4111–1111–1111–1111.", "4111–1111–1111–1111"),
    ("tél. +33\u00a06\u00a012\u00a034\u00a056\u00a078", "+33\u00a06\u00a012\u00a034\u00a056\u00a078"),
    ("card ৪১১১ ১১১১ ১১১১ ১১১১", "৪১১১ ১১১১ ১১১১ ১১১১"), ("card ๔๑๑๑๑๑๑๑๑๑๑๑๑๑๑๑", "๔๑๑๑๑๑๑๑๑๑๑๑๑๑๑๑"),
    ("look at example.com for the dot", None), ("one two three steps at noon", None),
])
def test_disguised_personal_data_is_found_at_its_place(text, found):
    assert [text[s.start : s.end] for s in personal_data.personal_data(text)] == ([found] if found else [])


@pytest.mark.parametrize("text, plain, whole", [
    ("to anna.schmіdt@example.org now", "dt@example.org", "anna.schmіdt@example.org"),
    ("to jane@sub.example [dot] org now", "jane@sub.example", "jane@sub.example [dot] org"),
])
def test_partly_plain_addresses_are_found_and_masked_whole(text, plain, whole):
    spans = personal_data.personal_data(text)
    assert {(text[s.start : s.end], s.disguised) for s in spans} == {(plain, False), (whole, True)}
    assert personal_data.masked(text) == "to <EMAIL> now"


def test_skipping_undisguised_texts_changes_no_result(monkeypatch):
    rng = random.Random(6)
    parts = ["4111", "1111", "+33", "6", "12", "34", "jo", "@", "a.org", "at", "dot", "[at]", "(.)", "plus", "one", "Two", "drei", "é", "日"]
    joints = [" ", " ", "", "-", ",", ".", *personal_data.DASHES, *personal_data.SPACES, *personal_data.INVISIBLE, "４", "১", "๔", "о"]
    texts = []
    for _ in range(20000):
        few = rng.sample(joints, 2)
        texts.append("".join(rng.choice(parts) + rng.choice(few) for _ in range(rng.randrange(1, 9))))
    texts += ["4111{0}1111{0}1111{0}1111 +33{0}6{0}12{0}34{0}56{0}78".format(j) for j in joints]
    quick = [personal_data.personal_data(t) for t in texts]
    monkeypatch.setattr(personal_data, "may_be_disguised", lambda text: True)
    assert quick == [personal_data.personal_data(t) for t in texts] and any(s.disguised for spans in quick for s in spans)


def test_masking_keeps_rows_and_columns(docs):
    masked = personal_data.mask_personal_data(docs.withColumn("text", F.concat("text", F.lit(" a.b@example.org"))))
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.filter("text like '%@%'").count() == 0 and masked.filter("text like '%<EMAIL>'").count() == docs.filter("text is not null").count()


def test_licences_match_whatever_their_setting(spark):
    texts = dict(licences.KNOWN_TEXTS[::-1])
    rows = [(1, "Copyright (c) 2001 A. Nobody\n\n" + texts["MIT"].upper()), (2, "Some words.\nreleased under the MIT licence"),
            (3, "We talk about the MIT License here."), (4, None), (5, ""), (6, texts["BSD-2-Clause"].replace("\n\n", "\n")), (None, "SPDX-License-Identifier: MIT")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["key"], r["licence"], r["part"], r["line"]) for r in found} == {
        (1, "MIT", "document", None), (2, "MIT", "line", 2), (6, "BSD-2-Clause", "document", None), (None, "MIT", "document", None)}


def test_full_licences_match_with_and_without_title(spark):
    folder = Path(licences.__file__).parent / "full_licences"
    full = {f.stem: f.read_text() for f in folder.iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(full)
    rows = [(name, text) for name, text in full.items()]
    rows += [(name, text.lstrip().split("\n\n", 1)[1]) for name, text in full.items()]
    rows += [("Apache-2.0", full["Apache-2.0"].split("APPENDIX:")[0])]
    # One line per paragraph, as extracted from a web page
    rows += [("Apache-2.0", "\n\n".join(" ".join(p.split()) for p in full["Apache-2.0"].split("\n\n")))]
    short = {name: text for name, text, _ in licence_texts.SHORT_TEXTS}
    rows += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A. Nobody\n\n" + short["BSD-3-Clause"]),
             ("ISC", "ISC License\n\n" + short["ISC"])]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.find_licences(df).filter("part = 'document'").collect()
    assert {(r["key"], r["licence"]) for r in found} == {(i, name) for i, (name, _) in enumerate(rows)}


def test_urls_of_bad_branches_are_blocked(spark):
    pages = [(i, f"https://Shop.example/{'spam' if i % 3 == 0 else 'news'}/{i}") for i in range(300)]
    pages += [(1000, None), (1001, "no scheme/x"), (1002, "http://a.net?q"), (1003, "http://a.NET/x"), (1003, "http://a.NET/x"), (None, "ftp://shop.example/spam/7#a")]
    ratings = [(i, int(i % 3 == 0)) for i in range(0, 300, 2)]
    got = url_templates.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(ratings, "page_id long, bad int"),
        {"net/": "block", "shop.example/spam/9": "allow"}).toPandas()
    assert len(got) == len(pages)
    verdict = got.drop_duplicates("key").set_index("key")["verdict"]
    assert all(verdict[i] == ("block" if i % 3 == 0 and not str(i).startswith("9") else "allow") for i in range(300))
    assert got[got["key"].isna()]["verdict"].tolist() == ["block"]
    rows = got.drop_duplicates("key").set_index("key")
    assert rows.loc[1000, ["host", "path"]].tolist() == rows.loc[1001, ["host", "path"]].tolist() == ["", ""]
    assert rows.loc[1002, "verdict"] == "allow" and rows.loc[1003, ["host", "rule", "verdict"]].tolist() == ["a.net", "net/", "block"]


def blocked_paths(spark, paths, bad):
    """Of different paths on one host, all rated, those that are blocked."""
    df = spark.createDataFrame(list(enumerate(f"http://a.example{p}" for p in paths)), "page_id long, url string")
    ratings = spark.createDataFrame([(i, int(bad(p))) for i, p in enumerate(paths)], "page_id long, bad int")
    return {r["path"] for r in url_templates.judge_urls(df, ratings, {}).filter("verdict = 'block'").collect()}


def test_small_sections_are_judged_by_their_own_ratings(spark):
    names = [a + b for a in "abcdefghij" for b in "abcdefghij"]
    paths = [f"/{name}/page{i}" for name in names for i in range(20)]
    assert blocked_paths(spark, paths, lambda p: p.startswith("/cd/")) == {p for p in paths if p.startswith("/cd/")}
    assert blocked_paths(spark, paths, lambda p: not p.startswith("/cd/")) == {p for p in paths if not p.startswith("/cd/")}


def test_bad_branches_are_found_at_any_depth_and_spelling(spark):
    paths = [f"/forum/en/boards/{board}/{i}/view" for board in ("casino", "garden", "music", "travel") for i in range(30)]
    paths += [f"/{section}/{i}" for section in ("casino365", "top10", "web2", "mp3") for i in range(30)]
    bad = {p for p in paths if "casino" in p}
    assert blocked_paths(spark, paths, bad.__contains__) == bad


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 24))
    vectors = centres[np.arange(900) % 8] + rng.standard_normal((900, 24)) * 0.7
    vectors[500:520] = vectors[0]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None, *[1.0] * 23]), (2003, [float("nan")] * 24), (None, vectors[1].tolist()), (2050, [1.0, 2.0]), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 900, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        best = np.lexsort((np.arange(900), -cosine))[:5]
        own = got[got["query_id"] == q].sort_values("rank")
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], unit[own["vec_id"]] @ unit[q])
    assert hits >= 0.95 * 5 * 18 and set(got["query_id"]) == set(range(0, 900, 50))
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [500, 501, 502, 503, 504]


def test_grades_tell_held_out_texts_apart(spark):
    def text(i):
        return prose(i, 60) + (" junk&&& noise***" if i % 4 == 0 else " nasty words" if i % 4 == 1 else "")

    df = spark.createDataFrame([(i, text(i)) for i in range(800)], "doc_id long, text string")
    rated = spark.createDataFrame([(i, min(i % 4, 2)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = grade_model.fit_grades(df, rated, most=500)
    assert model.thresholds[0] < model.thresholds[1]
    got = grade_model.grade_documents(df, model).filter("doc_id >= 600").toPandas()
    right = got["selected"] == (got["doc_id"] % 4 >= 2)
    assert right.mean() > 0.95
    means = got.groupby(got["doc_id"].mod(4).clip(upper=2))["expected_grade"].mean()
    assert means[0] < means[1] < means[2]
    assert grade_model.fit_grades(df, rated.limit(0)).tails(["any", None]).shape == (2, 1)


def test_repeated_documents_count_once_in_the_fit(spark):
    df = spark.createDataFrame([(i, prose(i, 20) + " junk" * (i % 2)) for i in range(60)], "doc_id long, text string")
    rated = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, grade int")
    copies = df.filter("doc_id = 7").crossJoin(spark.range(500).select()).union(df)
    once, often = grade_model.fit_grades(df, rated), grade_model.fit_grades(copies, rated)
    assert np.array_equal(once.weights, often.weights) and np.array_equal(once.thresholds, often.thresholds)


@pytest.mark.parametrize("apply", [
    lambda d: quality_rules.apply_rules(d), lambda d: simhash.near_duplicates(d), lambda d: simhash.one_per_group(d),
    lambda d: packing.pack(d, tokenizer("byte_bpe_50k.json")), lambda d: sharding.shuffle_into_shards(d, 3),
    lambda d: sentencepiece_bpe.encode_and_decode(d, tokenizer("piece_bpe_32k.model")),
    lambda d: personal_data.find_personal_data(d), lambda d: personal_data.mask_personal_data(d), lambda d: licences.find_licences(d),
    lambda d: grade_model.grade_documents(d, grade_model.fit([], np.zeros(0, int))),
], ids=["rules", "near duplicates", "one per group", "packing", "shards", "pieces", "personal data", "masking", "licences", "grades"])
def test_empty_tables_and_odd_rows(docs, apply):
    assert apply(docs.limit(0)).count() == 0
    apply(docs).collect()
