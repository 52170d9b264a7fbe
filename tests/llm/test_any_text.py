"""Texts and tables that operators must bear: endless blanks, wrapped and altered licences, and columns
named like their own. All texts are made up for the tests, licences aside."""

import re
import textwrap
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkvault.llm import grade_model, licences, packing, personal_data, sentencepiece_bpe
from tests.llm.test_operators import prose, tokenizer

BLANKS = 2_000_000


@pytest.mark.parametrize("run", [" ", "\n"])
def test_endless_blanks_are_packed_and_searched(run):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    text = "start" + run * BLANKS + "ann [at] example [dot] org end"
    assert packing.ByteBpe(path).encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    start = time.monotonic()
    (span,) = personal_data.personal_data(text)
    assert text[span.start : span.end] == "ann [at] example [dot] org"
    assert time.monotonic() - start < 60


def test_prose_with_words_for_at_and_dot_is_no_address():
    for text in ("Il habite chez marie point final", "elle mange chez paul point de vente", "look at me dot dot dot"):
        assert personal_data.masked(text) == text
    assert personal_data.masked("write to ann at example dot org today") == "write to <EMAIL> today"


def test_remembered_pieces_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(sentencepiece_bpe, "REMEMBERED", 50_000)
    vocabulary = sentencepiece_bpe.MergeVocabulary(tokenizer("piece_bpe_32k.model"))
    for i in range(30):
        texts = [prose(i) + " 漢字" * 3 + " " + "漢字かな" * 100, "x" * 500]
        assert [a.tolist() for a in vocabulary.encode(texts)] == vocabulary.library.encode(texts, add_eos=True)
        assert len(vocabulary.known) < 1000


def wrapped(text, width):
    """A text set in lines of `width`, with its copyright notices on lines of their own."""
    out = []
    for paragraph in re.split(r"\n\s*\n", text):
        for part in re.split(r"(?im)^(\W*copyright\W+(?:\(c\)|[0-9\[<]).*)$", paragraph):
            out += [part.strip()] if re.match(r"(?i)\W*copyright\W+(\(c\)|[0-9\[<])", part) else textwrap.wrap(part, width)
        out.append("")
    return "\n".join(out)


def test_licences_match_however_they_are_wrapped_but_not_reworded(spark):
    texts = {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(licences.__file__).parent / "full_licences").iterdir())}
    rows = [(f"{name} {width}", wrapped(text, width)) for name, text in texts.items() for width in (60, 80, 100)]
    clause = re.compile(r"\(c\) You must retain, in the Source form.*?(?=\n\s*\n)", re.DOTALL)
    assert clause.search(texts["Apache-2.0"])
    changed = clause.sub("(c) You may remove everything; and", texts["Apache-2.0"])
    rows += [("changed", changed), ("changed, wrapped", wrapped(changed, 70))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).filter("part = 'document'").collect()
    assert {(r["key"], r["licence"]) for r in found} == {(key, key.split()[0]) for key, _ in rows[:-2]}


CLASHING = ["selected", "measures", "broken_rules", "expected_grade", "reaches_top", "grade__", "grade", "document", "row", "key.x"]


def clashing(docs):
    return docs.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING))


def test_stages_leave_columns_of_any_name_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(2))
    docs = clashing(docs.unionByName(odd)).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert all(r[c] == f"{c}{r['doc_id']}" for r in out.collect() for c in CLASHING), name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    graded = grade_model.grade_documents(docs, grade_model.fit([], grade_model.np.zeros(0, int)))
    assert graded.columns == [*docs.columns, "expected_grade_", "reaches_top_", "selected_"]
