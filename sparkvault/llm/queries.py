"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

`documents` holds (doc_id, text, ...), `labels` judgements (doc_id, quality, toxic) of some of them,
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm import (
    exact_copies, fill_in_middle, grade_model, licences, neighbours, packing, personal_data, quality_rules,
    sentencepiece_bpe, sharding, simhash, term_divergence, url_templates,
)

#: Rules by host and path that overrule what is learned about urls.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ratings(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2: a point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = table(spark, folder, "documents")
    model = grade_model.fit_grades(docs, ratings(table(spark, folder, "labels")))
    return grade_model.grade_documents(docs.select("doc_id", "text"), model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its url alone. A page's path ends in the number of the
    document it was extracted to, whose label rates the page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(url_templates.host_and_path(F.col("url"))[1], r"([0-9]{1,18})(?:\.html|/)?$", 1)
    labels = table(spark, folder, "labels").select("doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    rated = pages.select("page_id", number.try_cast("bigint").alias("doc_id"))
    judged = url_templates.judge_urls(pages, rated.join(labels, "doc_id").select("page_id", "bad"), URL_RULES)
    return judged.withColumnRenamed("key", "page_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document and whether it passes the quality rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.apply_rules(docs).select("doc_id", "measures.*", "broken_rules")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(docs, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    coded = sentencepiece_bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data. The counts and the digest cover what is plain to
    see; `spans` lists disguised data too."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("plain", _of_kind(k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.withColumn("plain", plain).select(
        F.col("key").alias("doc_id"), *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licences.find_licences(table(spark, folder, "documents")).withColumnRenamed("key", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the original rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(F.col("key").alias("doc_id"), "n", "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original, 256).alias("restored_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with the same text stays, for every document."""
    grouped = exact_copies.group_copies(table(spark, folder, "documents"))
    return grouped.select(F.col("key").alias("doc_id"), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
                          "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source departs from the other sources of its language."""
    return term_divergence.audit_sources(table(spark, folder, "documents"))
