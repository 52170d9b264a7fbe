"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables. Every stage but the last returns documents with their original columns; the last
returns the packed pieces. Empty tables give empty results. `run` stores each stage's result in the session's shared checkpoint folder and reads
it back, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm import grade_model, packing, personal_data, quality_rules, simhash
from sparkvault.llm.frames import column
from sparkvault.llm.queries import ratings, table, tokenizer_file


def with_text(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that no column of it clashes with an operator's."""
    return docs.select(F.struct(*(column(docs, c) for c in docs.columns)).alias("document"), column(docs, "text").alias("text"))


def keep_good_grades(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that probably deserve the highest grade, by a model fitted on the rated ones. Null and
    empty texts are graded alike; repeated rows are all kept or all dropped."""
    model = grade_model.fit_grades(docs, ratings(table(spark, folder, "labels")))
    return grade_model.grade_documents(with_text(docs), model).filter("selected").select("document.*")


def keep_well_formed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule. Null and empty texts break one; repeated rows are all kept or all dropped."""
    return quality_rules.apply_rules(with_text(docs)).filter(F.size("broken_rules") == 0).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, and one row of those
    repeated. Null and empty texts are near duplicates of each other."""
    return simhash.one_per_group(docs, shingle_words=4, radius=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind. Null and empty texts stay as they are."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 1024. Null and empty texts are an end id alone."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality classifier", keep_good_grades),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the results of the stages")
    at = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{i}")
        docs = spark.read.parquet(f"{at}/{i}")
    return docs
