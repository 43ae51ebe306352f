"""From raw documents to token ids: the corpus cleaned in stages, each written before the next starts.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder of Parquet tables. A stage takes (spark, documents so far, folder) and
returns the documents it keeps with the columns they came with; the last one
returns token ids. An empty table stays empty in every stage, and null texts are
carried through as texts without words.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bokslut.llm.decontamination import find_passages
from bokslut.llm.privacy import masked, personal_data
from bokslut.llm.queries import table, tokenizer
from bokslut.llm.sentencepiece_codec import encode_and_decode
from bokslut.llm.simhash import near_duplicate_groups
from bokslut.llm.toxicity import toxicity
from bokslut.session import work_root


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a chance of 0.7 or more."""
    return toxicity(docs, table(spark, sf_dir, "labels")).where("score < 0.7").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id are dropped only as exact repeats of each other.
    """
    groups = near_duplicate_groups(docs, shingle=4, distance=4)
    gone = groups.where("component_id != doc_id").select("doc_id").distinct()
    return (docs.join(gone, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, each at most two words off its place."""
    found = find_passages(docs, table(spark, sf_dir, "benchmark"), width=10, slack=2)
    return found.where(F.size("matches") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each piece of personal data."""
    text = masked(F.col("text"), F.col("spans"))
    return personal_data(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_and_decode(docs, tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; results between them go to the shared work folder."""
    docs, folder = table(spark, sf_dir, "documents"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
