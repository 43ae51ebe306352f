"""Jobs of (spark, folder of tables), one for each text operator, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bokslut.llm.clusters import clusters
from bokslut.llm.decontamination import find_passages
from bokslut.llm.nearest import nearest
from bokslut.llm.page_text import main_text
from bokslut.llm.passages import without_repeats
from bokslut.llm.privacy import PATTERNS, TERM, personal_data
from bokslut.llm.quality import quality
from bokslut.llm.sentencepiece_codec import encode_and_decode
from bokslut.llm.simhash import near_duplicate_groups
from bokslut.llm.toxicity import toxicity

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str = PIECE_MODEL) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_and_decode(table(spark, sf_dir, "documents"), tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares in windows of ten words."""
    found = find_passages(table(spark, sf_dir, "documents").select("doc_id", "text"),
                          table(spark, sf_dir, "benchmark"), width=10, slack=2)
    exact = F.filter("matches", lambda m: m["exact"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform(exact, lambda m: m["item_id"]), F.isnotnull)))
    hit = F.array_distinct(F.flatten(F.transform(exact, lambda m: F.sequence(m["start"], m["end"] - 1))))
    return (found.select(F.col("doc_id").cast("long"), "n_words", F.size(hit).cast("long").alias("n_hit"),
                         items.alias("items"), F.size("matches").alias("n_passages"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "n_passages"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document within reach of four bits."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"), shingle=4, distance=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without windows of 35 words that occur twice."""
    return without_repeats(table(spark, sf_dir, "documents"), size=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def id_remainder(of: int) -> Column:
    """A fixed way to part documents: the CRC-32 of the id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the ids."""
    scored = toxicity(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels"), learn_from=id_remainder(3) != 1)
    return scored.select(F.col("doc_id").cast("long"), F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, and of terms that reveal it."""
    found = personal_data(table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), "spans")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article on each page, without the page around it."""
    return main_text(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all vectors."""
    return nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they were judged by."""
    return quality(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "outside")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the sums and centroid of the cluster."""
    assigned, places = clusters(table(spark, sf_dir, "embeddings"), k=8, rounds=10, size=64, scale=1024, seed=3)
    total = places.agg(F.sum("inertia")).first()[0]
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return assigned.join(places.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
