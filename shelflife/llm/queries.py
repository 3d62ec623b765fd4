"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and covers the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import (
    hamming_search,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    resampling,
    secret_scan,
    shingle_join,
    toxicity,
    vector_codes,
    vector_dedup,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def _held_out():
    """Whether a document is kept from training: a fifth of them, by the CRC of their id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return F.coalesce(fold == 0, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language_id.train(docs.where(~_held_out()))
    return language_id.predict(docs.select("doc_id", "text"), trees).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and those among them that only one source has."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    reported = F.filter("findings", lambda f: f["kind"].isin(*secret_scan.REPORTED))
    wanted = F.filter(
        "findings", lambda f: f["kind"].isin(*secret_scan.REPORTED) | f["live"]
    )

    def joined(findings):
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
        )

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.REPORTED],
        F.sha2(joined(reported).cast("binary"), 256).alias("base_sha256"),
        joined(wanted).alias("spans"),
    )


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = _table(spark, data_dir, "documents")
    return line_dedup.drop_recurring_lines(docs).select("doc_id", "text", "n_dropped")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices and texts in every document."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def dedupe_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label; the smallest id of each group is kept."""
    found = vector_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = shingle_join.similar_documents(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    known = _table(spark, data_dir, "labels").where(F.col("toxic").isNotNull() & ~_held_out())
    share = toxicity.SAMPLE_DOCUMENTS / max(1, known.count())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = known.where(chance < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample has a fixed expected size, so sending it to every task is safe.
    classifier = toxicity.train(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    return toxicity.score(docs, classifier).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def search_nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding among all embeddings."""
    codes = _table(spark, data_dir, "embeddings").where("embedding IS NOT NULL").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code")
    )
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document, and whether the rules keep it."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "row.doc_id", *quality_rules.MEASURES, "base_failed", "broken", "kept"
    )


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the 5% drawn by it."""
    return resampling.resample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight half-byte codes, with the error that the codes leave."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings")).drop("label")
