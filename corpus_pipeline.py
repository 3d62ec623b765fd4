"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; ``run`` stores every result and hands it to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.llm import language_id, line_dedup, mixing, packing, shingle_join
from shelflife.llm.common import materialize
from shelflife.llm.queries import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; documents in no known language go."""
    return language_id.keep_known_languages(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents."""
    return line_dedup.drop_recurring_lines(docs, count=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
