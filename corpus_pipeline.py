"""From raw documents to encoded training text.

Each stage takes what the one before kept: documents that fail the quality rules go, one document of
each near-duplicate group stays, personal data is masked, sources are mixed to their target weights
(documents taken twice appear twice), and the texts are encoded as tokens.

A stage is a function of (spark, docs, tables_dir) and returns the columns of ``docs``; the last one
adds ``token_ids``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.llm import bpe, personal_data, quality_rules, simhash_dedup, source_mix
from freshlake.session import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash_dedup.keep_one_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``n_chars`` follows the masked text."""
    length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return personal_data.mask_documents(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mix.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
