"""From raw documents to training tokens.

Low-quality documents go, one of each group of near copies stays, personal data
is masked, sources are mixed to their target weights and the result is
tokenized.  Every stage is written before the next one reads it, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import mixing, ngram_join, personal, quality, tokens
from ledgerlane.sources.storage import ensure_checkpoint_dir, new_output_dir
from ledgerlane.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = personal.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts, checked against the length of the bytes they decode to."""
    ensure_checkpoint_dir(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    # Encoded first and decoded then: tasks have one Python worker at a time.
    decoded = tokens.decode(tokens.encode(sized, ranks).checkpoint(), ranks)
    whole = F.assert_true(F.octet_length("data") == F.col("n_bytes"), "tokens do not decode to the text").isNull()
    return decoded.filter(whole).drop("data", "n_bytes")


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", unique_documents),
    ("personal_data", masked_documents),
    ("source_mixture", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
