"""The text operators applied to a folder of ``<table>.parquet`` tables.

Each query takes (spark, source_dir), works on its whole table and returns
one row per record with the figures that identify the operator's result.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.storage import ensure_checkpoint_dir, new_output_dir
from ..sources.tables import read_table
from . import archive, centroids, chunk_tokens, filter_audit, html_text, language_model, mixing, nearest, ngram_join, personal, quality, tokens, toxicity


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, judged with its host's record."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    measured = quality.measure(docs).drop("text").checkpoint()
    judged = quality.judge(measured, quality.host_rates(measured, "source"), "source")
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_failure_rate")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    rows = mixing.placed(docs).select("doc_id", "__source", "__h", "__size").checkpoint()
    drawn = mixing.draw(rows, mixing.source_plan(rows))
    return drawn.select("doc_id", F.col("__size").alias("size"), "source_size", "target", "taken", F.col("__shards").alias("shards"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal.detect(docs).drop("text").checkpoint()
    found = personal.accept(found, personal.train(found))
    counts = [personal.count_kind(F.col("__base"), kind).alias(f"n_{kind}") for kind in personal.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(personal.described(F.col("__base")), 256).alias("base_sha256"), personal.described(F.col("__accepted")).alias("spans"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = tokens.decode(tokens.encode(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    folder = new_output_dir(spark, "archives")
    archive.write_archives(read_table(spark, source_dir, "pages"), folder)
    chunks = archive.read_archives(spark, folder, with_data=False)
    return chunks.filter("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract(read_table(spark, source_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").filter(_fold(3) != 1)
    model = toxicity.train(toxicity.sample(docs, labels))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest rows of every 50th vector, among all."""
    vectors = nearest.quantized(read_table(spark, source_dir, "embeddings"))
    return nearest.top_k(vectors, vectors.filter(F.col("id") % 50 == 0))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is to a model that learns from nine tenths of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"), "text")
    return language_model.score(docs, ~F.col("held_out"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies every document belongs to."""
    return ngram_join.join_groups(read_table(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every vector, how far it is from its centroid, and how tight clusters are."""
    ensure_checkpoint_dir(spark)
    vectors = centroids.usable(read_table(spark, source_dir, "embeddings"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    means = centroids.refine(vectors, centroids.first_centroids(vectors, k, drawn), rounds)
    found = centroids.assign(vectors, means).checkpoint()
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("s")).collect()  # k rows at most
    total = sum(int(r.s) for r in sums)
    digest = lambda c: hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest()
    figures = [(r.cluster, int(r.s), total, digest(r.cluster)) for r in sums]
    clusters = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


@F.pandas_udf(StringType())
def _ids_sha256(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())


def shared_chunk_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's tokens, encoded by shared chunks, and of the text they decode to."""
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = chunk_tokens.decode(chunk_tokens.encode(docs, definition), definition)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_sha256("ids").alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from every source, in each order they could run in."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit(filter_audit.failures(docs, labels))
