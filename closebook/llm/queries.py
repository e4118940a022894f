"""Queries that run each operator with its production settings on a full table of a corpus directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``<name>.parquet``. Results
contain checksums instead of texts and token ids; call the operators directly to get those.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, struct

from closebook.llm.expressions import text_or_empty
from closebook.llm.line_dedup import drop_common_lines
from closebook.llm.mixing import assign_cyclic_weights, plan_mix
from closebook.llm.ngram_training import train_ngram_model
from closebook.llm.packing import pack_documents
from closebook.llm.prefix_forest import find_nearest_neighbours
from closebook.llm.quality import evaluate_quality
from closebook.llm.sharding import (
    assign_shards,
    compute_document_sizes,
    build_group_edges,
)
from closebook.llm.simhash import find_near_duplicate_groups
from closebook.llm.toxicity import ToxicityModel, train_toxicity_model
from closebook.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_table
from closebook.workspace import stage

TOXICITY_THRESHOLD = 0.5
COMMON_LINE_MIN_DOCS = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS, MAX_EPOCHS = (1.0, 2.0, 3.0), 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all other embeddings."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _is_in_fold(1)
    model = train_ngram_model(docs.where(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on 80% of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    score = toxicity_model(spark, docs, corpus_dir).score(col("text"))
    scored = docs.select(
        "doc_id", _is_in_fold(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return pack_with_checksums(read_table(spark, corpus_dir, "documents")).drop(
        "copy", "ids"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, with the false rejection rate bounded per language."""
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    evaluated = evaluate_quality(
        read_table(spark, corpus_dir, "documents"), labels, col("lang")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", " ").alias("reasons"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's verdict and the rule that determined it. Pages that match no rule are allowed."""
    classified = classify_urls(
        read_table(spark, corpus_dir, "pages"), create_rules_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def common_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a SHA-256 digest of the remaining text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    cleaned = drop_common_lines(docs, min_docs=COMMON_LINE_MIN_DOCS)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the same size as the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).drop("key")


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts where capacity allows."""
    text_bytes = text_or_empty().cast("binary")
    doc_sizes = compute_document_sizes(
        read_table(spark, corpus_dir, "documents"),
        RECORD_OVERHEAD_BYTES,
        text_crc32=crc32(text_bytes),
    )
    doc_sizes = stage(doc_sizes, "document-sizes")
    assignments = assign_shards(
        doc_sizes,
        build_group_edges(doc_sizes, struct("key.text_hash", "text_crc32")),
        SHARDS,
    )
    size_measure = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_measure, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs``, holding out 20% of the corpus labels for evaluation."""
    labels = read_table(spark, corpus_dir, "labels").where(~_is_in_fold(0))
    return train_toxicity_model(
        docs, labels.select("doc_id", col("toxic").alias("label"))
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add a checksum of each piece's token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _is_in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold out of five. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)
