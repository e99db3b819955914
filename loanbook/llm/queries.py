"""Queries that run each operator on a corpus folder with production parameters.

The folder contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables. The
sibling ``sql`` module has reference SQL for some of the queries, which the tests compare against.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from loanbook.llm.decontamination import build_contamination_report
from loanbook.llm.documents import WHITESPACE_PATTERN
from loanbook.llm.labels import held_out, select_training_labels
from loanbook.llm.pseudonyms import pseudonymize
from loanbook.llm.quality_classifier import score_quality
from loanbook.llm.quality_rules import STATISTICS, evaluate_quality
from loanbook.llm.repeated_bytes import remove_repeated_bytes
from loanbook.llm.repeated_passages import remove_repeated_passages
from loanbook.llm.segmentation import sample_segmentations
from loanbook.llm.simhash import group_near_duplicates
from loanbook.llm.spans import total_span_length
from loanbook.llm.tables import get_piece_model_path, get_pseudonym_key, read_table
from loanbook.llm.toxicity import score_toxicity
from loanbook.llm.url_filter import ALLOW, BLOCK, evaluate_urls

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
URL_RULES = [
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, using only the training labels."""
    labels = select_training_labels(read_table(spark, folder, "labels"), "toxic")
    return _to_predictions(
        score_toxicity(read_table(spark, folder, "documents"), labels),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using only the training labels."""
    labels = select_training_labels(read_table(spark, folder, "labels"), "quality")
    return _to_predictions(
        score_quality(read_table(spark, folder, "documents"), labels), QUALITY_THRESHOLD
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    normalized_text = trim(regexp_replace("kept", f"{WHITESPACE_PATTERN}+", " "))
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with a round-trip check."""
    return sample_segmentations(
        read_table(spark, folder, "documents"), get_piece_model_path(spark)
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report their positions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_pseudonyms", size("pseudonyms"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return build_contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest ID (Hamming distance <= 2)."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it and its source pass the quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "host", "host_failure_rate"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows or blocks each page's URL, and the matching rule."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return evaluate_urls(read_table(spark, folder, "pages"), rules)


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)
