"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, pseudonymize, encode.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last return documents with their input columns.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.decontamination import drop_contaminated
from loanbook.llm.pseudonyms import pseudonymize_text
from loanbook.llm.quality_rules import drop_low_quality
from loanbook.llm.segmentation import sample_segmentations
from loanbook.llm.simhash import drop_near_duplicates
from loanbook.llm.steps import stored
from loanbook.llm.tables import get_piece_model_path, get_pseudonym_key, read_table
from loanbook.session import build_session
from loanbook.sources.folders import run_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or from a low-quality source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving the row count and the length of each text."""
    return docs.withColumn(
        "text", pseudonymize_text(docs["text"], get_pseudonym_key(spark)).text
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled SentencePiece encoding of each document."""
    return sample_segmentations(docs, get_piece_model_path(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    The first stage drops null and empty texts, and the second drops duplicate rows. Long texts are
    not truncated, other columns may be null or have any name, and empty input yields empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a corpus folder's documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    spark = build_session()
    with run_scope(spark):
        run(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
