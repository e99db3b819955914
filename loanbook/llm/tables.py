"""Inputs for the named queries: corpus tables, the tokenizer model and the pseudonymization key."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

PSEUDONYM_SECRET_CONF = "spark.loanbook.pseudonymSecret"
PIECE_MODEL_CONF = "spark.loanbook.pieceModel"

_PUBLIC_EXAMPLE_KEY = "example key, known to everyone"
_DEFAULT_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_piece_model_path(spark: SparkSession) -> str:
    """Return the configured SentencePiece model path, or the default one in ``TOKENIZER_DIR``."""
    configured_path = spark.conf.get(PIECE_MODEL_CONF, None)
    return configured_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured secret. If unset, warn and use a public example key for trial runs."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is unset: anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return (secret or _PUBLIC_EXAMPLE_KEY).encode()
