"""Toxicity scoring based on a text's likelihood under toxic and non-toxic language models.

Spark counts the n-grams of all labelled documents, the two Kneser-Ney models are built from those
counts, and every document is scored by its log-likelihood ratio per token. Platt scaling, fitted
on the labelled documents, calibrates that ratio into a probability.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanbook.llm import arrays
from loanbook.llm.documents import DOC_KEY_COLUMNS, with_binary_text, with_text_hash
from loanbook.llm.kneser_ney import TOKEN_BITS, TOKEN_MASK, ClassModels, ModelShard
from loanbook.llm.labels import sigmoid, clean_labels
from loanbook.llm.steps import broadcast_if_small, stored
from loanbook.scaling.joins import null_safe_join
from loanbook.sources.folders import temporary_work_folder

# Longer words are tokenized as the stem followed by the full word, so unseen inflections count too.
STEM_CHARACTERS = 4

# Added to the token count so that one unusual word cannot dominate the score of a very short text.
_PADDING_TOKENS = 50
_RATIO_BIN_WIDTH = 0.002
_SLOPE_PENALTY = 1e-4
_NEWTON_STEPS = 50
_CHUNK_BYTES = 1 << 20
_LIKELIHOOD_SCHEMA = (
    "doc_id long, text_hash long, n_tokens long, log_ordinary double, log_toxic double"
)
_LOG_LIKELIHOOD_COLUMNS = ("log_ordinary", "log_toxic")
_END_OF_TEXT = "."
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_bigrams: int = 1_000_000
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 if toxic) and score every document.

    Returns one row per input row, with the columns of ``compute_log_likelihoods`` and a ``score``
    from 0 to 1. ``max_bigrams`` limits memory use per task and does not affect the scores; see
    ``ClassModels.parts``.

    Null texts are scored as empty strings, and long texts are not truncated. Identical texts get
    the same score and are deduplicated for training. Rows without an id or an unambiguous label are
    scored but excluded from training. Unless both classes have examples, all scores are equal.
    Other columns are ignored, and empty input gives an empty result.
    """
    if max_bigrams < 1:
        raise ValueError("max_bigrams must be positive")
    with temporary_work_folder(docs.sparkSession, "toxicity") as folder:
        labels = clean_labels(labels, folder)
        models = ClassModels.fit(count_bigrams(docs, labels, folder), folder)
        scored = stored(
            compute_log_likelihoods(docs, models.parts(max_bigrams), folder)
        )
        intercept, slope = _fit_platt_scaling(scored.join(labels, "doc_id"))
    return scored.withColumn("score", sigmoid(intercept + slope * col("log_ratio")))


def count_bigrams(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Count the labelled ``ordinary`` and ``toxic`` texts that contain each ``gram``.

    A bigram is counted once per text (document frequency), so that one repetitive page cannot make
    it typical of a class.
    """
    texts = with_binary_text(with_text_hash(docs))
    examples = (
        texts.join(labels, "doc_id")
        .groupBy("text_hash", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return stored(
        texts.join(broadcast_if_small(stored(examples, folder)), list(DOC_KEY_COLUMNS))
        .select("label", "text")
        .mapInArrow(_count_bigram_batches, "gram long, ordinary long, toxic long")
        .groupBy("gram")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")),
        folder,
    )


def compute_log_likelihoods(
    docs: DataFrame, shards: Iterable[ModelShard], folder: str
) -> DataFrame:
    """Compute each document's log-likelihood under both models.

    Returns ``doc_id``, ``n_tokens``, ``log_ordinary``, ``log_toxic`` and the per-token
    ``log_ratio``. The texts are scanned once per model shard.
    """
    texts = with_binary_text(with_text_hash(docs))

    def score_with_shard(part: ModelShard) -> DataFrame:
        return stored(
            texts.mapInArrow(partial(_score_texts, part), _LIKELIHOOD_SCHEMA), folder
        )

    def add_likelihoods(acc: DataFrame, part: DataFrame) -> DataFrame:
        increments = part.groupBy(*DOC_KEY_COLUMNS).agg(
            *(F.min(n).alias(f"more_{n}") for n in _LOG_LIKELIHOOD_COLUMNS)
        )
        sums = {
            name: col(name) + col(f"more_{name}") for name in _LOG_LIKELIHOOD_COLUMNS
        }
        joined = null_safe_join(acc, increments, DOC_KEY_COLUMNS, "inner")
        return stored(joined.withColumns(sums).select(*acc.columns), folder)

    log_ratio = (col("log_toxic") - col("log_ordinary")) / (
        col("n_tokens") + _PADDING_TOKENS
    )
    return (
        reduce(add_likelihoods, map(score_with_shard, shards))
        .drop("text_hash")
        .withColumn("log_ratio", log_ratio)
    )


def _fit_platt_scaling(labelled_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of the log ratios and return the intercept and slope.

    The ratios are bounded by the log of the smallest probability, which also bounds the number of
    bins collected to the driver.
    """
    ratio_bin = F.round(col("log_ratio") / _RATIO_BIN_WIDTH) * _RATIO_BIN_WIDTH
    bins = labelled_df.groupBy(ratio_bin, "label").count().collect()
    if not bins:
        return 0.0, 0.0
    ratios, labels, weights = np.array(sorted(bins), float).T
    n_toxic = weights @ labels
    n_ordinary = weights @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    inputs = np.column_stack([np.ones(len(ratios)), ratios])
    penalty = np.diag([0, _SLOPE_PENALTY])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + coefs @ penalty @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (weights * (probs - targets)) + penalty @ coefs
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + penalty
        newton_step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(10)), key=loss
        )
    return float(coefs[0]), float(coefs[1])


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bigrams of all texts and the start offset of each text.

    Every text has at least one bigram, since it ends with an end-of-text marker. That marker also
    serves as the context for a text's first token.
    """
    normalized = [_normalize_text(text) for text in texts.to_pylist()]
    words = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
    encoded = words.flatten().dictionary_encode()
    stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, STEM_CHARACTERS)
    id_pairs = np.column_stack([_token_ids(stems), _token_ids(encoded.dictionary)])
    id_pairs = id_pairs.take(encoded.indices.to_numpy(), axis=0)
    keep_mask = np.column_stack(
        [id_pairs[:, 0] != id_pairs[:, 1], np.ones(len(id_pairs), bool)]
    )
    tokens = id_pairs[keep_mask]
    starts = arrays.lengths_to_offsets(keep_mask[:, 0] + 1)[
        words.offsets.to_numpy()[:-1]
    ]
    return (np.roll(tokens, 1) << TOKEN_BITS) | tokens, starts


def _normalize_text(text: bytes) -> str:
    lowered = text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
    return f"{lowered} {_END_OF_TEXT}".lstrip(" ")


def _token_ids(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(words)) & TOKEN_MASK


def _count_bigram_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        bigrams, starts = _extract_bigrams(chunk["text"])
        row_indices = np.repeat(
            np.arange(len(chunk)), arrays.run_lengths(starts, len(bigrams))
        )
        order = np.argsort(bigrams, kind="stable")
        order = order[
            arrays.change_mask(bigrams[order]) | arrays.change_mask(row_indices[order])
        ]
        bigrams = bigrams[order]
        labels = chunk["label"].to_numpy()[row_indices[order]]
        group_starts = arrays.run_starts(bigrams)
        n_toxic = np.add.reduceat(labels, group_starts, dtype=np.int64)
        n_ordinary = arrays.run_lengths(group_starts, len(bigrams)) - n_toxic
        yield pa.record_batch(
            {"gram": bigrams[group_starts], "ordinary": n_ordinary, "toxic": n_toxic}
        )


def _score_texts(
    part: ModelShard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        bigrams, starts = _extract_bigrams(chunk["text"])
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        log_likelihoods = np.add.reduceat(
            part.log_probabilities(unique_bigrams).take(inverse, axis=0), starts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_tokens": arrays.run_lengths(starts, len(bigrams)),
                "log_ordinary": log_likelihoods[:, 0],
                "log_toxic": log_likelihoods[:, 1],
            }
        )
