"""Document quality scoring with regularized quadratic discriminant analysis (Friedman, 1989).

Each class is modeled as a Gaussian over transformed text statistics. Spark computes the means and
covariances over all labelled documents; only these aggregates are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq
from string import ascii_uppercase, digits, punctuation
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from loanbook.llm.documents import with_binary_text, with_text_hash
from loanbook.llm.labels import sigmoid, clean_labels
from loanbook.llm.steps import stored
from loanbook.sources.folders import temporary_work_folder

SIZE_FEATURES = ("n_words", "word_length", "line_length")
RATIO_FEATURES = (
    "distinct_words",
    "stuttered_words",
    "short_words",
    "duplicate_lines",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
)
FEATURES = SIZE_FEATURES + RATIO_FEATURES

_SHORT_WORD_BYTES = 3
_SENTENCE_MARKS = ".,;:!?"
_SYMBOLS = "".join(sorted(set(punctuation) - set(_SENTENCE_MARKS) - set("\"'()-")))
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(code) in char_class for code in range(256)]
        for char_class in (ascii_uppercase, digits, _SENTENCE_MARKS, _SYMBOLS)
    ],
    np.int64,
)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self) -> Column:
        """Return log(prior * density), up to a constant shared by all classes."""
        centered = [
            col(name) - mean for name, mean in zip(FEATURES, self.mean.tolist())
        ]
        whitened = (
            sum(weight * value for weight, value in zip(row[: axis + 1], centered))
            for axis, row in enumerate(self.whitening.tolist())
        )
        return float(self.log_weight) - sum(F.pow(value, 2) for value in whitened) / 2


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.2, shrinkage: float = 0.1
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 if high quality) and score every document.

    Returns one row per input row: ``doc_id``, the ``FEATURES``, ``log_odds`` and ``score``, the
    probability of label 1. See ``fit_class_gaussians`` for ``pooling`` and ``shrinkage``.

    Null text is treated as empty and scored with all features set to zero. Long texts are not
    truncated. Identical texts get identical scores. Rows with a null id or a missing or conflicting
    label are scored but excluded from training. If only one class has examples, every score equals
    its label; with no examples, every score is 0.5. Other columns are ignored, and empty input
    gives an empty result.
    """
    features_df = stored(extract_text_features(docs))
    with temporary_work_folder(docs.sparkSession, "quality") as work_dir:
        labelled_df = features_df.join(clean_labels(labels, work_dir), "doc_id")
        gaussians = fit_class_gaussians(labelled_df, pooling, shrinkage)
    if len(gaussians) == 2:
        log_odds = gaussians[1].log_density() - gaussians[0].log_density()
    else:
        log_odds = lit(sum((np.inf if label else -np.inf for label in gaussians), 0.0))
    scored_df = features_df.withColumn("log_odds", log_odds)
    return scored_df.withColumn("score", sigmoid(col("log_odds")))


def fit_class_gaussians(
    labelled_df: DataFrame, pooling: float, shrinkage: float
) -> dict[int, Gaussian]:
    """Fit a Gaussian for each ``label`` present in the data.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward
    the diagonal matrix of overall feature variances by ``shrinkage``. This keeps it positive
    definite even for a single row or a constant feature.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    feature_pairs = combinations_with_replacement(FEATURES, 2)
    moments_df = labelled_df.groupBy("label").agg(
        count("*"),
        array(*map(avg, FEATURES)),
        array(*(covar_pop(*pair) for pair in feature_pairs)),
    )
    rows = moments_df.collect()
    if not rows:
        return {}
    labels, counts, means, upper_triangles = map(np.array, zip(*rows, strict=True))
    priors = counts / counts.sum()
    row_idx, col_idx = np.triu_indices(len(FEATURES))
    covariances = np.empty((len(rows), len(FEATURES), len(FEATURES)))
    covariances[:, row_idx, col_idx] = covariances[:, col_idx, row_idx] = (
        upper_triangles
    )

    pooled_cov = np.tensordot(priors, covariances, 1)
    total_variances = np.diag(pooled_cov) + priors @ (means - priors @ means) ** 2
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    shrunk_covs = (1 - shrinkage) * blended_covs + shrinkage * np.diag(
        total_variances + _MIN_VARIANCE
    )
    return dict(
        zip(labels.tolist(), map(Gaussian.of, priors, means, shrunk_covs), strict=True)
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES``, applying log1p to sizes and arcsine-sqrt to ratios."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return (
        with_binary_text(with_text_hash(docs))
        .select("doc_id", "text")
        .mapInArrow(_extract_feature_batches, schema)
    )


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw_features = np.array(
            [_compute_raw_features(text.as_py()) for text in batch["text"]], float
        )
        sizes, ratios = np.split(
            raw_features.reshape(-1, len(FEATURES)).T, [len(SIZE_FEATURES)]
        )
        columns = [batch["doc_id"], *np.log1p(sizes), *np.arcsin(np.sqrt(ratios))]
        yield pa.record_batch(columns, ["doc_id", *FEATURES])


def _compute_raw_features(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_bytes = word_lengths.sum()
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        word_bytes / len(words),
        len(words) / len(lines),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        1 - len(set(lines)) / len(lines),
        *(char_class_counts / word_bytes),
    )
