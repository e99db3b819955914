"""Tests for the toxicity and quality classifiers: formulas, edge cases and held-out accuracy."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from loanbook.llm import queries
from loanbook.llm.kneser_ney import TOKEN_BITS, TOKEN_MASK, ClassModels
from loanbook.llm.labels import clean_labels
from loanbook.llm.quality_classifier import FEATURES, score_quality
from loanbook.llm.toxicity import count_bigrams, score_toxicity
from tests.helpers import collect_by_key, read_table, collect_tuples, values
from tests.llm.corpora import documents, generate_text

CLASSIFIERS = [score_toxicity, score_quality]
CLASSIFIER_QUERY_CASES = [
    (queries.toxicity_scores, "toxic", 0.5),
    (queries.quality_scores, "quality", 0.3),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id int, label int, text string"
    )


def generate_noisy_text(seed):
    """Generate text with synthetic insults and symbols that both classifiers can learn to detect."""
    rng = random.Random(seed)
    words = generate_text(seed, 100).split(" ")
    for _ in range(8):
        words.insert(rng.randrange(len(words)), rng.choice(["grobnik##", "Vurdle$$"]))
    return " ".join(words)


def encode_bigram(first, second):
    return first << TOKEN_BITS | second


def fit_models_from_counts(spark, tmp_path, counts):
    """Fit class models from ``{(first token, second token): (ordinary count, toxic count)}``."""
    rows = [
        (encode_bigram(*tokens), *class_counts)
        for tokens, class_counts in counts.items()
    ]
    counts_df = spark.createDataFrame(rows, "gram long, ordinary long, toxic long")
    return ClassModels.fit(counts_df, str(tmp_path))


def test_kneser_ney_probabilities(spark, tmp_path):
    neutral_counts = {(1, 2): (270, 30), (2, 2): (9, 1)}
    (models,) = fit_models_from_counts(
        spark, tmp_path, neutral_counts | {(1, 3): (0, 20)}
    ).parts(100)
    for history in (1, 2, 9):
        bigrams = np.array([encode_bigram(history, token) for token in (2, 3, 4)])
        p_common, p_toxic, p_unseen = np.exp(models.log_probabilities(bigrams))
        assert p_common + p_toxic + (TOKEN_MASK - 1) * p_unseen == pytest.approx([1, 1])
        assert p_toxic[1] > 10 * p_toxic[0]

    (neutral_models,) = fit_models_from_counts(spark, tmp_path, neutral_counts).parts(
        100
    )
    expected = (10 - 0.75) / 10 + 0.75 / 10 * (2 - 0.75) / 2
    assert np.exp(
        neutral_models.log_probabilities(np.array([encode_bigram(2, 2)]))
    ) == pytest.approx(expected)


def test_both_models_match_reference_kneser_ney_without_toxic_text(spark, tmp_path):
    rng, tokens = random.Random(1), range(12)
    pairs = list(product(tokens, repeat=2))
    counts = {pair: rng.randint(1, 9) for pair in rng.sample(pairs[:-12], 50)}

    def reference_probability(history, token):
        continuation_counts = Counter(second for _, second in counts)
        uniform = 0.75 * len(continuation_counts) / (TOKEN_MASK + 1)
        lower_order = (max(continuation_counts[token] - 0.75, 0) + uniform) / len(
            counts
        )
        next_counts = [
            count for (first, _), count in counts.items() if first == history
        ]
        discounted = max(counts.get((history, token), 0) - 0.75, 0)
        return (
            (discounted + 0.75 * len(next_counts) * lower_order) / sum(next_counts)
            if next_counts
            else lower_order
        )

    (models,) = fit_models_from_counts(
        spark, tmp_path, {pair: (n, 0) for pair, n in counts.items()}
    ).parts(100)
    actual = np.exp(
        models.log_probabilities(np.array([encode_bigram(*pair) for pair in pairs]))
    )
    assert actual == pytest.approx(
        np.array([[reference_probability(*pair)] * 2 for pair in pairs])
    )


def test_language_models_respect_bigram_limit(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
    work_dir = str(tmp_path)
    labels = clean_labels(
        make_labelled_df(spark, [(n, n % 2) for n in range(20)]), work_dir
    )
    (part,) = ClassModels.fit(count_bigrams(docs, labels, work_dir), work_dir).parts(
        300
    )
    assert 100 < len(part.bigrams.keys) <= 300


def test_bigram_limit_does_not_change_scores(spark, tmp_path):
    rows = [
        (n, generate_noisy_text(n) if n % 4 == 0 else generate_text(n, 100))
        for n in range(120)
    ]
    docs = documents(
        spark, [*rows, rows[0], (None, generate_noisy_text(-1)), (200, None)]
    )
    labels = make_labelled_df(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    work_dir = str(tmp_path)
    models = ClassModels.fit(
        count_bigrams(docs, clean_labels(labels, work_dir), work_dir), work_dir
    )
    bigram_limit = models.bigrams.filter("typical").count() - 1
    assert next(models.parts(bigram_limit)).n_parts > 1

    def compute_scores(**options):
        scored_df = score_toxicity(docs, labels, **options).orderBy("doc_id")
        return np.array(scored_df.select("n_tokens", "log_ratio", "score").collect())

    baseline = compute_scores()
    assert len(baseline) == len(rows) + 3
    assert compute_scores(max_bigrams=bigram_limit) == pytest.approx(baseline)
    assert compute_scores(max_bigrams=200) == pytest.approx(baseline)


def test_discriminant_matches_reference_formula(spark):
    docs = documents(
        spark,
        [
            (n, generate_noisy_text(n) if n % 3 else generate_text(n, 30 + n))
            for n in range(60)
        ],
    )
    scored_df = score_quality(
        docs, make_labelled_df(spark, [(n, min(n % 3, 1)) for n in range(60)]), 0.3, 0.2
    )
    results = np.array(collect_tuples(scored_df, "doc_id", "log_odds", *FEATURES))
    features, log_densities = results[:, 2:], []
    features_by_class = [
        features[np.minimum(results[:, 0] % 3, 1) == label] for label in (0, 1)
    ]
    pooled_cov = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class
    ) / len(features)
    for rows in features_by_class:
        covariance = 0.8 * (0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_cov)
        covariance += 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - rows.mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            np.log(len(rows)) - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert results[:, 1] == pytest.approx(log_densities[1] - log_densities[0])


@pytest.mark.parametrize("classify", CLASSIFIERS)
def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, classify):
    rows = [
        (n, generate_noisy_text(n) if n % 4 == 0 else generate_text(n, 100))
        for n in range(120)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, generate_text(1, 60_000)),
        (204, "é" * 100_000),
    ]
    edge_cases += [
        (None, generate_noisy_text(-1)),
        (205, generate_noisy_text(-1)),
        (205, generate_noisy_text(-1)),
        (206, generate_text(-1, 100)),
    ]
    docs = documents(spark, rows + edge_cases)
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    dirty_labels = [
        (205, 0),
        (205, 1),
        (206, None),
        (206, 7),
        (None, 1),
        (999, 1),
        *labels,
    ]
    scores = collect_tuples(
        classify(docs, make_labelled_df(spark, labels + dirty_labels)),
        "doc_id",
        "score",
    )

    assert len(scores) == len(rows + edge_cases)
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[None] == scores_by_id[205] > 0.8 > 0.2 > scores_by_id[206]
    assert scores_by_id[200] == scores_by_id[201]
    baseline = dict(
        collect_tuples(
            classify(docs, make_labelled_df(spark, labels)), "doc_id", "score"
        )
    )
    assert scores_by_id == pytest.approx(baseline)


@pytest.mark.parametrize("classify", CLASSIFIERS)
def test_insufficient_training_data(spark, classify):
    docs = documents(
        spark, [(1, generate_text(1, 50)), (2, generate_noisy_text(2)), (3, None)]
    )
    assert values(classify(docs, make_labelled_df(spark, [])), "score") == [0.5] * 3
    single_class_scores = values(
        classify(docs, make_labelled_df(spark, [(1, 0), (2, 0)])), "score"
    )
    assert len(set(single_class_scores)) == 1 and single_class_scores[0] < 0.3
    assert (
        classify(documents(spark, []), make_labelled_df(spark, [(1, 1)])).collect()
        == []
    )


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIER_QUERY_CASES)
def test_held_out_accuracy(spark, large_sample_data, query, label, threshold):
    scored = collect_by_key(query(spark, large_sample_data), "doc_id")
    assert len(scored) == len(read_table(large_sample_data, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    labels = read_table(large_sample_data, "labels")
    held_out_labels = [row for row in labels if scored[row["doc_id"]].held_out]
    for true_class, min_recall in ((0, 0.97), (1, 0.9)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out_labels
            if row[label] == true_class
        ]
        assert predictions.count(true_class) >= min_recall * len(predictions)


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIER_QUERY_CASES)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_data, tmp_path, query, label, threshold
):
    flipped_labels = [
        (
            row | {label: 1 - row[label]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
            else row
        )
        for row in read_table(sample_data, "labels")
    ]
    parquet.write_table(
        pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    before = dict(collect_tuples(query(spark, sample_data), "doc_id", "score"))
    after = dict(collect_tuples(query(spark, str(tmp_path)), "doc_id", "score"))
    assert after == pytest.approx(before)
