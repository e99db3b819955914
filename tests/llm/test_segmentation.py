"""Tests for segmentation sampling against exhaustive enumeration, and for round-trip decoding."""

import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from loanbook.llm import queries
from loanbook.llm.lattice import Vocabulary
from loanbook.llm.segmentation import decode_pieces, sample_segmentations
from loanbook.llm.tables import get_piece_model_path
from tests.helpers import read_table, collect_tuples
from tests.llm.corpora import documents, generate_text

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "\t\r\n\x00",
    "<s> <unk> <0x41>",
    "𝔘 ⛄ 漢字 ﬁ",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def model(spark):
    return get_piece_model_path(spark)


def enumerate_segmentations(model_path, text, alpha):
    """Return the probability of every segmentation of a short ASCII text."""
    vocabulary = Vocabulary.load(model_path)
    piece_ids = {
        vocabulary.spellings[piece].as_py(): int(piece) for piece in vocabulary.pieces
    }

    def segment(suffix):
        prefix_lengths = [
            size for size in range(1, len(suffix) + 1) if suffix[:size] in piece_ids
        ]
        return (
            [
                (piece_ids[suffix[:n]], *tail)
                for n in prefix_lengths
                for tail in segment(suffix[n:])
            ]
            if suffix
            else [()]
        )

    paths = segment(f" {text}".encode())
    weights = [
        math.exp(alpha * vocabulary.log_weights[list(path)].sum()) for path in paths
    ]
    return {
        path: weight / sum(weights) for path, weight in zip(paths, weights, strict=True)
    }


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(spark, model):
    expected = enumerate_segmentations(model, "the cat", 0.5)
    rows = sample_segmentations(
        documents(spark, [(1, "the cat")]), model, 100, 0.5
    ).collect()
    assert [row.sample_no for row in rows] == list(range(len(expected)))
    assert {tuple(r.ids): math.exp(r.log_probability) for r in rows} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model):
    probabilities = enumerate_segmentations(model, "in it", 0.15)
    n_docs = 8000
    docs = documents(spark, [(n, "in it") for n in range(n_docs)])
    rows = sample_segmentations(docs, model, samples=3, alpha=0.15).collect()
    sample_counts = Counter((row.sample_no, tuple(row.ids)) for row in rows)
    for path, p in probabilities.items():
        p_second_draw = sum(
            q * p / (1 - q) for other, q in probabilities.items() if other != path
        )
        for sample_no, expected in enumerate([p, p_second_draw]):
            std_error = math.sqrt(expected * (1 - expected) / n_docs)
            assert sample_counts[sample_no, path] / n_docs == pytest.approx(
                expected, abs=4 * std_error
            )

    weighted_length_sum = sum(
        len(r.ids) * math.exp(r.log_probability - r.log_inclusion) for r in rows
    )
    mean_length = sum(len(path) * p for path, p in probabilities.items())
    assert weighted_length_sum / n_docs == pytest.approx(mean_length, rel=0.03)


def test_edge_case_texts_round_trip(spark, model):
    texts = dict(
        enumerate([None, "", "a▁b", generate_text("long", 60_000), *EDGE_CASE_TEXTS])
    )
    samples_df = sample_segmentations(documents(spark, list(texts.items())), model)
    rows = samples_df.withColumn("decoded", decode_pieces("ids", model)).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    assert all(
        row.round_trip and row.decoded == (texts[row.doc_id] or "") for row in rows
    )
    assert [tuple(row)[1:5] for row in rows if row.doc_id < 2] == [(0, [], 0, 0)] * 2


def test_decoding_matches_sentencepiece(spark, model):
    tokenizer = SentencePieceProcessor(model_file=model)
    encoded = [
        None,
        [],
        [297, 262],
        [262],
        *tokenizer.encode(EDGE_CASE_TEXTS, add_bos=True, add_eos=True),
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in encoded], "ids array<int>"
    ).coalesce(1)
    decoded = [
        text for (text,) in encoded_df.select(decode_pieces("ids", model)).collect()
    ]
    assert decoded == [None, "", *tokenizer.decode(encoded[2:])]


def test_samples_depend_only_on_row_and_seed(spark, model):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in [None, *range(30)]]
    single_partition = collect_tuples(
        sample_segmentations(documents(spark, rows, 1), model)
    )
    multi_partition = collect_tuples(
        sample_segmentations(documents(spark, rows[::-1] * 2, 7), model)
    )
    assert multi_partition[::2] == multi_partition[1::2] == single_partition
    assert (
        collect_tuples(sample_segmentations(documents(spark, rows), model, seed=1))
        != single_partition
    )


def test_empty_input(spark, model):
    assert sample_segmentations(documents(spark, []), model).collect() == []


def test_named_query_on_sample_data(spark, sample_data, model):
    tokenizer = SentencePieceProcessor(model_file=model)
    samples = defaultdict(set)
    for row in (
        queries.sampled_segmentations(spark, sample_data).filter("round_trip").collect()
    ):
        samples[row.doc_id].add(tuple(row.ids))
    for row in read_table(sample_data, "documents"):
        assert [tokenizer.decode(list(ids)) for ids in samples[row["doc_id"]]] == [
            row["text"]
        ] * 2
