"""Tests for the corpus pipeline on a small synthetic corpus that exercises every stage."""

from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from loanbook.llm.tables import get_piece_model_path
from tests.helpers import settings, collect_tuples, values
from tests.llm.corpora import documents, generate_text

QUESTION = generate_text("question", 30)
CARD = "4111111111111111"
ROWS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80).upper().replace("É", "é").replace("Ñ", "ñ")),
    (3, "too short"),
    (4, None),
    (5, f"{generate_text(5, 80)} {QUESTION}"),
    (6, f"{generate_text(6, 80)} {CARD}", None),
    (7, generate_text(7, 30_000, vocabulary=10**9)),
    (None, generate_text(8, 80)),
]


@pytest.fixture(autouse=True)
def secret(spark):
    with settings(spark, {"spark.loanbook.pseudonymSecret": "test key"}):
        yield


def corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_produces_expected_output(spark, output):
    docs = spark.read.parquet(f"{corpus(spark, output, ROWS)}/documents.parquet")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, output).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
        doc_ids_by_stage.append(values(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 5, 6, 7],
        [None, 1, 5, 6, 7],
        [None, 1, 6, 7],
        [None, 1, 6, 7],
        [None, None, 1, 1, 6, 6, 7, 7],
    ]
    tokenizer = SentencePieceProcessor(model_file=get_piece_model_path(spark))
    text, _, card = tokenizer.decode(docs.filter("doc_id = 6").first().ids).rpartition(
        " "
    )
    assert text == generate_text(6, 80) and card.isdigit() and card != CARD
    assert collect_tuples(corpus_pipeline.run(spark, output)) == collect_tuples(docs)


def test_empty_input(spark, output):
    assert corpus_pipeline.run(spark, corpus(spark, output, [])).collect() == []


def test_main_writes_tokens_and_removes_intermediate_files(spark, output, monkeypatch):
    work_dir = Path(spark.conf.get("spark.checkpoint.dir"), "loanbook")
    paths_before = set(work_dir.glob("*"))
    monkeypatch.setattr(
        "sys.argv", ["script", corpus(spark, output, ROWS[:4]), f"{output}/tokens"]
    )
    corpus_pipeline.main()
    assert values(spark.read.parquet(f"{output}/tokens"), "doc_id") == [1, 1]
    assert set(work_dir.glob("*")) == paths_before
