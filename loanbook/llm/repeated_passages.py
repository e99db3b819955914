"""Substring deduplication on a compacted de Bruijn graph of words.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each text is a
walk along these edges. Every word has a global position (``source``), ordered by document ID and
then by the word's offset in the document.

1. Filter the texts to candidate walks, whose edges may occur more than once.
2. Count the edges and drop those that occur only once.
3. Self-join to link each edge to its successor where no walk branches, ends or enters between them.
   Linked edges are compacted into paths, so a walk with a path's first edge contains the full path.
4. Edges are only hashes, so verify each occurrence of a path by reading the words at its position
   and comparing SHA-256 digests. Remove all but the earliest occurrence of each passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    lead,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from loanbook.llm import arrays
from loanbook.llm.anchors import is_shared, find_shared_anchors
from loanbook.llm.documents import let
from loanbook.llm.spans import TEXT_KEY, Corpus
from loanbook.llm.steps import salted_join, stored
from loanbook.scaling.numbering import add_global_row_number
from loanbook.sources.folders import temporary_work_folder

_CHUNK_BYTES = 4 << 20
_DIGEST_BYTES = 16
_END_OF_WALK = 0


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same text. Words are
    split on ASCII whitespace and matched against the original input without normalization. Returns
    one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal half-open word ranges) and
    ``kept``, the text without those words and their trailing whitespace. Other line breaks remain.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Long texts are not
    truncated. Duplicate rows count as one document and get the same result. Different texts with
    the same ID are ordered by hash, and null IDs sort last. Other columns are ignored, and empty
    input returns an empty result.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    with temporary_work_folder(docs.sparkSession, "repeated-passages") as folder:
        corpus = Corpus.of(docs, folder)
        total_bytes, max_bytes = corpus.originals.agg(
            F.sum("n_bytes"), F.max("n_bytes")
        ).first()
        # A word's global position is text_no * stride + its offset in the text.
        stride = (max_bytes or 0) + 1
        numbered_texts = stored(
            add_global_row_number(corpus.originals, TEXT_KEY, "text_no"), folder
        )

        shared_anchors = find_shared_anchors(
            corpus.texts, partial(_text_anchors, window), total_bytes or 0
        )
        texts_with_anchors = stored(
            numbered_texts.join(shared_anchors, "text_hash", "left"), folder
        )
        walks = corpus.with_text(texts_with_anchors).mapInArrow(
            partial(_find_candidate_walks, window, stride),
            "walk long, edges array<long>, words binary",
        )
        walks = stored(walks, folder)

        edges = stored(_find_repeated_edges(walks), folder)
        paths = stored(_compact_paths(edges, stride), folder)
        occurrences = stored(_hash_path_occurrences(walks, paths, window), folder)
        start = col("source") % stride
        spans = _find_duplicate_occurrences(occurrences, folder).select(
            _text_index(stride).alias("text_no"),
            start.alias("start"),
            (start + col("length")).alias("end"),
        )
        deduplicated = corpus.without(
            spans.join(numbered_texts, "text_no"), _word_starts, window
        )
    return deduplicated.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", deduplicated.kept.cast("string")
    )


def _text_index(stride: int) -> Column:
    return expr(f"source DIV {stride:d}")


def _find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return repeated edges with their earliest ``source`` and, if unique, their ``successor``."""
    edge_pairs = arrays_zip(
        "edges", F.slice("edges", 2, size("edges")).alias("following")
    )
    steps = walks.select("walk", posexplode(edge_pairs).alias("step", "pair")).select(
        col("pair.edges").alias("edge"),
        coalesce("pair.following", lit(_END_OF_WALK)).alias("following"),
        (col("walk") + col("step")).alias("source"),
    )
    successor = when(F.min("following") == F.max("following"), F.min("following"))
    return (
        steps.groupBy("edge")
        .agg(
            count("*").alias("copies"),
            F.min("source").alias("source"),
            successor.alias("successor"),
        )
        .filter(col("copies") > 1)
    )


def _compact_paths(edges: DataFrame, stride: int) -> DataFrame:
    """Return maximal non-branching paths as ``(edge, copies, n_edges)``, keyed by first edge.

    If an edge always has the same successor and their counts match, the two only occur together.
    A path is therefore contiguous at its earliest position, so each start can be paired with the
    next end, and a single join handles paths of any length.
    """
    prev_edges = edges.alias("before")
    next_edges = edges.alias("after")
    join_condition = [
        col("before.source") + 1 == col("after.source"),
        col("before.successor") == col("after.edge"),
        col("before.copies") == col("after.copies"),
    ]
    is_start = col("before.source").isNull()
    is_end = col("after.source").isNull()
    endpoints = (
        prev_edges.join(next_edges, join_condition, "full")
        .filter(is_start | is_end)
        .select(
            coalesce("before.source", "after.source").alias("source"),
            is_end.alias("is_end"),
            "after.edge",
            "after.copies",
        )
    )
    window_spec = Window.partitionBy(_text_index(stride)).orderBy("source", "is_end")
    n_edges = lead("source").over(window_spec) - col("source") + 1
    paths = endpoints.withColumn("n_edges", n_edges.cast("int")).filter(~col("is_end"))
    return paths.select("edge", "copies", "n_edges")


def _hash_path_occurrences(
    walks: DataFrame, paths: DataFrame, window: int
) -> DataFrame:
    """Return ``(source, length, digest)`` for the words of each occurrence of a path in a walk."""
    steps = walks.select("walk", posexplode("edges").alias("step", "edge"))
    occurrence = struct("step", (col("n_edges") + window - 1).alias("length"))
    occurrences_by_walk = (
        salted_join(steps, paths, ["edge"], "copies", ["walk", "step"])
        .groupBy("walk")
        .agg(collect_list(occurrence).alias("visits"))
    )

    def hash_occurrence(words: Column, occurrence: Column) -> Column:
        passage = concat_ws(" ", F.slice(words, occurrence.step + 1, occurrence.length))
        return struct(
            (col("walk") + occurrence.step).alias("source"),
            occurrence.length.alias("length"),
            unhex(substring(sha2(passage, 256), 1, 2 * _DIGEST_BYTES)).alias("digest"),
        )

    hashed_occurrences = let(
        split(col("words").cast("string"), " "),
        lambda words: transform(
            "visits", lambda occurrence: hash_occurrence(words, occurrence)
        ),
    )
    return walks.join(occurrences_by_walk, "walk").select(inline(hashed_occurrences))


def _find_duplicate_occurrences(occurrences: DataFrame, folder: str) -> DataFrame:
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("source").alias("first_source"), count("*").alias("copies")
    )
    duplicate_digests = stored(digest_stats.filter(col("copies") > 1), folder)
    return salted_join(
        occurrences, duplicate_digests, ["digest"], "copies", ["source"]
    ).filter(col("source") > col("first_source"))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    ngram_size = window // 2
    return arrays.sliding_minimum(
        arrays.ngram_hashes(hashes, ngram_size), window - ngram_size + 1
    )


def _text_anchors(window: int, text: bytes) -> np.ndarray:
    return _window_anchors(_word_hashes(text.split()), window)


def _find_candidate_walks(
    window: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of edges that repeat within their text or share an anchor with another text."""
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        start_positions, walks, passages = [], [], []
        text_numbers = chunk["text_no"].to_pylist()
        texts = chunk["text"].to_pylist()
        for text_no, text, shared_anchors in zip(
            text_numbers, texts, chunk["shared"], strict=True
        ):
            words = text.split()
            hashes = _word_hashes(words)
            edges = arrays.ngram_hashes(hashes, window).view(np.int64)
            is_candidate = is_shared(
                _window_anchors(hashes, window), shared_anchors
            ) | _is_duplicated(edges)
            for start, end in arrays.find_true_runs(is_candidate).tolist():
                start_positions.append(text_no * stride + start)
                walks.append(edges[start:end])
                passages.append(b" ".join(words[start : end + window - 1]))
        if walks:
            yield pa.record_batch(
                {
                    "walk": pa.array(start_positions, pa.int64()),
                    "edges": arrays.to_list_array(
                        np.concatenate(walks), list(map(len, walks))
                    ),
                    "words": pa.array(passages, pa.binary()),
                }
            )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.isin(values, sorted_values[~arrays.change_mask(sorted_values)])


def _word_starts(text: bytes) -> np.ndarray:
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
