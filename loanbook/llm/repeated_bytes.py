"""Suffix-array deduplication of byte substrings that occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so the corpus is sharded such that
identical windows always end up in the same shard:

1. Group consecutive windows with the same anchor (minimizer) into fragments. Drop fragments whose
   anchor occurs in no other text, and index identical fragments only once.
2. Hash-partition the fragments into shards by anchor. Skewed anchors with too many distinct
   fragments, such as boilerplate in many different contexts, are split into individual windows
   that are partitioned by their own hash.
3. In each shard, build the Burrows-Wheeler transform and expand intervals up to the minimum length.
   Each remaining interval is a set of identical windows and is assigned its earliest document.
4. Join the results back to every occurrence of each fragment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from loanbook.llm import arrays
from loanbook.llm.anchors import is_shared, find_shared_anchors
from loanbook.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from loanbook.llm.spans import TEXT_KEY, Corpus
from loanbook.llm.steps import (
    broadcast_if_small,
    group_round_robin,
    estimate_group_count,
    salted_join,
    stored,
    total,
)
from loanbook.sources.folders import temporary_work_folder

_FRAGMENT_KEY = ["anchor", "fragment_hash"]
_CHUNK_BYTES = 1 << 20
_WORD_BYTES = 8
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove all ``min_length``-byte substrings that also occur under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open byte
    ranges) and ``kept``, which is binary because a range may split a multi-byte character.
    Substrings are matched against the original input and never span documents. ``shard_bytes`` is
    the target size of each suffix array and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Long texts are
    not truncated. Rows with the same ``doc_id`` are not deduplicated against each other, and null
    IDs sort last. Other columns are ignored, and empty input returns an empty result.
    """
    if min_length < _WORD_BYTES:
        raise ValueError(f"min_length must be at least {_WORD_BYTES}")
    with temporary_work_folder(docs.sparkSession, "repeated-bytes") as folder:
        corpus = Corpus.of(docs, folder)
        fragments = stored(_find_shared_fragments(corpus, min_length, folder), folder)
        fragments = _split_skewed_fragments(fragments, min_length, shard_bytes, folder)
        repeats = stored(
            _index_fragments(fragments, min_length, shard_bytes, folder), folder
        )
        start = col("start") + col("offset")
        spans = (
            salted_join(
                fragments.drop("fragment"), repeats, _FRAGMENT_KEY, "copies", TEXT_KEY
            )
            .filter(col("earliest") < col("rank"))
            .select(
                *TEXT_KEY, start.alias("start"), (start + col("length")).alias("end")
            )
        )
        deduplicated = corpus.without(
            spans, lambda text: np.arange(len(text)), min_length
        )
    return deduplicated.withColumnRenamed("n_units", "n_bytes")


def _find_shared_fragments(corpus: Corpus, window: int, folder: str) -> DataFrame:
    total_bytes = total(corpus.originals, "n_bytes")
    shared_anchors = find_shared_anchors(
        corpus.texts, partial(_window_anchors, window), total_bytes
    )
    return corpus.with_text(
        stored(corpus.originals.join(shared_anchors, "text_hash"), folder)
    ).mapInArrow(
        partial(_extract_fragments, window),
        "rank long, text_hash long, start long, anchor long, fragment binary",
    )


def _split_skewed_fragments(
    fragments: DataFrame, window: int, shard_bytes: int, folder: str
) -> DataFrame:
    """Split fragments into individual windows if their anchor would exceed the shard size."""
    skewed_anchors = stored(
        fragments.groupBy("anchor")
        .agg(
            (count_distinct(xxhash64("fragment")) * window > shard_bytes).alias(
                "crowded"
            )
        )
        .filter("crowded"),
        folder,
    )
    offsets = when(col("crowded"), sequence(lit(0), octet_length("fragment") - window))
    window_text = substring("fragment", col("offset") + 1, window)
    return (
        fragments.join(broadcast_if_small(skewed_anchors), "anchor", "left")
        .withColumn("offset", explode_outer(offsets))
        .select(
            *TEXT_KEY,
            (col("start") + coalesce("offset", lit(0))).alias("start"),
            when(col("crowded"), xxhash64(window_text))
            .otherwise(col("anchor"))
            .alias("anchor"),
            coalesce(window_text, "fragment").alias("fragment"),
        )
        .withColumn("fragment_hash", xxhash64("fragment"))
    )


def _index_fragments(
    fragments: DataFrame, window: int, shard_bytes: int, folder: str
) -> DataFrame:
    """Return repeated ``(offset, length)`` fragment spans and the ``earliest`` rank of each."""
    distinct_fragments = stored(
        fragments.groupBy(*_FRAGMENT_KEY, "fragment").agg(
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
            count("*").alias("copies"),
        ),
        folder,
    )
    n_shards = estimate_group_count(
        distinct_fragments,
        total(distinct_fragments, octet_length("fragment")),
        shard_bytes,
    )

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, window)

    sharded = distinct_fragments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards)).cast("int")
    )
    return group_round_robin(sharded, "shard").applyInArrow(
        find_repeats,
        "anchor long, fragment_hash long, copies long, offset long, length long, earliest long",
    )


def _window_anchors(window: int, text: bytes) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its n-grams of about half its length."""
    if len(text) < window:
        return np.empty(0, np.uint64)
    words_per_ngram = max(window // (2 * _WORD_BYTES), 1)
    overlapping_words = np.ndarray(
        len(text) - _WORD_BYTES + 1, "<u8", text, strides=(1,)
    ).copy()
    ngram_hashes = arrays.ngram_hashes(overlapping_words, words_per_ngram, _WORD_BYTES)
    return arrays.sliding_minimum(
        ngram_hashes, window - words_per_ngram * _WORD_BYTES + 1
    )


def _extract_fragments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        row_indices = []
        starts = []
        anchors = []
        fragments = []
        for row_index, text in enumerate(chunk["text"].to_pylist()):
            window_anchors = _window_anchors(window, text)
            run_starts = arrays.run_starts(window_anchors)
            run_ends = np.append(run_starts[1:], len(window_anchors))
            runs = np.column_stack(
                [run_starts, run_ends, window_anchors[run_starts].view(np.int64)]
            )
            shared_mask = is_shared(
                window_anchors[run_starts], chunk["shared"][row_index]
            )
            for run_start, run_end, anchor in runs[shared_mask].tolist():
                # Periodic text can keep the same anchor indefinitely, so split long runs.
                for start in range(run_start, run_end, window):
                    row_indices.append(row_index)
                    starts.append(start)
                    anchors.append(anchor)
                    fragments.append(
                        text[start : min(start + window, run_end) + window - 1]
                    )
        yield (
            chunk.select(TEXT_KEY)
            .take(pa.array(row_indices, pa.int64()))
            .append_column("start", pa.array(starts, pa.int64()))
            .append_column("anchor", pa.array(anchors, pa.int64()))
            .append_column("fragment", pa.array(fragments, pa.binary()))
        )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    content, lengths = arrays.concat_text_bytes(shard["fragment"].to_pylist())
    symbols = np.insert(
        content.astype(np.int16) + _FIRST_BYTE, np.cumsum(lengths), _SEPARATOR
    )
    symbols[-1] = _END
    suffix_array = build_suffix_array(symbols)
    interval_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], window) < window
    )

    min_ranks = np.repeat(shard["lowest"].to_numpy(), lengths + 1)[suffix_array]
    earliest_ranks = np.empty_like(min_ranks)
    earliest_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(min_ranks, interval_starts),
        arrays.run_lengths(interval_starts, len(symbols)),
    )

    fragment_offsets = arrays.lengths_to_offsets(lengths + 1)[:-1]
    n_windows = lengths - window + 1
    positions = arrays.concat_ranges(fragment_offsets, n_windows)
    row_indices = np.repeat(np.arange(len(shard)), n_windows)
    earliest_ranks = earliest_ranks[positions]
    run_starts = np.flatnonzero(
        arrays.change_mask(row_indices) | arrays.change_mask(earliest_ranks)
    )
    run_lengths = arrays.run_lengths(run_starts, len(positions))
    is_repeated = (
        earliest_ranks[run_starts]
        < shard["highest"].to_numpy()[row_indices[run_starts]]
    )
    run_starts = run_starts[is_repeated]
    run_lengths = run_lengths[is_repeated]
    return (
        shard.select([*_FRAGMENT_KEY, "copies"])
        .take(row_indices[run_starts])
        .append_column(
            "offset",
            pa.array(positions[run_starts] - fragment_offsets[row_indices[run_starts]]),
        )
        .append_column("length", pa.array(run_lengths + window - 1))
        .append_column("earliest", pa.array(earliest_ranks[run_starts]))
    )
