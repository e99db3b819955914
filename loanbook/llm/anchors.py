"""Minimizer-based prefilter for spans that may also occur in another text, with no false negatives.

A window's anchor (its minimizer) is the smallest hash of the shorter n-grams inside it. Identical
windows have the same anchor and adjacent windows usually share one, so comparing anchors shuffles
only a small fraction of the data. A window whose anchor is unique to its text cannot occur in
another text. Hash collisions only add false positives, which the caller removes by exact matching.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, flatten

from loanbook.llm.arrays import (
    to_list_array,
    run_lengths,
    run_starts,
    mix64,
    iter_text_chunks,
)
from loanbook.llm.steps import group_round_robin, estimate_group_count

_CHUNK_BYTES = 8 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20


def find_shared_anchors(
    texts: DataFrame, window_anchors: Callable[[bytes], np.ndarray], text_bytes: int
) -> DataFrame:
    """Return ``(text_hash, shared)``: per text, the 32-bit keys of anchors also in another text.

    ``texts`` has ``text_hash`` and a binary ``text`` column totalling ``text_bytes``. Anchors are
    shuffled as arrays, one per hash bucket and input chunk, and the number of buckets scales with
    the corpus size.
    """
    buckets = estimate_group_count(texts, text_bytes, _TEXT_BYTES_PER_BUCKET)
    bucketed_anchors = texts.select("text_hash", "text").mapInArrow(
        partial(_bucket_anchors, window_anchors, buckets),
        "bucket int, keys array<int>, owners array<long>",
    )
    return (
        group_round_robin(bucketed_anchors, "bucket")
        .applyInArrow(_find_shared_keys, "text_hash long, shared array<int>")
        .groupBy("text_hash")
        .agg(flatten(collect_set("shared")).alias("shared"))
    )


def is_shared(anchors: np.ndarray, shared_keys: pa.ListScalar) -> np.ndarray:
    """Return a mask of a text's anchors that are in its nullable list from ``find_shared_anchors``."""
    if not shared_keys.is_valid:
        return np.zeros(len(anchors), bool)
    sorted_shared = np.sort(shared_keys.values.to_numpy())
    keys = mix64(anchors).astype(np.int32)
    return sorted_shared.take(np.searchsorted(sorted_shared, keys), mode="clip") == keys


def _bucket_anchors(
    window_anchors: Callable[[bytes], np.ndarray],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        texts = dict(
            zip(chunk["text_hash"].to_pylist(), chunk["text"].to_pylist(), strict=True)
        )
        anchors_per_text = [
            _distinct_anchors(window_anchors(text)) for text in texts.values()
        ]
        text_hashes = np.repeat(
            np.array(list(texts), np.int64), list(map(len, anchors_per_text))
        )
        anchors = mix64(np.concatenate(anchors_per_text))
        salt = _redistributable_mask(anchors) * (min(texts) % buckets)
        bucket_ids = ((anchors >> 32).astype(np.int64) + salt) % buckets
        order = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[order])
        sizes = run_lengths(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "keys": to_list_array(anchors[order].astype(np.int32), sizes),
                "owners": to_list_array(text_hashes[order], sizes),
            }
        )


def _distinct_anchors(anchors: np.ndarray) -> np.ndarray:
    sorted_anchors = np.sort(anchors[run_starts(anchors)])
    return sorted_anchors[run_starts(sorted_anchors)]


def _redistributable_mask(anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the chunk entries that can be salted to reduce skew from hot anchors.

    Two occurrences stay in the anchor's original bucket, so it is still detected as shared there.
    The rest are salted only if there are at least two, so it is also detected in their new bucket.
    """
    order = np.argsort(anchors)
    starts = run_starts(anchors[order])
    sizes = run_lengths(starts, len(order))
    rank_in_group = np.arange(len(order)) - np.repeat(starts, sizes)
    can_salt = np.empty(len(order), bool)
    can_salt[order] = (rank_in_group >= 2) & np.repeat(sizes >= 4, sizes)
    return can_salt


def _find_shared_keys(bucket: pa.Table) -> pa.Table:
    keys = bucket["keys"].combine_chunks().flatten().to_numpy()
    text_hashes = bucket["owners"].combine_chunks().flatten().to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    text_hashes = text_hashes[order]
    starts = run_starts(keys)
    in_multiple_texts = np.minimum.reduceat(text_hashes, starts) != np.maximum.reduceat(
        text_hashes, starts
    )
    shared_mask = np.repeat(in_multiple_texts, run_lengths(starts, len(keys)))
    return (
        pa.table({"text_hash": text_hashes[shared_mask], "key": keys[shared_mask]})
        .group_by("text_hash", use_threads=False)
        .aggregate([("key", "distinct")])
        .rename_columns({"key_distinct": "shared"})
    )
