"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints are split into d + 3 blocks. Two fingerprints within Hamming distance d match on at
least three blocks, so they share a bucket keyed by those blocks. Only small buckets are compared
pairwise. Oversized buckets are split recursively in the same way on the bits not yet in their key,
so no pair is missed and no task is quadratic in the size of a duplicate cluster.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from loanbook.llm.documents import (
    DOC_KEY_COLUMNS,
    with_binary_text,
    drop_documents,
    with_text_hash,
    keep_documents,
)
from loanbook.llm.steps import salted_join, stored
from loanbook.scaling.components import connected_components
from loanbook.sources.folders import temporary_work_folder

_BITS = 64
_ALL_BITS = -1
_SEED = 42
_KEY_BLOCKS = 3
_BUCKET_KEY = ["free", "fixed"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)`` with the 64-bit SimHash of each row's shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the word shingles' XXH64 hashes, including duplicates. Text shorter than
    ``shingle_words`` words is a single shingle, and null or blank text has fingerprint 0.
    """
    return with_binary_text(with_text_hash(docs)).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    smallest ID in the group, or null if all its IDs are null), ``component_size`` and ``is_first``,
    which flags the document with that ID. Ties are broken by the smallest ``text_hash``, and
    duplicate rows get the same result. Null and blank texts form one group. Long texts are not
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    return group_fingerprints(
        stored(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_counts = stored(groups.groupBy(*DOC_KEY_COLUMNS, "is_first").count())
    is_duplicate = col("count") > 1
    unique_docs = drop_documents(
        docs, key_counts.filter(~col("is_first") | is_duplicate)
    )
    duplicate_keys = key_counts.filter(col("is_first") & is_duplicate)
    if duplicate_keys.isEmpty():
        return unique_docs
    row = struct("*")
    deduplicated = (
        keep_documents(docs, duplicate_keys)
        .select("doc_id", xxhash64("text").alias("text_hash"), row.alias("row"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 64
) -> DataFrame:
    """Group materialized fingerprints as in ``group_near_duplicates``.

    ``max_bucket`` affects performance only, not the result.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError("max_distance must lie between 0 and log2(max_bucket)")
    with temporary_work_folder(fingerprints.sparkSession, "simhash") as folder:
        sort_key = struct(col("doc_id").isNull().alias("no_id"), *DOC_KEY_COLUMNS)
        distinct_fingerprints = stored(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("copies")
            ),
            folder,
        )
        edges = _find_candidate_pairs(
            distinct_fingerprints.select("fingerprint"),
            max_distance,
            max_bucket,
            folder,
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = stored(distinct_fingerprints.join(components, "fingerprint"), folder)
        component_stats = members.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("component_size"),
            count("*").alias("members"),
        )
        connected = salted_join(
            members.drop("first"),
            stored(component_stats, folder),
            ["component"],
            "members",
            ["fingerprint"],
        )
        singletons = distinct_fingerprints.join(components, "fingerprint", "anti")
        singletons = singletons.withColumn("component_size", col("copies"))
        assignments = stored(
            singletons.unionByName(connected.select(*singletons.columns))
        )
    return salted_join(
        fingerprints, assignments, ["fingerprint"], "copies", DOC_KEY_COLUMNS
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("first") == sort_key).alias("is_first"),
    )


def _find_candidate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, folder: str
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct fingerprints within ``max_distance``; may repeat."""
    to_split = fingerprints.withColumn("free", lit(_ALL_BITS).cast("long"))
    masks, pair_dfs = [_ALL_BITS], []
    while masks:
        members = _assign_buckets(to_split, masks, max_distance)
        bucket_sizes = stored(
            members.groupBy(*_BUCKET_KEY).count().filter(col("count") > 1), folder
        )
        members = stored(
            salted_join(members, bucket_sizes, _BUCKET_KEY, "count", ["fingerprint"]),
            folder,
        )
        small_buckets = members.filter(col("count") <= max_bucket).select(
            *_BUCKET_KEY, "fingerprint"
        )
        distance = bit_count(col("a").bitwiseXOR(col("b")))
        pairs = small_buckets.toDF(*_BUCKET_KEY, "a").join(
            small_buckets.toDF(*_BUCKET_KEY, "b"), _BUCKET_KEY
        )
        pair_dfs.append(
            pairs.filter((col("a") < col("b")) & (distance <= max_distance))
        )
        to_split = members.filter(col("count") > max_bucket)
        # Safe to collect: the mask count is bounded by the depth and distance, not the row count.
        masks = [mask for (mask,) in to_split.select("free").distinct().collect()]
    return reduce(DataFrame.union, pair_dfs).select("a", "b")


def _assign_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per submask of its ``free`` bits."""
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{n}L' for n in _generate_submasks(mask, max_distance))})"
        for mask in masks
    )
    free_mask = explode(expr(f"map({map_entries})[free]")).alias("free")
    fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("free"))
    bucketed = members.select("fingerprint", free_mask).withColumn("fixed", fixed_bits)
    # Different masks can produce the same submask, so deduplicate the members of each bucket.
    return bucketed.distinct() if len(masks) > 1 else bucketed


def _generate_submasks(mask: int, max_distance: int) -> list[int]:
    """Return signed submasks such that any ``max_distance`` bits of ``mask`` fall within one."""
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -(1 << (_BITS - 1))]
    set_bits = [value for value in bit_values if mask & value]
    n_blocks = min(max_distance + _KEY_BLOCKS, len(set_bits))
    blocks = [sum(set_bits[i::n_blocks]) for i in range(n_blocks)]
    return [sum(combination) for combination in combinations(blocks, max_distance)]


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.select(list(DOC_KEY_COLUMNS)).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
