"""Shared logic for byte- and word-level deduplication: exact duplicates and span removal."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    sha2,
    unhex,
)

from loanbook.llm.arrays import to_list_array, iter_text_chunks, find_true_runs
from loanbook.llm.documents import with_binary_text, with_text_hash
from loanbook.llm.steps import salted_join, stored

# A document's rank is its id, with null ids sorted last.
TEXT_KEY = ["rank", "text_hash"]

_MAX_RANK = 2**63 - 1
_END_OF_TEXT = 2**31 - 1
_CHUNK_BYTES = 4 << 20
_SPAN_REMOVAL_SCHEMA = (
    "doc_id long, n_units long, removed array<struct<start:long,end:long>>, kept binary"
)


@dataclass(frozen=True)
class Corpus:
    """Documents with exact duplicates separated out, so each distinct text is searched only once.

    ``texts`` contains every row. ``originals`` lists each distinct text under its lowest rank, with
    its ``n_bytes``, and ``later_copies`` lists it under every higher rank.
    """

    texts: DataFrame
    originals: DataFrame
    later_copies: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, folder: str) -> Self:
        rank = coalesce("doc_id", lit(_MAX_RANK))
        texts = with_binary_text(with_text_hash(docs)).withColumn("rank", rank)
        digest = unhex(sha2("text", 256))
        n_bytes = octet_length("text")
        digests = stored(
            texts.select(*TEXT_KEY, digest.alias("digest"), n_bytes.alias("n_bytes")),
            folder,
        )
        originals = stored(
            digests.groupBy("digest", "text_hash", "n_bytes").agg(
                F.min("rank").alias("rank"), count("*").alias("copies")
            ),
            folder,
        )
        min_ranks = originals.select("digest", "copies", col("rank").alias("lowest"))
        duplicates = salted_join(
            digests, min_ranks.filter("copies > 1"), ["digest"], "copies", ["rank"]
        )
        duplicates = (
            duplicates.filter(col("rank") > col("lowest")).select(*TEXT_KEY).distinct()
        )
        return cls(texts, originals.select(*TEXT_KEY, "n_bytes"), duplicates)

    def with_text(self, df: DataFrame) -> DataFrame:
        """Add the document text to each row of ``df`` by joining on ``TEXT_KEY``."""
        return self.texts.drop("doc_id").dropDuplicates(TEXT_KEY).join(df, TEXT_KEY)

    def without(
        self, spans: DataFrame, unit_starts: Callable[[bytes], np.ndarray], window: int
    ) -> DataFrame:
        """Remove ``spans`` from the texts, returning ``(doc_id, n_units, removed, kept)`` per row.

        ``spans`` has ``TEXT_KEY`` and a half-open range ``start``, ``end`` of units; ranges may
        overlap. ``unit_starts`` returns the byte offset of each unit. A later copy of at least
        ``window`` units has all its units removed. ``removed`` lists the merged ranges and ``kept``
        is the remaining text as binary.
        """
        full_spans = self.later_copies.withColumns(
            {"start": lit(0), "end": lit(_END_OF_TEXT)}
        )
        bounds = array(col("start").cast("int"), col("end").cast("int"))
        bounds_by_text = (
            spans.select(*full_spans.columns)
            .unionByName(full_spans)
            .groupBy(*TEXT_KEY)
            .agg(flatten(collect_list(bounds)).alias("bounds"))
        )
        return (
            self.texts.join(stored(bounds_by_text), TEXT_KEY, "left")
            .select("doc_id", "text", "bounds")
            .mapInArrow(
                partial(_remove_spans, unit_starts, window), _SPAN_REMOVAL_SCHEMA
            )
        )


def total_span_length(spans: Column | str) -> Column:
    """Return the total number of units in an array of disjoint half-open ranges."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _remove_spans(
    unit_starts: Callable[[bytes], np.ndarray],
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        unit_counts = []
        removed_spans = []
        kept_texts = []
        for text, bounds in zip(
            chunk["text"].to_pylist(), chunk["bounds"], strict=True
        ):
            starts = unit_starts(text)
            removal_mask = np.zeros(len(starts), bool)
            if bounds.is_valid and len(starts) >= window:
                for start, end in bounds.values.to_numpy().reshape(-1, 2).tolist():
                    removal_mask[start:end] = True
            runs = find_true_runs(removal_mask)
            offsets = [
                0,
                *np.append(starts, len(text))[runs.ravel()].tolist(),
                len(text),
            ]
            unit_counts.append(len(starts))
            removed_spans.append(runs)
            kept_texts.append(
                b"".join(
                    text[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
                )
            )
        spans = pa.StructArray.from_arrays(
            list(np.concatenate(removed_spans).T), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_units": pa.array(unit_counts, pa.int64()),
                "removed": to_list_array(spans, list(map(len, removed_spans))),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )
