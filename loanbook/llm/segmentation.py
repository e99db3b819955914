"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k yields k
samples without replacement (Kool, van Hoof and Welling, 2019). There are too many segmentations to
enumerate, so A* search generates the noise top-down (Maddison, Tarlow and Minka, 2014). The maximum
perturbed score of a set of paths is itself Gumbel-distributed, with the set's log-probability as
its location, which makes it an exact heuristic.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from loanbook.llm.arrays import to_list_array, iter_text_chunks
from loanbook.llm.documents import with_binary_text, with_text_hash
from loanbook.llm.lattice import Lattice, Trie, Vocabulary

# A lattice uses roughly 100x the memory of its input text.
_CHUNK_BYTES = 512 << 10
_SAMPLES_SCHEMA = (
    "doc_id long, sample_no int, ids array<int>, log_probability double, log_inclusion double, "
    "round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each text, or all of them if it has fewer.

    Returns one row per input row and sample: ``doc_id``, ``sample_no`` (zero-based, in sampling
    order), ``ids``, ``log_probability``, ``log_inclusion`` and ``round_trip``, which is true if the
    token IDs decode to the original text. Weighting each sample by its probability divided by its
    inclusion probability gives unbiased estimates. A smaller ``alpha`` gives more diverse samples.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so duplicate rows and task
    retries produce the same result. ``doc_id`` may be null. Null or empty text yields one sample
    with no tokens. Long texts are not truncated. Other columns are ignored, and empty input returns
    an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    row_seed = xxhash64(lit(seed), "doc_id", "text_hash").alias("seed")
    return (
        with_binary_text(with_text_hash(docs))
        .select("doc_id", "text", row_seed)
        .mapInArrow(
            partial(_sample_batches, Vocabulary.load(model_file), samples, alpha),
            _SAMPLES_SCHEMA,
        )
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token IDs to text. Null returns null; out-of-vocabulary IDs raise."""
    vocabulary = Vocabulary.load(model_file)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), vocabulary.decode(id_lists), None)

    return decode(ids).cast("string")


@dataclass(order=True)
class _Branch:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """A* search state for one text. The frontier partitions the unsampled paths into branches, and
    each branch's cost is the negative of its maximum perturbed score."""

    def __init__(self, lattice: Lattice, row_index: int, seed: int, samples: int):
        self._lattice, self._samples = lattice, samples
        self._start, self._end = lattice.text_offsets[row_index : row_index + 2]
        self.random = np.random.default_rng(seed)
        root = _Branch(-self.random.gumbel(), np.empty(0, np.int32), ())
        self._frontier = [root] if self._start < self._end else []
        self._opened: _Branch | None = None
        self.paths = [] if self._frontier else [root.prefix]

    def open_best(self) -> int:
        """Pop the lowest-cost branch, sample its next edge, and return the edge's end position.

        The argmax of the perturbed scores is independent of their maximum, so the rest of the path
        is an ordinary random walk, which the lattice vectorizes across all texts.
        """
        self._opened = branch = (
            heapq.heappop(self._frontier) if self._frontier else None
        )
        if branch is None:
            return self._end
        position = self._start + self._lattice.length[branch.prefix].sum()
        edges = [
            edge
            for edge in self._lattice.edges_at(position)
            if edge not in branch.barred
        ]
        perturbed_scores = self._lattice.log_chance[edges] + self.random.gumbel(
            size=len(edges)
        )
        edge = edges.pop(perturbed_scores.argmax())
        self._step, self._log_others = edge, np.logaddexp.reduce(
            self._lattice.log_chance[edges]
        )
        return position + self._lattice.length[edge]

    def close(self, suffix: np.ndarray) -> None:
        """Record the sampled path and partition the branch's other paths by where they diverge."""
        if (branch := self._opened) is None:
            return
        path = np.concatenate([branch.prefix, [self._step], suffix], dtype=np.int32)
        self.paths.append(path)
        edge_log_probs = self._lattice.log_chance[path]
        prefix_len = len(branch.prefix)
        with np.errstate(divide="ignore"):
            diverge_log_probs = np.log(-np.expm1(edge_log_probs[prefix_len:]))
        diverge_log_probs[0] = self._log_others
        gumbel_noise = -np.log(self.random.standard_exponential(len(diverge_log_probs)))
        scores = (
            (edge_log_probs.cumsum() - edge_log_probs)[prefix_len:]
            + diverge_log_probs
            + gumbel_noise
        )
        # At most this many more branches can be expanded or determine the threshold.
        for _ in range(self._samples - len(self.paths) + 1):
            best_index = scores.argmax()
            if scores[best_index] == -np.inf:
                break
            excluded_edges = (
                path[prefix_len + best_index],
                *(() if best_index else branch.barred),
            )
            truncated_cost = np.logaddexp(branch.cost, -scores[best_index])
            heapq.heappush(
                self._frontier,
                _Branch(
                    truncated_cost, path[: prefix_len + best_index], excluded_edges
                ),
            )
            scores[best_index] = -np.inf

    def threshold(self) -> float:
        """Return the maximum perturbed score among the unsampled paths."""
        return -self._frontier[0].cost if self._frontier else -np.inf


def _sample_batches(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trie = None
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        trie = trie or Trie(vocabulary)
        texts = [
            text and vocabulary.prefix + text for text in chunk["text"].to_pylist()
        ]
        yield _sample_chunk(chunk, Lattice(trie, texts, alpha), vocabulary, samples)


def _sample_chunk(
    chunk: pa.RecordBatch, lattice: Lattice, vocabulary: Vocabulary, samples: int
) -> pa.RecordBatch:
    seeds = chunk["seed"].to_numpy().view(np.uint64).tolist()
    searches = [
        _AStarSearch(lattice, row_index, seed, samples)
        for row_index, seed in enumerate(seeds)
    ]
    for _ in range(samples):
        start_positions = np.array([search.open_best() for search in searches])
        walk_seeds = [search.random.bit_generator.random_raw() for search in searches]
        for search, suffix in zip(
            searches, lattice.walk(start_positions, np.array(walk_seeds, np.uint64))
        ):
            search.close(suffix)

    paths = [path for search in searches for path in search.paths]
    sample_counts = [len(search.paths) for search in searches]
    row_indices = np.repeat(np.arange(len(chunk)), sample_counts)
    ids = to_list_array(lattice.piece[np.concatenate(paths)], list(map(len, paths)))
    log_probability = np.array([lattice.log_chance[path].sum() for path in paths])
    thresholds = np.array([search.threshold() for search in searches])[row_indices]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "sample_no": pa.array(
                [n for count in sample_counts for n in range(count)], pa.int32()
            ),
            "ids": ids,
            "log_probability": log_probability,
            "log_inclusion": _gumbel_log_survival(log_probability - thresholds),
            "round_trip": pc.equal(
                vocabulary.decode(ids), chunk["text"].take(row_indices)
            ),
        }
    )


def _gumbel_log_survival(margins: np.ndarray) -> np.ndarray:
    """Return log P(margin + Gumbel > 0), approximated by the margin when it is very negative."""
    return np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
    )
