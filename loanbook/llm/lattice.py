"""SentencePiece vocabulary, prefix trie and segmentation lattice for a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loanbook.llm import arrays

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_LOSSLESS_PROBE = "  A\t\N{LATIN SMALL LIGATURE FI}  \N{SNOWMAN WITHOUT SNOW}\n "


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece vocabulary. ``spellings`` maps ids to bytes, ``pieces`` holds the regular piece
    ids and ``byte_pieces`` the byte fallback ids. ``prefix`` is prepended to every text.
    """

    spellings: pa.BinaryArray
    log_weights: np.ndarray
    pieces: np.ndarray
    byte_pieces: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a model that has byte fallback and does not normalize its input.

        Unigram model scores are log-probabilities. A BPE model has only merge ranks, which follow
        frequency, so its pieces are weighted by Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{code:02X}>") for code in range(256)]
        )
        round_tripped = model.decode(model.encode(_LOSSLESS_PROBE))
        if model.unk_id() in byte_pieces or round_tripped != _LOSSLESS_PROBE:
            raise ValueError(
                "the model must have byte fallback and leave its input unchanged"
            )

        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        id_to_bytes = {
            piece: bytes([code]) for code, piece in enumerate(byte_pieces.tolist())
        }
        id_to_bytes |= {
            p: model.id_to_piece(p).replace(_SPACE_MARK, " ").encode() for p in pieces
        }
        scores = np.array([model.get_score(piece) for piece in pieces])
        if (scores == scores.round()).all():
            inverse_ranks = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        log_weights = np.full(len(ids), scores.min())
        log_weights[pieces] = scores
        prefix = b"".join(id_to_bytes[piece] for piece in model.encode("a"))[:-1]
        token_bytes = pa.array(
            [id_to_bytes.get(piece, b"") for piece in ids], pa.binary()
        )
        return cls(token_bytes, log_weights, np.array(pieces), byte_pieces, prefix)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes and strip the prefix. Control ids produce no output."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.spellings.take(ids.values)
        )
        texts = pc.binary_join(token_bytes, pa.scalar(b""))
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)


class Trie:
    """Trie of pieces as a byte transition table. State 0 is the dead state and 1 is the root."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = vocabulary.spellings.take(vocabulary.pieces).to_pylist()
        prefixes = sorted(
            {text[:size] for text in token_bytes for size in range(len(text) + 1)}
        )
        state_ids = {
            prefix: state_id for state_id, prefix in enumerate(prefixes, start=1)
        }
        self.next_state = np.zeros(
            (len(state_ids) + 1, 256), np.min_scalar_type(len(state_ids))
        )
        self.joins = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self.next_state[state_ids[prefix[:-1]], prefix[-1]] = state_ids[prefix]
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.piece = np.full(len(state_ids) + 1, -1, np.int32)
        self.piece[[state_ids[text] for text in token_bytes]] = vocabulary.pieces
        self.vocabulary = vocabulary

    def matches(
        self, content: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(start, piece, length)`` of all matches, sorted by start, then longest first."""
        starts = np.arange(len(content))
        states = 1
        results = []
        unmatched = np.ones(len(content), bool)
        while len(starts):
            length = len(results) + 1
            states = self.next_state[states, content[starts + length - 1]]
            matched = np.flatnonzero(self.piece[states] >= 0)
            unmatched[starts[matched]] = False
            results.append(
                (
                    starts[matched],
                    self.piece[states[matched]],
                    np.full(len(matched), length),
                )
            )
            active = np.flatnonzero((states > 0) & (remaining_bytes[starts] > length))
            starts, states = starts[active], states[active]
        starts = np.flatnonzero(unmatched)
        results.append(
            (starts, self.vocabulary.byte_pieces[content[starts]], np.ones_like(starts))
        )
        columns = [
            np.concatenate(chunks, dtype=np.int32) for chunks in zip(*reversed(results))
        ]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)


class Lattice:
    """Segmentation lattice over concatenated texts, with an edge per piece match at each byte.

    If no piece contains a pair of adjacent bytes, every segmentation has a boundary between them.
    The segments between boundaries (roughly words) are independent, and identical segments share
    their edges. ``log_chance`` is the log-probability of taking an edge given its start position,
    where a segmentation's probability is proportional to the product of its piece weights raised
    to the power ``alpha``.
    """

    def __init__(self, trie: Trie, texts: Sequence[bytes], alpha: float):
        content, lengths = arrays.concat_text_bytes(texts)
        self.text_offsets = arrays.lengths_to_offsets(lengths)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~trie.joins[content[:-1], content[1:]]
        is_boundary[self.text_offsets] = True
        self._boundary = is_boundary
        offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words = words.dictionary_encode()
        unique_content, unique_lengths = arrays.concat_text_bytes(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        unique_offsets = arrays.lengths_to_offsets(unique_lengths)
        remaining_bytes = np.repeat(unique_offsets[1:], unique_lengths) - np.arange(
            len(unique_content)
        )
        sources, self.piece, self.length = trie.matches(unique_content, remaining_bytes)
        self._first_edge = arrays.lengths_to_offsets(np.bincount(sources))
        self._node_at = arrays.concat_ranges(
            unique_offsets[words.indices.to_numpy()], np.diff(offsets)
        )
        self._weigh_edges(
            alpha * trie.vocabulary.log_weights[self.piece], sources, remaining_bytes
        )

    def edges_at(self, position: int) -> range:
        node = self._node_at[position]
        return range(self._first_edge[node], self._first_edge[node + 1])

    def walk(self, resume_at: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample a path from ``resume_at`` to the end of each text and return its edges.

        Each random draw depends only on the text's seed and the position within the text.
        """
        starts = self.text_offsets[:-1]
        ends = self.text_offsets[1:]
        counters = np.repeat(
            seeds - starts.astype(np.uint64) * arrays.GOLDEN_GAMMA, ends - starts
        )
        is_start = self._boundary[:-1].copy()
        is_start[arrays.concat_ranges(starts, resume_at - starts)] = False
        is_start[resume_at[resume_at < ends]] = True

        sampled_edges = np.full(len(is_start), -1, np.int32)
        cursors = np.flatnonzero(is_start)
        while len(cursors):
            random_bits = arrays.mix64(
                counters[cursors] + cursors.view(np.uint64) * arrays.GOLDEN_GAMMA
            )
            draws = (random_bits >> 11) / 2**53
            edges = self._first_edge[self._node_at[cursors]]
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._cumulative[edges[pending]]]
            sampled_edges[cursors] = edges
            cursors = cursors + self.length[edges]
            cursors = cursors[~self._boundary[cursors]]
        positions = np.flatnonzero(sampled_edges >= 0)
        return np.split(sampled_edges[positions], np.searchsorted(positions, ends[:-1]))

    def _weigh_edges(
        self, log_weights: np.ndarray, sources: np.ndarray, remaining_bytes: np.ndarray
    ) -> None:
        """Compute edge probabilities with a backward pass, vectorized over all words."""
        degrees = np.diff(self._first_edge)
        targets = np.where(
            self.length < remaining_bytes[sources],
            sources + self.length,
            len(remaining_bytes),
        )
        log_beta = np.zeros(len(remaining_bytes) + 1)
        frontier = np.flatnonzero(remaining_bytes == 1)
        while len(frontier):
            edges = arrays.concat_ranges(self._first_edge[frontier], degrees[frontier])
            edge_scores = log_weights[edges] + log_beta[targets[edges]]
            log_beta[frontier] = np.logaddexp.reduceat(
                edge_scores, arrays.lengths_to_offsets(degrees[frontier])[:-1]
            )
            frontier = (
                frontier[remaining_bytes[frontier - 1] > remaining_bytes[frontier]] - 1
            )
        self.log_chance = np.minimum(
            log_weights + log_beta[targets] - log_beta[sources], 0.0
        )

        self._cumulative = np.exp(self.log_chance)
        for offset in range(1, degrees.max(initial=0)):
            edges = self._first_edge[:-1][degrees > offset] + offset
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self._first_edge[1:] - 1] = 1.0
