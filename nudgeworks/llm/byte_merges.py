"""Byte pair encoding (BPE) of pre-tokenized pieces of text, using a vocabulary's merge ranks.

A piece found in the vocabulary is encoded as a single token. Any other piece is split into bytes, and the adjacent pair
with the lowest rank is merged repeatedly, leftmost first on ties, until no pair forms a token.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nudgeworks.functions.arrow import from_matrix
from nudgeworks.llm.arrays import mix64
from nudgeworks.llm.columns import concat_bytes

# Pieces up to this many bytes use the vectorized matrix path, whose running time is quadratic in the piece length.
_MAX_MATRIX_PIECE_BYTES = 48
_NO_TOKEN = np.iinfo(np.int32).max


class Vocabulary:
    """A byte-level BPE vocabulary whose ranks are also token ids. ``tokens`` maps each id to its bytes, or null."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Store pairs sorted by hash, and index the offset of the first pair for each hash prefix.
        self._shift = np.uint64(62 - len(merges).bit_length())
        hashes = mix64(np.array(list(merges), np.int64))
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(np.iinfo(np.uint64).max))
        self._merged = np.append(
            np.array(list(merges.values()))[order], _NO_TOKEN
        ).astype(np.int32)
        bucket_starts = (
            np.arange(1 << 64 - int(self._shift), dtype=np.uint64) << self._shift
        )
        self._first_places = np.searchsorted(self._hashes, bucket_starts).astype(
            np.int32
        )
        self._merged_bytes = self._merge_of(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece of bytes as a list of token ids. Pieces must be non-empty."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        data = concat_bytes(pieces)
        starts = np.cumsum(lengths) - lengths
        lengths[exact_ids != _NO_TOKEN] = 0

        encoded_rows = [
            np.flatnonzero(exact_ids != _NO_TOKEN),
            np.flatnonzero(lengths > _MAX_MATRIX_PIECE_BYTES),
        ]
        long_encodings = [
            self._encode_long(pieces[row].as_py()) for row in encoded_rows[1]
        ]
        encodings = [
            from_matrix(exact_ids[encoded_rows[0], None]),
            pa.array(long_encodings, pa.list_(pa.int32())),
        ]

        # Each merge shortens a piece by one part, so it is then batched with the pieces that start at that length.
        max_len = int(lengths[lengths <= _MAX_MATRIX_PIECE_BYTES].max(initial=1))
        rows = lengths[:0]
        parts = np.zeros((0, max_len), np.int32)
        merges = np.zeros((0, max_len - 1), np.int32)
        for n_parts in range(max_len, 1, -1):
            new_rows = np.flatnonzero(lengths == n_parts)
            raw = data[starts[new_rows, None] + np.arange(n_parts)]
            rows = np.append(rows, new_rows)
            parts = np.vstack([parts, self._byte_ids[raw]])
            merges = np.vstack([merges, self._merged_bytes[raw[:, :-1], raw[:, 1:]]])
            pos = merges.argmin(axis=1)
            can_merge = merges[np.arange(len(pos)), pos] != _NO_TOKEN
            encoded_rows.append(rows[~can_merge])
            encodings.append(from_matrix(parts[~can_merge]))
            rows, (parts, merges) = rows[can_merge], self._merge_at(
                parts[can_merge], merges[can_merge], pos[can_merge]
            )
        return pa.concat_arrays(encodings).take(
            np.argsort(np.concatenate(encoded_rows))
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged id of each pair of ids. The hash is collision-free, so comparing hashes is enough."""
        hashes = mix64(left.astype(np.int64) << 32 | right)
        offsets = self._first_places.take((hashes >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._hashes.take(offsets) < hashes)
        while len(pending):
            offsets[pending] += 1
            pending = pending[self._hashes.take(offsets[pending]) < hashes[pending]]
        return np.where(
            self._hashes.take(offsets) == hashes, self._merged.take(offsets), _NO_TOKEN
        )

    def _merge_at(
        self, parts: np.ndarray, merges: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's part at ``pos`` with the next one, and update the ranks of the neighbouring pairs."""
        rows = np.arange(len(pos))
        is_before = np.arange(merges.shape[1]) < pos[:, None]
        parts = np.where(is_before, parts[:, :-1], parts[:, 1:])
        parts[rows, pos] = merges[rows, pos]
        merges = np.where(is_before[:, :-1], merges[:, :-1], merges[:, 1:])
        for left in (pos - 1, pos):
            valid = rows[(left >= 0) & (left < merges.shape[1])]
            merges[valid, left[valid]] = self._merge_of(
                parts[valid, left[valid]], parts[valid, left[valid] + 1]
            )
        return parts, merges

    def _encode_long(self, piece: bytes) -> list[int]:
        """Encode a single piece using a min-heap of candidate merges."""
        ranks, size = self.ranks, len(piece)
        # Parts are indexed by start offset. ``ends`` is 0 for a part that was merged into its predecessor.
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        pairs = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := ranks.get(piece[i : i + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := ranks.get(piece[previous[start] : end])) is not None:
                heapq.heappush(pairs, (rank, previous[start], end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
