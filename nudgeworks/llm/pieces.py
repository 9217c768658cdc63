"""Pre-tokenization for byte-level BPE, on whole texts or overlapping chunks.

A piece is a match of ``SPLIT_PATTERN``, and BPE encodes each piece independently. All offsets are in characters.
"""

from collections.abc import Sequence

import numpy as np
import regex

from nudgeworks.llm.columns import classify_code_points, code_points

# The split pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECE = regex.compile(SPLIT_PATTERN)
_CLASS = regex.compile(r"(\s)|(\p{L})|(\p{N})|()")
_WHITESPACE = 1
# A chunk boundary can truncate the last piece or split a contraction into the last two pieces.
_N_UNSTABLE_PIECES = 2


def piece_starts(texts: Sequence[str]) -> np.ndarray:
    """Return the start offset of each piece, relative to the concatenated texts.

    This is a vectorized implementation of ``SPLIT_PATTERN``. A piece is a run of letters, digits, whitespace or other
    characters. The last whitespace character before another run is split off, and joins that run if it is a space.
    """
    points = code_points("".join(texts))
    classes = classify_code_points(
        points, lambda character: _CLASS.match(character).lastindex, np.uint8
    )
    is_text_start = np.zeros(len(points) + 3, bool)
    is_text_start[np.cumsum([0, *map(len, texts)])] = True

    is_piece_start = is_text_start.copy()
    interior = slice(1, max(len(points), 1))
    is_whitespace_end = (
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_text_start[interior]
    )
    is_piece_start[interior] |= (classes[1:] != classes[:-1]) & (
        points[:-1] != ord(" ")
    )
    is_piece_start[: len(is_whitespace_end)] |= is_whitespace_end

    apostrophes = np.flatnonzero(points == ord("'"))
    for contraction in _CONTRACTIONS:
        matches = apostrophes[is_piece_start[apostrophes]]
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_piece_start[: len(points)])


def scan_chunk(chunk: str, chunk_offset: int) -> np.ndarray:
    """Return a chunk's piece starts shifted by ``chunk_offset``, excluding any the chunk's end may have affected."""
    starts = piece_starts([chunk])
    return (
        chunk_offset + starts[: max(len(starts) - _N_UNSTABLE_PIECES, 0) + 1]
    ).astype(np.int32)


def merge_chunk_starts(text: str, chunk_starts: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the results of ``scan_chunk`` into the piece start offsets of the full text.

    A chunk's offsets are valid from the first one it shares with the pieces merged so far. If a piece is longer than
    the overlap, there is no shared offset and the gap is rescanned here. Text after the last chunk's offsets is also
    scanned here.
    """
    parts, position = [], 0
    for starts in chunk_starts:
        while (
            position < starts[-1]
            and starts[np.searchsorted(starts, position)] != position
        ):
            parts.append([position])
            position = _PIECE.match(text, position).end()
        if position < starts[-1]:
            parts.append(starts[np.searchsorted(starts, position) : -1])
            position = int(starts[-1])
    return np.concatenate([*parts, position + piece_starts([text[position:]])])
