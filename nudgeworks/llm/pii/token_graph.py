"""Build the token graph for a skip-chain CRF: token nodes, their features, and the edges between them.

Only tokens containing an uppercase letter, a digit or an at sign are PII candidates. All other tokens are always
labelled "none", so they need no node and contribute only as context features. *Chain* edges connect adjacent nodes.
*Skip* edges connect each node to the next similar node in the same document, at any distance, so repeated mentions
form a path rather than a clique.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from nudgeworks.llm.arrays import concat_ranges
from nudgeworks.llm.columns import classify_code_points, code_points
from nudgeworks.llm.pii.patterns import KINDS, Span, extract_digits
from nudgeworks.llm.pii.random_field import Graph

LABELS = ("none", *KINDS)

_SEPARATORS = "\"'`’,;:=<>[]{}|!?*#$&"
_TRAILING_PUNCTUATION = ".)-/%"
_SEPARATOR, _PLAIN, _MARKED = range(3)
_NUMBER_SUFFIX_DIGITS = 7
_REPEATS = re.compile(r"([Xx])\1+|(d{5})d+")


@dataclass(frozen=True)
class TokenGraph:
    """A graph with node ``starts`` and ``ends`` and document ``offsets``, all relative to the concatenated texts."""

    graph: Graph
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's label id: the kind of an overlapping span in its document, or 0 if there is none."""
        return _spans_to_labels(self.starts, self.ends, self.offsets, spans)


def build_token_graph(
    texts: Sequence[str],
    pattern_spans: Sequence[Sequence[Span]],
    get_feature_id: Callable[[str], int],
) -> TokenGraph:
    """Build the token graph from texts and their pattern matches. ``get_feature_id`` maps feature names to ids."""
    joined = "\n".join(texts) + "\n"
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    char_classes = classify_code_points(code_points(joined), _character_class, np.uint8)
    boundaries = np.flatnonzero(np.diff(char_classes != _SEPARATOR, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    token_docs = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    nodes = np.unique(
        np.searchsorted(starts, np.flatnonzero(char_classes == _MARKED), side="right")
        - 1
    )

    def get_tokens_at(shift: int) -> tuple[list[str], np.ndarray]:
        """Return the distinct tokens ``shift`` positions from the nodes, and each node's index into that list.

        Positions outside the node's document map to "".
        """
        positions = (nodes + shift).clip(0, len(starts) - 1)
        stops = np.where(
            (positions == nodes + shift) & (token_docs[positions] == token_docs[nodes]),
            ends[positions],
            starts[positions],
        )
        token_to_index = {}
        indices = [
            token_to_index.setdefault(joined[start:stop], len(token_to_index))
            for start, stop in zip(
                starts[positions].tolist(), stops.tolist(), strict=True
            )
        ]
        return list(token_to_index), np.array(indices, np.int64)

    def encode_features(
        words: Sequence[str],
        indices: np.ndarray,
        extract_features: Callable[[str], tuple[str, ...]],
    ) -> np.ndarray:
        feature_ids = [
            get_feature_id(feature)
            for word in words
            for feature in extract_features(word)
        ]
        return np.array(feature_ids, np.int64).reshape(
            len(words), len(extract_features(""))
        )[indices]

    tokens, indices = get_tokens_at(0)
    words = [token.rstrip(_TRAILING_PUNCTUATION) for token in tokens]
    node_ends = (
        starts[nodes] + np.array([len(word) for word in words], np.int64)[indices]
    )
    features = [
        encode_features(words, indices, _token_features),
        encode_features(
            *get_tokens_at(-1),
            lambda token: (
                f"after:{token.lower()}",
                f"after shape:{_word_shape(token)}",
            ),
        ),
        encode_features(
            *get_tokens_at(-2), lambda token: (f"two after:{token.lower()}",)
        ),
        encode_features(
            *get_tokens_at(1), lambda token: (f"before shape:{_word_shape(token)}",)
        ),
        encode_features(
            LABELS,
            _spans_to_labels(starts[nodes], node_ends, offsets, pattern_spans),
            lambda label: (f"pattern:{label}",),
        ),
    ]

    node_docs = token_docs[nodes]
    chain_starts = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(node_docs) == 0))
    key_to_id = {}
    similarity_ids = np.array(
        [key_to_id.setdefault(_similarity_key(word), len(key_to_id)) for word in words],
        np.int64,
    )[indices]
    order = np.argsort(similarity_ids, kind="stable")
    are_similar = (np.diff(similarity_ids[order]) == 0) & (
        np.diff(node_docs[order]) == 0
    )
    skip_starts = np.flatnonzero(are_similar & (np.diff(nodes[order]) > 1))
    edge_families = np.stack([chain_starts, chain_starts + 1]), np.stack(
        [order[skip_starts], order[skip_starts + 1]]
    )
    return TokenGraph(
        Graph(np.hstack(features), node_docs, edge_families),
        starts[nodes],
        node_ends,
        offsets,
    )


def _spans_to_labels(
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
    spans: Sequence[Sequence[Span]],
) -> np.ndarray:
    absolute_spans = [
        (LABELS.index(kind), offset + start, offset + end)
        for offset, doc_spans in zip(offsets.tolist(), spans, strict=False)
        for kind, start, end in doc_spans
    ]
    span_labels, span_starts, span_ends = (
        np.array(absolute_spans, np.int64).reshape(-1, 3).T
    )
    first_nodes = np.searchsorted(ends, span_starts, side="right")
    node_counts = np.maximum(np.searchsorted(starts, span_ends) - first_nodes, 0)
    labels = np.zeros(len(starts), np.int64)
    labels[concat_ranges(first_nodes, node_counts)] = np.repeat(
        span_labels, node_counts
    )
    return labels


def _character_class(character: str) -> int:
    if character.isspace() or character in _SEPARATORS:
        return _SEPARATOR
    return (
        _MARKED
        if character.isupper() or character.isdecimal() or character == "@"
        else _PLAIN
    )


def _word_shape(token: str) -> str:
    """Return a token's word shape, such as Xx for a capitalised word or ddd-dddd for a local phone number."""
    if token.isalpha() and token[1:].islower():
        return "x" if token.islower() else "Xx"
    char_classes = "".join(
        "X" if c.isupper() else "x" if c.isalpha() else "d" if c.isdecimal() else c
        for c in token
    )
    shape = _REPEATS.sub(r"\1\2", char_classes)
    return (
        "mixed"
        if "d" in shape and shape.count("x") + shape.count("X") > 2 and "@" not in shape
        else shape
    )


def _token_features(word: str) -> tuple[str, ...]:
    shape = _word_shape(word)
    length_bucket = len(word).bit_length()
    n_digits = min(len(extract_digits(word)), 20)
    return (
        "any",
        f"word:{word.lower()}",
        f"shape:{shape}",
        f"size:{shape}:{length_bucket}",
        f"digits:{n_digits}",
    )


def _similarity_key(word: str) -> str:
    """Return the key that groups similar tokens: a number's last digits, or a word's case-folded alphanumerics."""
    if word.isalpha():
        return word.casefold()
    normalized = "".join(filter(str.isalnum, word)).casefold()
    return normalized[-_NUMBER_SUFFIX_DIGITS:] if normalized.isdecimal() else normalized
