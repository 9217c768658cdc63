"""An n-gram language model with Katz backoff, stored in sharded tables.

With c for counts, d for Good-Turing discounts and h' for the context h without its oldest word:

    P(w | h) = (c(hw) - d(hw)) / c(h)     if hw was seen,
               weight(h) * P(w | h')      otherwise.

``weight(h)`` is the probability mass discounted in h, divided by the mass that h' assigns to words unseen after h, so
every context's probabilities sum to 1. An unseen context has weight 1. The mass discounted from unigrams goes to a
single out-of-vocabulary class. No training n-grams are pruned.

N-grams are sharded by their last two words. This co-locates each one with the n-grams it backs off to, and avoids skew
by spreading frequent words and contexts across all shards. Blocks deduplicate n-grams before sending them. In this
module, n-grams are lists of id columns with the *last* word first, so a lower-order n-gram is a prefix of the list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from nudgeworks.llm import packets
from nudgeworks.llm.arrays import (
    distinct_rows,
    lookup_rows,
    mix64,
    is_run_start,
    sum_by_index,
)
from nudgeworks.llm.good_turing import Discounts
from nudgeworks.llm.packets import PARTITION_ID, pack, unpack
from nudgeworks.llm.scratch import materialize_bucketed
from nudgeworks.llm.word_ids import (
    UNKNOWN_ID,
    TokenBlock,
    Vocabulary,
    WordCorpus,
    WordCounts,
    build_token_block,
)
from nudgeworks.sources import storage

SHARD_TOKENS = 1 << 20
# Additive smoothing for the unigram baseline, applied to every word and to the out-of-vocabulary class.
BASE_SMOOTHING = 0.1
_SCORE_SCHEMA = "key bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"

NGrams = list[np.ndarray]


@dataclass(frozen=True)
class KatzSummary:
    """Lightweight model metadata needed by every task. ``discounts`` has one entry per order, starting at 1."""

    n_shards: int
    words: WordCounts
    discounts: tuple[Discounts, ...]

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        if not self.words.n_tokens:
            return np.ones(len(counts))
        total_discount = self.discounts[0].of(self.words.counts) @ self.words.n_words
        return (
            np.where(counts > 0, counts - self.discounts[0].of(counts), total_discount)
            / self.words.n_tokens
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. Each row of ``shards`` holds packed ``counts`` for orders 2+ and ``weights`` for orders 1+."""

    summary: KatzSummary
    vocabulary: Vocabulary
    shards: DataFrame


def fit_katz(
    corpus: WordCorpus,
    order: int = 3,
    discount_cutoff: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Count all n-grams up to ``order`` in the training documents, and compute every context's backoff weight.

    Uses one shard per ``shard_tokens`` training tokens, which bounds task memory without affecting the results.
    """
    if order < 2:
        raise ValueError("A backoff model has an order of at least 2")
    spark = corpus.blocks.sparkSession
    words = corpus.vocabulary.counts
    n_shards = packets.choose_n_shards(spark, words.n_tokens, shard_tokens)

    partial_counts = packets.send(
        corpus.blocks, partial(_send_counts, order=order, n_shards=n_shards)
    )
    count_fn = partial(_sum_counts, order=order, largest=discount_cutoff + 1)
    schema = f"{PARTITION_ID} bigint, counts array<binary>, spectrum array<struct<order: int, count: int, n: bigint>>"
    counts = materialize_bucketed(
        packets.deliver(
            partial_counts, packets.shards(spark, n_shards), count_fn, schema
        ),
        PARTITION_ID,
        "n-grams",
    )

    histograms = [
        dict(zip(words.counts.tolist(), words.n_words.tolist(), strict=True)),
        *({} for _ in range(1, order)),
    ]
    for length, count, n in (
        counts.select(inline("spectrum")).groupBy("order", "count").sum("n").collect()
    ):
        histograms[length - 1][count] = n
    summary = KatzSummary(
        n_shards,
        words,
        tuple(Discounts.estimate(hist, discount_cutoff) for hist in histograms),
    )

    counts = counts.drop("spectrum")
    context_sums = packets.send(counts, partial(_send_context_sums, summary=summary))
    weight_fn = partial(_compute_backoff_weights, summary=summary)
    schema = f"{PARTITION_ID} bigint, weights array<binary>"
    weights = materialize_bucketed(
        packets.deliver(
            context_sums, packets.shards(spark, n_shards), weight_fn, schema
        ),
        PARTITION_ID,
        "weights",
    )
    return KatzModel(
        summary, corpus.vocabulary, counts.join(weights.hint("merge"), PARTITION_ID)
    )


def score_corpus(corpus: WordCorpus, model: KatzModel) -> DataFrame:
    """Score a corpus indexed with the model's vocabulary, returning one row per document.

    The columns are ``key``, ``learned`` (in the training set), ``n_tokens`` (including the end token), ``n_known``
    (tokens seen in training), ``score`` (log10 probability) and ``base_score`` (the same under a smoothed unigram
    model). An empty or null text has only the end token. A model trained on no tokens scores every text 0.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("The corpus has to be indexed with the model's own vocabulary")
    summary = model.summary
    requests = packets.send(corpus.blocks, partial(_send_lookups, summary=summary))
    responses = packets.deliver_lookups(
        requests, corpus.n_blocks, model.shards, summary.n_shards, _serve_lookups
    )
    return packets.deliver(
        responses, corpus.blocks, partial(_score_block, summary=summary), _SCORE_SCHEMA
    )


def save_katz(model: KatzModel, path: str) -> None:
    """Save a model as two Parquet tables and a JSON metadata file."""
    storage.write_table(model.vocabulary.shards, f"{path}/vocabulary.parquet")
    storage.write_table(model.shards, f"{path}/shards.parquet")
    metadata = {
        "n_shards": model.summary.n_shards,
        "discounts": [d.by_count for d in model.summary.discounts],
    }
    storage.write_json(model.shards.sparkSession, f"{path}/model.json", metadata)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by ``save_katz``."""
    storage.require_exists(spark, f"{path}/model.json", "language model")
    metadata = storage.read_json(spark, f"{path}/model.json")
    vocabulary = Vocabulary.of(spark.read.parquet(f"{path}/vocabulary.parquet"))
    discounts = tuple(Discounts(tuple(by_count)) for by_count in metadata["discounts"])
    summary = KatzSummary(metadata["n_shards"], vocabulary.counts, discounts)
    return KatzModel(summary, vocabulary, spark.read.parquet(f"{path}/shards.parquet"))


def _assign_shards(ngrams: NGrams, n_shards: int) -> np.ndarray:
    hashes = mix64(
        mix64(ngrams[0]) + (ngrams[1].view(np.uint64) if len(ngrams) > 1 else 0)
    )
    return (hashes % np.uint64(n_shards)).view(np.int64)


def _partition_coded_ngrams(
    tokens: TokenBlock, encoded: NGrams, n_shards: int
) -> tuple[np.ndarray, NGrams, np.ndarray]:
    """Deduplicate n-grams of block-local codes. Return their shards and ids, sorted by shard, and the inverse index.

    Codes sort in the same order as ids but use fewer bits, so a whole n-gram usually fits in one sort key.
    """
    shards = _assign_shards([tokens.ids.take(codes) for codes in encoded[:2]], n_shards)
    (shards, *distinct), inverse = distinct_rows([shards, *encoded])
    return shards, [tokens.ids.take(codes) for codes in distinct], inverse


def _distinct_grouped_rows(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate like ``distinct_rows``, assuming that duplicate rows are already adjacent."""
    is_first = is_run_start(*columns)
    return [column[is_first] for column in columns], np.cumsum(is_first) - 1


def _send_counts(block: pa.StructScalar, order: int, n_shards: int) -> Iterator[tuple]:
    tokens = build_token_block(block, order)
    ends = tokens.positions[np.repeat(tokens.learns, tokens.n_tokens)]
    shards, ngrams, inverse = _partition_coded_ngrams(
        tokens, [tokens.codes[ends - lag] for lag in range(order)], n_shards
    )
    return packets.scatter(
        block[PARTITION_ID].as_py(), shards, *ngrams, np.bincount(inverse)
    )


def _sum_counts(
    shard: pa.StructScalar, arrived: pa.Table, order: int, largest: int
) -> Iterator[tuple]:
    """Aggregate a shard's n-gram counts into one table per order, with the count of counts up to ``largest``."""
    *ngrams, counts = (
        packets.gather(arrived)[1]
        if arrived.num_rows
        else np.zeros((order + 1, 0), np.int64)
    )
    ngrams, inverse = distinct_rows(ngrams)
    counts = sum_by_index(inverse, counts)
    tables, histogram = [], []
    for length in range(2, order + 1):
        suffixes, inverse = _distinct_grouped_rows(ngrams[:length])
        # Drop padded n-grams: padding only exists to send the shorter n-grams at the start of a text at full length.
        is_unpadded = suffixes[-1] != UNKNOWN_ID
        totals = sum_by_index(inverse, counts)[is_unpadded]
        tables.append(pack(*(column[is_unpadded] for column in suffixes), totals))
        histogram += [
            (length, count, n)
            for count, n in enumerate(np.bincount(totals[totals <= largest]).tolist())
        ]
    yield shard[PARTITION_ID].as_py(), tables, histogram


def _send_context_sums(shard: pa.StructScalar, summary: KatzSummary) -> Iterator[tuple]:
    """Emit this shard's partial sums of counts and discounts per context, at each order and the next lower one.

    The packets use the sender field to carry the context length.
    """
    tables = [unpack(table) for table in shard["counts"].as_py()]
    for length, (*ngrams, counts) in enumerate(tables, 1):
        if length == 1:
            lower_counts = summary.words.of(ngrams[0])
        else:
            *suffixes, suffix_counts = tables[length - 2]
            lower_counts = lookup_rows(suffixes, suffix_counts, ngrams[:-1])
        terms = (
            counts,
            summary.discounts[length].of(counts),
            lower_counts,
            summary.discounts[length - 1].of(lower_counts),
        )
        (shards, *contexts), inverse = distinct_rows(
            [_assign_shards(ngrams[1:], summary.n_shards), *ngrams[1:]]
        )
        yield from packets.scatter(
            length, shards, *contexts, *(sum_by_index(inverse, term) for term in terms)
        )


def _compute_backoff_weights(
    shard: pa.StructScalar, arrived: pa.Table, summary: KatzSummary
) -> Iterator[tuple]:
    """Compute the log10 backoff weights of a shard's contexts, as one table per context length."""
    tables, prev_totals = [], None
    for length in range(1, summary.order):
        partial_sums = arrived.filter(arrived["sender"].to_numpy() == length)
        columns = (
            packets.gather(partial_sums)[1]
            if partial_sums.num_rows
            else np.zeros((length + 4, 0), np.int64)
        )
        contexts, inverse = distinct_rows(columns[:length])
        total, discount, lower_counts, lower_discount = (
            sum_by_index(inverse, column) for column in columns[length:]
        )
        if length == 1:
            lower_total = summary.words.n_tokens
        elif length == 2:
            lower_total = summary.words.of(contexts[0])
        else:
            lower_total = lookup_rows(*prev_totals, contexts[:-1])
        weights = (discount / total) / (
            (lower_total - lower_counts + lower_discount) / lower_total
        )
        tables.append(pack(*contexts, np.log10(weights).astype(np.float32)))
        prev_totals = contexts, total
    yield shard[PARTITION_ID].as_py(), tables


class _NGramLookups(NamedTuple):
    """A block's distinct n-grams sorted by shard, indexed by end position and, for unigrams, by word code."""

    shards: np.ndarray
    grams: NGrams
    needs_weights: np.ndarray
    by_position: np.ndarray
    by_code: np.ndarray


def _build_lookups(tokens: TokenBlock, summary: KatzSummary) -> _NGramLookups:
    """Build a block's lookup requests. A unigram's weight is stored in the shard of that word preceded by padding.

    Every n-gram of a training text has been seen, so only other texts need backoff weights.
    """
    padded = np.pad(tokens.codes, (summary.order - 1, 0))
    encoded = [
        padded[start : start + len(tokens.codes)]
        for start in reversed(range(summary.order))
    ]
    context_ends = tokens.positions[np.repeat(~tokens.learns, tokens.n_tokens)] - 1
    unigrams = np.flatnonzero(np.bincount(tokens.codes[context_ends])).astype(np.int32)
    encoded = [
        np.append(encoded[0], unigrams),
        *(np.pad(codes, (0, len(unigrams))) for codes in encoded[1:]),
    ]
    shards, ngrams, inverse = _partition_coded_ngrams(tokens, encoded, summary.n_shards)
    by_position = inverse[: len(tokens.codes)]
    by_code = np.zeros(len(tokens.ids), np.int64)
    by_code[unigrams] = inverse[len(tokens.codes) :]
    needs_weights = np.zeros(len(shards), bool)
    needs_weights[by_position[context_ends]] = needs_weights[by_code[unigrams]] = True
    return _NGramLookups(shards, ngrams, needs_weights, by_position, by_code)


def _send_lookups(block: pa.StructScalar, summary: KatzSummary) -> Iterator[tuple]:
    shards, ngrams, needs_weights, *_ = _build_lookups(
        build_token_block(block, summary.order), summary
    )
    return packets.scatter(block[PARTITION_ID].as_py(), shards, *ngrams, needs_weights)


def _serve_lookups(shard: pa.StructScalar, arrived: pa.Table) -> Iterator[tuple]:
    """Send each block the counts, then the requested weights, of its distinct n-gram suffixes, shortest first."""
    counts, weights = (
        list(map(unpack, shard[name].as_py())) for name in ("counts", "weights")
    )
    for batch in packets.batch_packets(arrived):
        senders, (*ngrams, needs_weights) = packets.gather(batch)
        block_ids = batch["sender"].to_numpy()
        responses = []
        for tables, rows in (
            (counts, slice(None)),
            (weights, np.flatnonzero(needs_weights)),
        ):
            for *keys, values in tables:
                requests = [column[rows] for column in (senders, *ngrams[: len(keys)])]
                sender_ids, *lookup_keys = (
                    requests
                    if len(keys) == len(ngrams)
                    else _distinct_grouped_rows(requests)[0]
                )
                responses.append(
                    np.split(
                        lookup_rows(keys, values, lookup_keys),
                        np.searchsorted(sender_ids, block_ids[1:]),
                    )
                )
        for block_id, *columns in zip(block_ids.tolist(), *responses, strict=True):
            yield block_id, shard[PARTITION_ID].as_py(), pack(*columns)


def _score_block(
    block: pa.StructScalar, arrived: pa.Table, summary: KatzSummary
) -> Iterator[tuple]:
    order = summary.order
    tokens = build_token_block(block, summary.order)
    shards, ngrams, needs_weights, by_position, by_code = _build_lookups(
        tokens, summary
    )
    responses = map(
        np.concatenate, zip(*map(unpack, arrived["payload"].to_pylist()), strict=True)
    )

    # Keyed by length: the count of the n-gram ending at each position, and its weight as the next token's context.
    counts = {1: summary.words.of(tokens.ids).take(tokens.codes)}
    weights = {}
    for length in range(2, order + 1):
        counts[length] = next(responses)[
            np.cumsum(is_run_start(shards, *ngrams[:length])) - 1
        ][by_position]
    for length in range(1, order):
        ngram_weights, rows = np.zeros(len(shards), np.float32), np.flatnonzero(
            needs_weights
        )
        ngram_weights[rows] = next(responses)[
            _distinct_grouped_rows(
                [column[rows] for column in (shards, *ngrams[:length])]
            )[1]
        ]
        weights[length] = (
            ngram_weights[by_position]
            if length > 1
            else ngram_weights[by_code].take(tokens.codes)
        )

    def log_probability(length: int, positions: np.ndarray) -> np.ndarray:
        count = counts[length][positions]
        if length == 1:
            return np.log10(summary.word_probabilities(count))
        seen = count > 0
        log_probs = np.empty(len(positions))
        discounted_counts = count[seen] - summary.discounts[length - 1].of(count[seen])
        log_probs[seen] = np.log10(
            discounted_counts / counts[length - 1][positions[seen] - 1]
        )
        log_probs[~seen] = weights[length - 1][positions[~seen] - 1] + log_probability(
            length - 1, positions[~seen]
        )
        return log_probs

    unigram_counts = counts[1][tokens.positions]
    n_classes = int(summary.words.n_words.sum()) + 1
    base_scores = np.log10(
        (unigram_counts + BASE_SMOOTHING)
        / (summary.words.n_tokens + BASE_SMOOTHING * n_classes)
    )
    per_token = (
        (unigram_counts > 0).astype(np.int64),
        base_scores,
        log_probability(order, tokens.positions),
    )
    totals = (
        np.add.reduceat(values, np.cumsum(tokens.n_tokens) - tokens.n_tokens).tolist()
        for values in per_token
    )
    return zip(
        block["keys"].as_py(),
        tokens.learns.tolist(),
        tokens.n_tokens.tolist(),
        *totals,
        strict=True,
    )
