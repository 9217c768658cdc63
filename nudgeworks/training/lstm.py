"""Training the LSTM classifier on usable samples, which have the steps ``x`` and the class ``y``."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nudgeworks.domain import SEED, SEQUENCE_BATCH_SIZE
from nudgeworks.functions import sql
from nudgeworks.functions.arrow import to_ragged, to_vector
from nudgeworks.functions.draws import draw
from nudgeworks.models.lstm import (
    PackedBatch,
    Run,
    SequenceClassifier,
    batches_by_length,
    cross_entropy,
    final_logits,
    layer_shapes,
    init_network,
)
from nudgeworks.models.network import Network
from nudgeworks.operators.ranking import with_group_position
from nudgeworks.session import get_parallelism
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.network_store import validate_model_size
from nudgeworks.training.blocks import (
    ROWS_PER_BLOCK,
    CachedBlocks,
    repartition_evenly,
    group_into_random_shards,
)
from nudgeworks.training.progress import CheckpointStore, fingerprint

LEARNING_CURVE_SCHEMA = "epoch int, train_loss double, train_accuracy double, test_loss double, test_accuracy double"
ROWS_PER_SHARD = 1_536

# Adam's decay rates and its guard against dividing by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
_SAMPLES_PER_BLOCK = 16_384
# An epoch waits for its last tasks. Most core counts divide this number, so that no core idles meanwhile.
_TASK_MULTIPLE = 48

Samples = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """The size of a new network and how it is trained."""

    epochs: int = 10
    batch_size: int = SEQUENCE_BATCH_SIZE
    learning_rate: float = 0.001
    hidden_size: int = 64
    n_layers: int = 2
    share_rows: int = ROWS_PER_SHARD
    dropout: float = 0.2
    seed: int = SEED


def fit_mini_batch(
    train: ValidatedRows, test: ValidatedRows, recipe: TrainingConfig, origin: str
) -> tuple[SequenceClassifier, list[tuple], tuple[int, int]]:
    """Train a new classifier. Returns it, its ``CURVE`` with losses as means of batch means, and both sample counts.

    The train samples are dealt by their draws into shares of about ``share_rows``. Each runs Adam over its own
    shuffled batches, and after every epoch the shares' weights and moments are averaged. The train figures are those
    that the batches met on the way. The test figures are the averaged network's.
    """
    samples = train.usable.selectExpr(
        f"{draw(train.key, recipe.seed, 'training')} AS draw", "x", "y"
    )
    n_train, width, classes = samples.selectExpr(
        "count(*)", "max(size(x[0]))", "sort_array(collect_set(y))"
    ).first()
    if not n_train:
        raise ValueError(f"There is no usable train sample in {origin}")
    validate_model_size(
        layer_shapes(width, recipe.hidden_size, recipe.n_layers, len(classes))
    )
    network = init_network(
        width, recipe.hidden_size, recipe.n_layers, len(classes), recipe.seed
    )
    state = _init_adam_state(network)
    n_steps = 0.0
    curve = []
    n_test = test.usable.count()

    shares = group_into_random_shards(
        samples, n_train, recipe.share_rows, _TASK_MULTIPLE
    )
    with (
        CachedBlocks(
            shares, partial(_to_seeded_samples, width=width, classes=classes)
        ) as blocks,
        _batched_evaluator(test, n_test, width, classes, recipe.batch_size) as measure,
    ):
        for epoch in range(1, recipe.epochs + 1):
            states, steps, (losses, n_batches, n_correct) = blocks.total(
                _train_local_epoch,
                network.shapes,
                state.astype(np.float32),
                n_steps,
                epoch,
                recipe,
            )
            state, n_steps = states / n_train, steps / n_train
            if not np.isfinite(state).all():
                raise ValueError(
                    f"Training diverged in epoch {epoch}; lower the learning rate"
                )
            curve.append(
                (
                    epoch,
                    losses / n_batches,
                    100 * n_correct / n_train,
                    *measure(network.at(state[0])),
                )
            )
    return (
        SequenceClassifier(network.at(state[0]), tuple(classes)),
        curve,
        (n_train, n_test),
    )


@contextmanager
def _batched_evaluator(
    test: ValidatedRows,
    n_test: int,
    width: int,
    classes: Sequence[int],
    batch_size: int,
) -> Iterator[Callable[[Network], tuple]]:
    """A function for a network's mean of batch means and its accuracy, over batches in key order.

    A sample of a class without a logit counts as wrong and enters no mean. A mean of nothing is None.
    """
    placed = with_group_position(
        test.usable.selectExpr(*test.key, "x", "y", "0 AS whole"),
        ["whole"],
        test.key,
        n_test,
    )
    n_tasks = max(get_parallelism(test.rows.sparkSession), n_test // _SAMPLES_PER_BLOCK)
    batched = placed.selectExpr(
        "x", "y", f"place DIV {batch_size} AS batch_no"
    ).repartition(n_tasks, "batch_no")
    counts = f"int(y IN ({', '.join(map(str, classes))}))"
    weighted = batched.selectExpr(
        "x",
        "y",
        f"{sql.safe_divide(counts, f'sum({counts}) OVER (PARTITION BY batch_no)')} AS weight",
    )

    def measure(network: Network) -> tuple:
        if not n_test:
            return None, None
        loss, n_batches, n_correct = blocks.total(
            _compute_weighted_totals, network
        ).tolist()
        return loss / n_batches if n_batches else None, 100 * n_correct / n_test

    with CachedBlocks(
        weighted,
        partial(_to_weighted_samples, width=width, classes=classes),
        _SAMPLES_PER_BLOCK,
    ) as blocks:
        yield measure


def fit_full_batch(
    samples: DataFrame,
    start: SequenceClassifier,
    epochs: int,
    learning_rate: float,
    progress_at: str,
    origin: str,
) -> tuple[SequenceClassifier, list[tuple]]:
    """One Adam step per epoch with the exact gradient over the samples marked ``is_train``.

    Returns the classifier and its ``CURVE`` from epoch 0. The state is saved after every epoch.
    """
    columns = ("is_train", "x", "y")
    n_train, n_test, content = samples.selectExpr(
        "count_if(is_train)", "count_if(NOT is_train)", fingerprint(columns)
    ).first()
    if not n_train:
        raise ValueError(f"There is no usable train sample in {origin}")
    progress = CheckpointStore(
        samples.sparkSession,
        progress_at,
        start.network.parameters,
        learning_rate,
        content,
    )
    done, saved = progress.latest(epochs)
    state = saved.get("state", _init_adam_state(start.network))
    totals = list(saved.get("totals", ()))

    pack = partial(
        _split_samples, flag="is_train", width=start.width, classes=start.classes
    )
    dealt = repartition_evenly(
        samples.select(*columns), n_train + n_test, ROWS_PER_BLOCK
    )
    with CachedBlocks(dealt, pack, _SAMPLES_PER_BLOCK) as blocks:
        for epoch in range(done + 1, epochs + 1):
            before, gradient = blocks.total(
                _compute_totals, start.network.at(state[0]), True
            )
            totals.append(before)
            _adam_step(state, gradient / n_train, epoch, learning_rate)
            progress.save(epoch, state=state, totals=np.array(totals))
        totals.append(
            blocks.total(_compute_totals, start.network.at(state[0]), False)[0]
        )

    def means(loss: float, n_correct: float, n_samples: int) -> tuple:
        return (
            (loss / n_samples, 100 * n_correct / n_samples)
            if n_samples
            else (None, None)
        )

    curve = [
        (epoch, *means(*train, n_train), *means(*test, n_test))
        for epoch, (train, test) in enumerate(totals)
    ]
    return SequenceClassifier(start.network.at(state[0]), start.classes), curve


def _init_adam_state(network: Network) -> np.ndarray:
    """The parameters over Adam's two moments."""
    return np.vstack([network.parameters, np.zeros((2, len(network.parameters)))])


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: float, learning_rate: float
) -> None:
    parameters, first, second = state
    # Mini-batches take millions of steps, so all terms are worked out in one spare vector.
    spare = gradient - first
    first += np.multiply(spare, 1 - _BETA_1, spare)
    np.subtract(np.square(gradient, spare), second, spare)
    second += np.multiply(spare, 1 - _BETA_2, spare)
    correction = math.sqrt(1 - _BETA_2**step)
    np.divide(
        first, np.add(np.sqrt(second, spare), _EPSILON * correction, spare), spare
    )
    parameters -= np.multiply(
        spare, learning_rate * correction / (1 - _BETA_1**step), spare
    )


def _to_samples(table: pa.Table, width: int, classes: Sequence[int]) -> Samples:
    """All steps end to end, each sample's length, and the logit that it should choose.

    A sample of a class without a logit is always wrong and adds no loss.
    """
    actual = to_vector(table["y"])
    return *to_ragged(table["x"], width), np.where(
        np.isin(actual, classes), np.searchsorted(classes, actual), -1
    )


def _to_seeded_samples(
    table: pa.Table, width: int, classes: Sequence[int]
) -> tuple[int, Samples]:
    table = table.sort_by("draw")
    return abs(table["draw"][0].as_py()), _to_samples(table, width, classes)


def _to_weighted_samples(
    table: pa.Table, width: int, classes: Sequence[int]
) -> tuple[np.ndarray, Samples]:
    return to_vector(table["weight"]), _to_samples(table, width, classes)


def _split_samples(
    table: pa.Table, flag: str, width: int, classes: Sequence[int]
) -> tuple[Samples, Samples]:
    flagged = to_vector(table[flag])
    return _to_samples(table.filter(flagged), width, classes), _to_samples(
        table.filter(~flagged), width, classes
    )


def _train_local_epoch(
    block: tuple[int, Samples],
    shapes: dict,
    shared: np.ndarray,
    n_steps: float,
    epoch: int,
    recipe: TrainingConfig,
) -> tuple:
    """The block's state and step count after one epoch, both times its size, and its running totals."""
    seed, (steps, lengths, targets) = block
    random = np.random.default_rng([seed, epoch])
    state = shared.copy()
    network = Network(shapes, state[0])
    starts = lengths.cumsum() - lengths
    order = random.permutation(len(lengths))
    batch_losses, n_correct = [], 0
    for first in range(0, len(order), recipe.batch_size):
        members = order[first : first + recipe.batch_size]
        run = Run(
            network,
            PackedBatch(steps, starts[members], lengths[members]),
            recipe.dropout,
            random,
        )
        losses, at_logits = cross_entropy(run.logits, targets[members])
        batch_losses.append(float(losses.mean()))
        n_correct += int((run.logits.argmax(axis=1) == targets[members]).sum())
        _adam_step(
            state,
            run.gradient(at_logits / len(members)),
            n_steps + len(batch_losses),
            recipe.learning_rate,
        )
        del run
    totals = (sum(batch_losses), len(batch_losses), n_correct)
    return (
        state.astype(float) * len(order),
        (n_steps + len(batch_losses)) * len(order),
        totals,
    )


def _compute_weighted_totals(
    block: tuple[np.ndarray, Samples], network: Network
) -> np.ndarray:
    """The weighted sum of the losses, the sum of the weights, and the number of correct samples."""
    weights, (steps, lengths, targets) = block
    logits = final_logits(network, steps, lengths)
    loss = weights @ cross_entropy(logits, targets)[0]
    return np.array([loss, weights.sum(), (logits.argmax(axis=1) == targets).sum()])


def _compute_totals(
    block: tuple[Samples, Samples], network: Network, with_gradient: bool
) -> tuple[np.ndarray, np.ndarray]:
    """The summed loss and the correct samples of each part, and the summed gradient of the first."""
    totals = np.zeros((2, 2))
    gradient = np.zeros(len(network.parameters) if with_gradient else 0)
    for part, (steps, lengths, targets) in enumerate(block):
        for members, batch in batches_by_length(steps, lengths):
            run = Run(network, batch)
            losses, at_logits = cross_entropy(run.logits, targets[members])
            totals[part] += (
                losses.sum(),
                (run.logits.argmax(axis=1) == targets[members]).sum(),
            )
            if with_gradient and part == 0:
                gradient += run.gradient(at_logits)
            # The next batch then gets the memory that is already in the processor's cache.
            del run
    return totals, gradient
