"""Train the housing regression network and its linear baseline.

All trainers take valid rows with ``is_train`` and the housing columns. Test rows are used only for evaluation.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from nudgeworks.domain import HOUSING_COLUMNS, HOUSING_FEATURES, HOUSING_TARGET, SEED
from nudgeworks.functions import sql
from nudgeworks.functions.arrow import to_vector
from nudgeworks.functions.layers import dense
from nudgeworks.models.network import Network
from nudgeworks.models.regression import (
    ScalingStats,
    loss_and_gradient,
    squared_error,
    init_network,
)
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.session import repartition_small_scan
from nudgeworks.training.blocks import CachedBlocks, group_into_random_shards
from nudgeworks.training.progress import CheckpointStore, fingerprint

CURVE = "epoch int, train_mse double, test_mse double"
SHARE_ROWS = 3_072

TrainTestArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class RegressionRows:
    """Valid rows with their train/test counts and the scaling statistics of the training set."""

    rows: DataFrame
    n_train: int
    n_test: int
    scaling: ScalingStats
    content: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, source: str) -> "RegressionRows":
        """Compute the statistics in one pass. Raises ``ValueError`` naming ``source`` if training is impossible."""
        stats_df = aggregate_by(
            df,
            ["is_train"],
            n_rows="count(*)",
            means=sql.array(f"avg({name})" for name in HOUSING_COLUMNS),
            deviations=sql.array(f"stddev_pop({name})" for name in HOUSING_COLUMNS),
            content=fingerprint(HOUSING_COLUMNS),
        )
        stats_by_split = {row.is_train: row for row in stats_df.collect()}
        if True not in stats_by_split:
            raise ValueError(f"There is no usable train row in {source}")
        train = stats_by_split[True]
        test = stats_by_split.get(False)
        if not np.isfinite(train.deviations).all():
            raise ValueError(
                f"Some values in {source} are too large to train on: their squares overflow"
            )
        scaling = ScalingStats(
            np.array(train.means),
            np.array([stddev or 1.0 for stddev in train.deviations]),
        )
        fingerprints = tuple(row.content for row in (train, test) if row)
        return cls(df, train.n_rows, test.n_rows if test else 0, scaling, fingerprints)

    def blocks(self) -> CachedBlocks:
        """Return the standardised train and test rows as cached blocks."""
        df = repartition_small_scan(
            self.rows.select("is_train", *HOUSING_COLUMNS),
            n_rows=self.n_train + self.n_test,
        )
        return CachedBlocks(df, partial(_split_train_test, scaling=self.scaling))

    def curve(self, squared_errors: np.ndarray, first_epoch: int) -> list[tuple]:
        """Convert per-epoch sums of squared train and test errors to rows with the ``CURVE`` schema."""
        return [
            (
                epoch,
                train_sse / self.n_train,
                test_sse / self.n_test if self.n_test else None,
            )
            for epoch, (train_sse, test_sse) in enumerate(
                squared_errors.tolist(), first_epoch
            )
        ]


def fit_in_batches(
    data: RegressionRows,
    epochs: int,
    batch_size: int,
    learning_rate: float,
    epochs_per_sync: int,
    rows_per_shard: int = SHARE_ROWS,
    seed: int = SEED,
) -> tuple[Network, list[tuple]]:
    """Train with mini-batch SGD. Returns the network and its learning curve from epoch 1, in standardised units.

    Training rows are split by their random ``draw`` into shards of about ``rows_per_shard`` rows. Each shard runs
    local SGD from the shared weights, and the weights are averaged every ``epochs_per_sync`` epochs (Stich, 2019).
    A row's training error is measured just before its batch's update. Test error is measured on the averaged model
    after each epoch.
    """
    network, errors = init_network(seed), []
    shards = group_into_random_shards(
        data.rows.filter("is_train").select("draw", *HOUSING_COLUMNS),
        data.n_train,
        rows_per_shard,
    )
    test_data = replace(data, rows=data.rows.filter("NOT is_train"), n_train=0)
    with CachedBlocks(
        shards, partial(_to_seeded_array, scaling=data.scaling)
    ) as train_blocks, test_data.blocks() as test_blocks:
        for start_epoch in range(0, epochs, epochs_per_sync):
            epoch_range = range(start_epoch, min(start_epoch + epochs_per_sync, epochs))
            weighted_sums, train_sse = train_blocks.total(
                _train_local_epochs, network, epoch_range, batch_size, learning_rate
            )
            avg_parameters = weighted_sums / data.n_train
            if not np.isfinite(avg_parameters).all():
                raise ValueError(
                    f"Training diverged by epoch {epoch_range.stop}; lower the learning rate"
                )
            network = network.at(avg_parameters[-1])
            test_sse = (
                test_blocks.total(_compute_squared_errors, network, avg_parameters)[
                    :, 1
                ]
                if data.n_test
                else np.zeros(len(epoch_range))
            )
            errors.extend(zip(train_sse, test_sse))
    return network, data.curve(np.array(errors), first_epoch=1)


def fit_whole_table(
    data: RegressionRows,
    start: Network,
    epochs: int,
    learning_rate: float,
    checkpoint_path: str,
    checkpoint_interval: int,
) -> tuple[Network, list[tuple]]:
    """Run full-batch gradient descent. Returns the network and its learning curve from epoch 0, in standardised units."""
    checkpoints = CheckpointStore(
        data.rows.sparkSession,
        checkpoint_path,
        start.parameters,
        learning_rate,
        data.content,
    )
    completed_epochs, state = checkpoints.latest(epochs)
    network = start.at(state.get("parameters", start.parameters))
    errors = list(state.get("errors", ()))
    with data.blocks() as blocks:
        for epoch in range(completed_epochs + 1, epochs + 1):
            pre_update_errors, gradient = blocks.total(
                _compute_errors_and_gradient, network
            )
            errors.append(pre_update_errors)
            network = network.at(
                network.parameters - learning_rate * gradient / data.n_train
            )
            if epoch % checkpoint_interval == 0 or epoch == epochs:
                checkpoints.save(
                    epoch, parameters=network.parameters, errors=np.array(errors)
                )
        errors.extend(
            blocks.total(_compute_squared_errors, network, [network.parameters])
        )
    return network, data.curve(np.array(errors), first_epoch=0)


def fit_least_squares(df: DataFrame, source: str) -> DataFrame:
    """Fit ordinary least squares on the training set. Returns one row with the coefficients and train/test MSE."""
    train_df = df.filter("is_train")
    if train_df.isEmpty():
        raise ValueError(f"There is no usable train row in {source}")
    assembled_df = VectorAssembler(
        inputCols=list(HOUSING_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol=HOUSING_TARGET, solver="normal", maxIter=1000, tol=1e-12
    ).fit(assembled_df)
    weights = model.coefficients.toArray()
    (prediction_expr,) = dense(
        (weights[None, :], np.array([model.intercept])), HOUSING_FEATURES
    )
    return df.selectExpr(
        "is_train", f"pow({prediction_expr} - {HOUSING_TARGET}, 2) AS error"
    ).selectExpr(
        "count_if(is_train) AS n_train",
        "count_if(NOT is_train) AS n_test",
        f"{sql.array(map(sql.double, weights))} AS weights",
        f"{sql.double(model.intercept)} AS intercept",
        "avg(IF(is_train, error, NULL)) AS train_mse",
        "avg(IF(is_train, NULL, error)) AS test_mse",
    )


def _to_standardised_array(table: pa.Table, scaling: ScalingStats) -> np.ndarray:
    return scaling.standardise(
        np.column_stack([to_vector(table[name]) for name in HOUSING_COLUMNS])
    )


def _split_train_test(table: pa.Table, scaling: ScalingStats) -> TrainTestArrays:
    rows = _to_standardised_array(table, scaling)
    is_train = to_vector(table["is_train"])
    return rows[is_train], rows[~is_train]


def _to_seeded_array(table: pa.Table, scaling: ScalingStats) -> tuple[int, np.ndarray]:
    table = table.sort_by("draw")
    return abs(table["draw"][0].as_py()), _to_standardised_array(table, scaling)


def _train_local_epochs(
    block: tuple[int, np.ndarray],
    start: Network,
    epochs: range,
    batch_size: int,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard. Returns each epoch's final parameters weighted by row count, and its summed squared error."""
    seed, rows = block
    network = start.at(start.parameters.copy())
    weighted_parameters = []
    train_sse = np.zeros(len(epochs))
    for i, epoch in enumerate(epochs):
        shuffled = rows[np.random.default_rng([seed, epoch]).permutation(len(rows))]
        for offset in range(0, len(rows), batch_size):
            # Divide by the full batch size so that a small final batch does not cause an outsized update.
            error, gradient = loss_and_gradient(
                network, shuffled[offset : offset + batch_size]
            )
            network.parameters[:] -= (
                learning_rate / min(batch_size, len(rows)) * gradient
            )
            train_sse[i] += error
        weighted_parameters.append(network.parameters * len(rows))
    return np.array(weighted_parameters), train_sse


def _compute_squared_errors(
    block: TrainTestArrays, network: Network, versions: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            [squared_error(network.at(parameters), rows) for rows in block]
            for parameters in versions
        ]
    )


def _compute_errors_and_gradient(
    block: TrainTestArrays, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    train, test = block
    error, gradient = loss_and_gradient(network, train)
    return np.array([error, squared_error(network, test)]), gradient
