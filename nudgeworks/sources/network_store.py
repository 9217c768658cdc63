"""Neural network persistence: Parquet tables with one row per layer, with models identified by ``model_name``.

A model location is either such a table or a model directory that contains one as ``layers.parquet``.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from nudgeworks.domain import STEP_WIDTH
from nudgeworks.models import lstm, regression
from nudgeworks.models.network import Layer, Network
from nudgeworks.session import create_local_df
from nudgeworks.sources import storage
from nudgeworks.sources.classifier_store import MAX_MODEL_VALUES, ModelError
from nudgeworks.sources.tables import NET_LAYERS

HOUSING = "housing"
SEQUENCE = "sequence"
SOFTMAX = "sequence_softmax"
_SCHEMA = f"{NET_LAYERS.schema}, classes array<int>"
_VALUE_COUNT_EXPR = "greatest(aggregate(weights, 0L, (n, row) -> n + greatest(size(row), 1)), 0) + greatest(size(bias), 1)"

LayerShapes = Mapping[str, tuple[int, int]]


def save_networks(
    spark: SparkSession,
    networks: Mapping[str, Network],
    location: str,
    classes: Sequence[int] | None = None,
) -> None:
    """Save networks by name, overwriting any existing ones. ``classes`` gives a classifier's label for each logit."""
    rows = [
        (name, layer_name, weights.tolist(), bias.tolist(), classes)
        for name, network in networks.items()
        for layer_name, (weights, bias) in zip(network.shapes, network.layers())
    ]
    storage.write_table(
        create_local_df(spark, _SCHEMA, rows).coalesce(1), _layer_table_path(location)
    )


def validate_model_size(shapes: LayerShapes) -> None:
    """Raise if a network with these shapes would exceed ``MAX_MODEL_VALUES`` and so be too large to load."""
    n_values = sum(
        n_outputs * (n_inputs + 1) for n_outputs, n_inputs in shapes.values()
    )
    if n_values > MAX_MODEL_VALUES:
        raise ModelError(
            f"A network of {n_values} values is too large to send to the tasks"
        )


def load_housing_network(
    spark: SparkSession, location: str, name: str = HOUSING
) -> Network:
    """Load and validate a housing network."""
    return _load_network(
        spark, location, name, lambda actual_shapes: regression.LAYER_SHAPES
    )[0]


def load_softmax(spark: SparkSession, location: str, n_features: int) -> Network:
    """Load and validate the single layer that maps sequence summaries to logits."""
    return _load_network(
        spark,
        location,
        SOFTMAX,
        lambda actual_shapes: {
            "dense1": (_output_size(actual_shapes, "dense1"), n_features)
        },
    )[0]


def load_sequence_classifier(
    spark: SparkSession, location: str, name: str = SEQUENCE, width: int = STEP_WIDTH
) -> lstm.SequenceClassifier:
    """Load and validate an LSTM classifier of any depth and hidden size."""

    def get_expected_shapes(actual_shapes: LayerShapes) -> LayerShapes:
        return lstm.layer_shapes(
            width,
            _output_size(actual_shapes, "lstm1") // 4,
            len(actual_shapes) - 2,
            _output_size(actual_shapes, "dense2"),
        )

    network, classes = _load_network(spark, location, name, get_expected_shapes)
    n_logits = _output_size(network.shapes, "dense2")
    if classes and len(classes) != n_logits:
        raise ModelError(
            f"Network {name} at {location} has {n_logits} logits for the classes {classes}"
        )
    return lstm.SequenceClassifier(network, tuple(classes or range(n_logits)))


def _layer_table_path(location: str) -> str:
    return (
        location if storage.is_parquet_path(location) else f"{location}/layers.parquet"
    )


def _output_size(shapes: LayerShapes, layer_name: str) -> int:
    return shapes.get(layer_name, (0, 0))[0]


def _load_network(
    spark: SparkSession,
    location: str,
    name: str,
    get_expected_shapes: Callable[[LayerShapes], LayerShapes],
) -> tuple[Network, list[int] | None]:
    label = f"Network {name} at {location}"
    rows = []
    if storage.exists(spark, _layer_table_path(location)):
        layers_df = (
            spark.read.schema(_SCHEMA)
            .parquet(_layer_table_path(location))
            .filter(col("model_name") == name)
        )
        if (
            layers_df.selectExpr(f"sum({_VALUE_COUNT_EXPR})").first()[0] or 0
        ) > MAX_MODEL_VALUES:
            raise ModelError(f"{label} is too large to send to the tasks")
        rows = layers_df.collect()
    if not rows:
        raise ModelError(f"{label} is missing")
    layers = {row.layer_name: _parse_layer(row, label) for row in rows}
    actual_shapes = {
        layer_name: weights.shape for layer_name, (weights, _) in layers.items()
    }
    expected_shapes = get_expected_shapes(actual_shapes)
    if actual_shapes != expected_shapes or len(rows) > len(actual_shapes):
        raise ModelError(
            f"{label} has the wrong shape: found {len(rows)} layers {actual_shapes}, expected {expected_shapes}"
        )
    return (
        Network.of({layer_name: layers[layer_name] for layer_name in expected_shapes}),
        rows[0].classes,
    )


def _parse_layer(row: Row, label: str) -> Layer:
    widths = {len(weight_row or ()) for weight_row in row.weights or ()}
    if len(widths) != 1 or 0 in widths or len(row.weights) != len(row.bias or ()):
        raise ModelError(
            f"{label} has the wrong shape: layer {row.layer_name} is empty or uneven"
        )
    weights = np.array(row.weights, dtype=float)
    bias = np.array(row.bias, dtype=float)
    if not (np.isfinite(weights).all() and np.isfinite(bias).all()):
        raise ModelError(
            f"{label} has a value that is not finite in layer {row.layer_name}"
        )
    return weights, bias
