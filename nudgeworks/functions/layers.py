"""Small dense layers as column expressions, so inference needs no Python UDFs."""

from collections.abc import Sequence

from nudgeworks.functions import sql
from nudgeworks.models.network import Layer


def dense(layer: Layer, inputs: Sequence[str]) -> list[str]:
    """Build one ``dot(weights, inputs) + bias`` expression per output unit."""
    outputs = []
    for weights, bias in zip(*layer):
        terms = (
            f"{sql.double(weight)} * {value}"
            for weight, value in zip(weights, inputs, strict=True)
        )
        outputs.append(f"({' + '.join(terms)} + {sql.double(bias)})")
    return outputs


def sigmoid(value: str) -> str:
    """Apply the logistic function."""
    return f"pow(1 + exp(-{value}), -1)"


def log_sum_exp(logits: str, n_classes: int) -> str:
    """Compute ``ln(sum(exp(logits)))`` over an array, shifting by the maximum to avoid overflow."""
    terms = " + ".join(
        f"exp({logits}[{index}] - array_max({logits}))" for index in range(n_classes)
    )
    return f"(array_max({logits}) + ln({terms}))"
