"""Evaluate the training loss functions of fitted models on any dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nudgeworks.domain import SEQUENCE_BATCH_SIZE
from nudgeworks.functions import layers, sql
from nudgeworks.models.lstm import SequenceClassifier
from nudgeworks.models.pairwise import PairwiseClassifier
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.operators.scoring import with_sequence_classes
from nudgeworks.session import create_local_df

PAIR_OBJECTIVES_SCHEMA = "class_a int, class_b int, n_rows bigint, weights array<double>, intercept double, objective double"
_PAIR_KEY = ["class_a", "class_b"]


def compute_margin_losses(
    examples: DataFrame, classifier: PairwiseClassifier, c: float = 1.0
) -> DataFrame:
    """Report weights, margin violations, misclassifications and loss for each class pair of a linear classifier."""
    if classifier.expansions:
        raise ValueError("Margin losses are reported for linear classifiers only")
    pairs = create_local_df(
        examples.sparkSession,
        "class_a int, class_b int, weights array<double>, intercept double",
        zip(*classifier.pairs.T, classifier.weights.tolist(), classifier.intercepts),
    )
    pairs_by_code = pairs.selectExpr("*", "explode(array(class_a, class_b)) AS code")
    dot_product = " + ".join(
        f"get(weights, {i}) * get(features, {i})" for i in range(classifier.width)
    )

    # A classifier has at most 120 pairs, so both broadcasts stay small.
    margins = examples.join(broadcast(pairs_by_code), "code").selectExpr(
        *_PAIR_KEY,
        f"IF(code = class_a, 1, -1) * (intercept + ({dot_product})) AS margin",
    )
    losses = aggregate_by(
        margins,
        _PAIR_KEY,
        n_rows="count(*)",
        n_inside="count_if(margin < 1)",
        n_wrong="count_if(margin < 0)",
        hinge_loss="sum(greatest(1 - margin, 0))",
    )
    l2_penalty = (
        "aggregate(weights, 0D, (total, weight) -> total + weight * weight) / 2"
    )
    report = pairs.join(broadcast(losses), _PAIR_KEY, "left").fillna(0)
    return report.selectExpr(
        "*", f"{l2_penalty} + {sql.double(c)} * hinge_loss AS objective"
    )


def compute_pair_objectives(
    examples: DataFrame, classifier: PairwiseClassifier
) -> DataFrame:
    """Return a trained linear classifier's per-pair parameters and objectives in ``PAIR_OBJECTIVES_SCHEMA``."""
    return compute_margin_losses(examples, classifier).select(
        *_PAIR_KEY, "n_rows", "weights", "intercept", "objective"
    )


def compute_batch_losses(
    samples: DataFrame,
    classifier: SequenceClassifier,
    batch_size: int = SEQUENCE_BATCH_SIZE,
) -> DataFrame:
    """Compute per-channel accuracy and cross-entropy (mean of batch means and sample mean) for valid samples.

    Batches are ordered by ``sample_id``. Only the last batch can be partial, so only its samples are weighted
    differently. Finding them does not require ranking every sample: Spark applies the ``row_number`` limit
    within each partition before the shuffle.
    """
    totals = aggregate_by(
        _with_loss(samples, classifier),
        ["channel"],
        n_samples="count(*)",
        total_loss="sum(loss)",
        n_correct="count_if(predicted = y)",
    )
    ranked = samples.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY channel ORDER BY sample_id DESC) AS from_end",
    )
    tail_samples = _with_loss(ranked.filter(f"from_end <= {batch_size}"), classifier)
    tail_losses = aggregate_by(
        tail_samples,
        ["channel"],
        last="sort_array(collect_list(struct(from_end, loss))).loss",
    )

    partial_batch_size = f"int(n_samples % {batch_size})"
    partial_batch_loss = f"aggregate(slice(last, 1, {partial_batch_size}), 0D, (total, loss) -> total + loss)"
    extra_weight = f"IF({partial_batch_size} > 0, 1D / {partial_batch_size} - 1D / {batch_size}, 0)"
    return totals.join(tail_losses, "channel").selectExpr(
        "channel",
        "n_samples",
        f"(n_samples + {batch_size - 1}) DIV {batch_size} AS n_batches",
        f"(total_loss / {batch_size} + {extra_weight} * {partial_batch_loss}) / n_batches AS batch_mean_loss",
        "total_loss / n_samples AS sample_mean_loss",
        "100D * n_correct / n_samples AS accuracy_percent",
    )


def _with_loss(samples: DataFrame, classifier: SequenceClassifier) -> DataFrame:
    """Add ``predicted`` and the cross-entropy ``loss``, which is infinite for a class without a logit."""
    classes = sql.array(f"{label}L" for label in classifier.classes)
    target_logit = (
        f"coalesce(get(logits, int(array_position({classes}, y)) - 1), double('-inf'))"
    )
    loss = f"{layers.log_sum_exp('logits', len(classifier.classes))} - {target_logit}"
    return with_sequence_classes(samples, classifier).selectExpr("*", f"{loss} AS loss")
