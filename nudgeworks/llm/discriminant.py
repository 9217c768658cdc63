"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and then towards a scaled identity matrix, so it stays positive definite even with few or near-identical
examples. The score is the posterior probability, computed from the difference of the two log densities.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from nudgeworks.functions import sql
from nudgeworks.llm.columns import temp_column_name, with_struct_fields
from nudgeworks.llm.text_statistics import RATIOS

# Log-transformed sizes and square-root-transformed ratios are much closer to Gaussian than the raw statistics.
FEATURES = (
    "ln(1 + n_words)",
    "ln(1 + mean_word_length)",
    *(f"sqrt({name})" for name in RATIOS if name.endswith("_share")),
)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """One class's mean, the lower Cholesky factor of its covariance, and its number of examples."""

    mean: np.ndarray
    factor: np.ndarray
    n_examples: int

    def log_density(self, features_col: str) -> str:
        """Build the SQL for log(class size * density) of a feature array, up to a constant shared by both classes."""
        centred = [
            f"({features_col}[{i}] - {sql.double(mean)})"
            for i, mean in enumerate(self.mean)
        ]
        whitened = (
            " + ".join(
                f"{sql.double(weight)} * {value}"
                for weight, value in zip(row[: i + 1], centred, strict=False)
            )
            for i, row in enumerate(np.linalg.inv(self.factor))
        )
        mahalanobis = " + ".join(f"pow({value}, 2)" for value in whitened)
        return f"({sql.double(np.log(self.n_examples) - np.log(np.diag(self.factor)).sum())} - ({mahalanobis}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    """The class density of each label seen in training: 0 for poor, 1 for good."""

    classes: dict[int, ClassDensity]

    def probability(self, features_col: str) -> Column:
        """Return the posterior probability of label 1 for a feature array column."""
        if len(self.classes) < 2:
            return lit(float(next(iter(self.classes), 0.5)))
        return expr(
            f"1 / (1 + exp({self.classes[0].log_density(features_col)} - {self.classes[1].log_density(features_col)}))"
        )


def fit_quality_model(
    examples: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit the model in one aggregation over all rows that have text statistics and a label of 0 or 1.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight of the
    identity, scaled by each feature's total variance. Rows are not deduplicated. If only one label is present, the
    model scores every text with that label; with no examples, it scores 0.5.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    moments = _class_moments(examples, label_col)
    if not moments:
        return QualityModel({})
    sizes, means, covariances = (
        np.array(values) for values in zip(*moments.values(), strict=True)
    )
    pooled_cov = np.average(covariances, axis=0, weights=sizes)
    between_class_var = np.average(
        (means - np.average(means, axis=0, weights=sizes)) ** 2, axis=0, weights=sizes
    )
    total_var = np.diag(pooled_cov) + between_class_var + _MIN_VARIANCE

    def fit_density(
        n_examples: int, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrinkage_target = np.diag(total_var) * np.mean(
            np.diag(blended_cov) / total_var
        )
        shrunk_cov = (
            (1 - shrinkage) * blended_cov
            + shrinkage * shrinkage_target
            + _MIN_VARIANCE * np.eye(len(mean))
        )
        return ClassDensity(mean, np.linalg.cholesky(shrunk_cov), n_examples)

    return QualityModel(
        {label: fit_density(*class_moments) for label, class_moments in moments.items()}
    )


def with_quality(
    stats_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) to a DataFrame of text statistics.

    Null and empty texts are scored like any other, using their all-zero statistics. Requires no shuffle.
    """
    features_col = temp_column_name()
    score_col = temp_column_name()
    scored_df = with_struct_fields(
        stats_df, struct(expr(sql.array(FEATURES)).alias(features_col))
    )
    scored_df = with_struct_fields(
        scored_df, struct(F.round(model.probability(features_col), 9).alias(score_col))
    )
    output_cols = {
        "score": col(score_col),
        "predicted": (col(score_col) >= threshold).cast("int"),
    }
    return scored_df.withColumns(output_cols).drop(features_col, score_col)


def _class_moments(
    examples: DataFrame, label_col: str
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Compute the example count, mean and covariance for each label."""
    features_df = examples.filter(col(label_col).isin(0, 1)).select(
        col(label_col).cast("int").alias("label"),
        expr(sql.array(["1D", *FEATURES])).alias("point"),
    )
    products = "posexplode(flatten(transform(point, a -> transform(point, b -> a * b)))) AS (cell, product)"
    n_dims = len(FEATURES) + 1
    sums = np.zeros((2, n_dims, n_dims))
    for label, cell, total in (
        features_df.selectExpr("label", products)
        .groupBy("label", "cell")
        .sum("product")
        .collect()
    ):
        sums[label].flat[cell] = total
    moments = {}
    for label in np.flatnonzero(sums[:, 0, 0]).tolist():
        raw_moments = sums[label] / sums[label, 0, 0]
        mean = raw_moments[0, 1:]
        moments[label] = (
            int(sums[label, 0, 0]),
            mean,
            raw_moments[1:, 1:] - np.outer(mean, mean),
        )
    return moments
