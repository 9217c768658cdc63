"""Queries that train and save a model, then return its parameters, metrics or predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nudgeworks.domain import SERVED_VERSION, WIDE_INDICATORS
from nudgeworks.jobs import classifiers, networks, score
from nudgeworks.jobs.end_to_end import release_and_serve, run_end_to_end
from nudgeworks.operators.examples import select_valid_examples
from nudgeworks.operators.losses import compute_pair_objectives
from nudgeworks.session import new_scratch_location, repartition_small_scan
from nudgeworks.sources.tables import (
    EXPORT_FILES,
    HOUSING_BLOCKS,
    INDICATOR_ROWS,
    NET_LAYERS,
    REGISTRY_LOG,
    SCORE_REQUESTS,
    SEQUENCE_SAMPLES,
    SVM_PAIRS,
)


def end_to_end_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw exports through registration and conditional deployment, and return the outcome."""
    output_path = new_scratch_location(spark, "end-to-end")
    return run_end_to_end(
        spark,
        EXPORT_FILES.within(data_dir),
        output_path,
        REGISTRY_LOG.within(data_dir),
        probability=False,
    )


def release_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the metric gate to a new calibrated model, then score all requests with whichever version is served."""
    exports_path, requests_path, base_model_path, log_path = (
        table.within(data_dir)
        for table in (EXPORT_FILES, SCORE_REQUESTS, SVM_PAIRS, REGISTRY_LOG)
    )
    responses = release_and_serve(
        spark,
        exports_path,
        requests_path,
        new_scratch_location(spark, "release"),
        base_model_path,
        SERVED_VERSION,
        log_path,
    )
    return responses.select(
        "request_id", "model_version", "accuracy", "codes", "confidences"
    )


def tune_and_serve_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the 13-indicator exports and return the best model's hyperparameters and response per request."""
    base_dir = new_scratch_location(spark, "wide")
    exports_path = EXPORT_FILES.within(data_dir)
    cv_results = classifiers.tune_classifier(
        spark,
        exports_path,
        f"{base_dir}/model",
        probability=False,
        n_indicators=WIDE_INDICATORS,
    )
    best_params = cv_results.filter("is_best").drop("fold_f1", "is_best").first()
    responses = score.write_responses(
        spark,
        SCORE_REQUESTS.within(data_dir),
        f"{base_dir}/model",
        f"{base_dir}/responses",
    )
    return responses.select(
        "request_id",
        *(lit(value).alias(name) for name, value in best_params.asDict().items()),
        "codes",
    )


def train_linear_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on all valid rows and return each class pair's weights and objective."""
    model_path = new_scratch_location(spark, "linear-model")
    classifier = classifiers.train_classifier(
        spark, INDICATOR_ROWS.within(data_dir), model_path, probability=False
    )
    examples = select_valid_examples(INDICATOR_ROWS.load(spark, data_dir), "row_id")
    return compute_pair_objectives(
        repartition_small_scan(examples, "row_id"), classifier
    )


def grid_search_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated weighted F1 of all 72 hyperparameter combinations; refit and save the best."""
    model_path = new_scratch_location(spark, "tuned-model")
    return classifiers.tune_classifier(
        spark, INDICATOR_ROWS.within(data_dir), model_path, probability=False
    )


def train_poly_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cubic-kernel SVM on 80% of the valid rows and return predictions for all valid rows."""
    model_path = new_scratch_location(spark, "cubic-model")
    return classifiers.train_and_hold_out(
        spark, INDICATOR_ROWS.within(data_dir), model_path, kernel="poly"
    )


def train_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF-kernel SVM on 80% of the valid rows and return predictions for all valid rows."""
    model_path = new_scratch_location(spark, "radial-model")
    return classifiers.train_and_hold_out(
        spark, INDICATOR_ROWS.within(data_dir), model_path, kernel="rbf"
    )


def train_calibrated_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on an 80% split and return predictions and class probabilities for all valid rows."""
    model_path = new_scratch_location(spark, "calibrated-model")
    return classifiers.train_and_hold_out(
        spark, INDICATOR_ROWS.within(data_dir), model_path, probability=True
    )


def cross_validate_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold linear SVM predictions for all valid rows."""
    return classifiers.cross_validate(
        spark,
        INDICATOR_ROWS.within(data_dir),
        new_scratch_location(spark, "folds-report"),
    )


def train_svm_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM per course and return each class pair's weights and objective."""
    return classifiers.train_per_course(
        spark,
        INDICATOR_ROWS.within(data_dir),
        new_scratch_location(spark, "course-models"),
    )


def fit_pair_sigmoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the served classifier's pairwise calibration sigmoids on the current labelled rows."""
    return classifiers.recalibrate(
        spark,
        INDICATOR_ROWS.within(data_dir),
        SVM_PAIRS.within(data_dir),
        SERVED_VERSION,
    )


def train_housing_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the housing network on mini-batches for 100 epochs and return its test predictions."""
    blocks_path = HOUSING_BLOCKS.within(data_dir)
    return networks.train_housing(
        spark, blocks_path, blocks_path, new_scratch_location(spark, "housing-model")
    )


def housing_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the housing network's train and test error for each of 100 epochs of mini-batch training.

    Errors are in squared house-value units.
    """
    blocks_path = HOUSING_BLOCKS.within(data_dir)
    model_path = new_scratch_location(spark, "housing-model")
    networks.train_housing(spark, blocks_path, blocks_path, model_path)
    return networks.read_learning_curve(spark, f"{model_path}/1")


def housing_net_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the housing network's exact learning curve over 100 full-batch steps from its saved initial weights."""
    model_path = new_scratch_location(spark, "housing-descent")
    return networks.descend_housing(
        spark, HOUSING_BLOCKS.within(data_dir), NET_LAYERS.within(data_dir), model_path
    )


def housing_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear model of house values and return it with its train and test errors."""
    return networks.fit_housing_baseline(spark, HOUSING_BLOCKS.within(data_dir))


def train_sequence_lstm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new two-layer LSTM on mini-batches for 10 epochs and return its test predictions."""
    samples_path = SEQUENCE_SAMPLES.within(data_dir)
    return networks.train_lstm(
        spark, samples_path, samples_path, new_scratch_location(spark, "sequence-model")
    )


def sequence_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new LSTM's train and test loss and accuracy for each of 10 epochs of mini-batch training."""
    samples_path = SEQUENCE_SAMPLES.within(data_dir)
    model_path = new_scratch_location(spark, "sequence-model")
    networks.train_lstm(spark, samples_path, samples_path, model_path)
    return networks.read_learning_curve(spark, model_path)


def finetune_sequence_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved LSTM for 10 full-batch steps and return its exact learning curve."""
    model_path = new_scratch_location(spark, "finetuned-model")
    return networks.finetune_lstm(
        spark,
        SEQUENCE_SAMPLES.within(data_dir),
        NET_LAYERS.within(data_dir),
        model_path,
    )


def train_sequence_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on sequence summary features and return each valid sample's class probabilities."""
    return networks.train_softmax(
        spark,
        SEQUENCE_SAMPLES.within(data_dir),
        new_scratch_location(spark, "softmax-model"),
    )
