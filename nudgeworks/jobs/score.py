"""Batch inference jobs that score new data with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nudgeworks.domain import MODEL_GROUP, SERVED_VERSION, STEP_WIDTH, export_columns
from nudgeworks.functions import codes
from nudgeworks.operators import csv_records, registry, requests, scoring, sequences
from nudgeworks.operators.examples import select_finite_features
from nudgeworks.operators.hooks import Hooks, score_with_hooks
from nudgeworks.session import cached, materialize_scratch_table, repartition_small_scan
from nudgeworks.sources import storage
from nudgeworks.sources.classifier_store import (
    load_classifier,
    load_sharded_classifier,
    filter_versions_by_width,
    read_pairs,
    map_classifiers,
)
from nudgeworks.sources.csv_lines import LINE_KEY, read_lines
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.network_store import (
    load_housing_network,
    load_sequence_classifier,
    load_softmax,
)
from nudgeworks.sources.tables import (
    DEPLOYMENTS,
    HOUSING_BLOCKS,
    INDICATOR_ROWS,
    REGISTRY_LOG,
    SCORE_REQUESTS,
    SEQUENCE_SAMPLES,
)

_RESPONSE_SCHEMA = (
    "request_id bigint, status string, codes array<int>, confidences array<double>, response_json string, "
    "rejected struct<content_type: string, request_body: string>"
)


def transform_files(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    version: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Score a directory tree of CSV files, and write one JSON recommendation per line with its source location.

    Indicator columns are matched by name, up to the model's input width.
    Lines that cannot be scored are written to ``quarantine``, which defaults to a sibling of the output directory.
    A rerun overwrites both. Returns the status and response written for each line.
    """
    quarantine = quarantine or f"{output.rstrip('/')}-quarantine"
    storage.require_disjoint_paths(spark, [source, model], [output, quarantine])
    classifier = load_sharded_classifier(spark, model, version, width=None)
    lines = read_lines(spark, source, names=export_columns(classifier.width))
    examples = csv_records.parse_examples_by_name(lines, classifier.width)
    validated_df = examples.selectExpr(
        *LINE_KEY, "line", "features", "nullif(problem, 'bad_labels') AS problem"
    )
    with cached(validated_df):
        rejected_df = validated_df.filter("problem IS NOT NULL").drop("features")
        storage.write_table(rejected_df, quarantine)
        scored_df = scoring.with_predicted_code(
            validated_df.filter("problem IS NULL"), classifier
        )
        responses_df = scored_df.selectExpr(
            *LINE_KEY, f"{codes.label_struct('predicted')} AS response"
        )
        storage.overwrite_writer(responses_df, output).format("json").save()

    output_df = spark.read.schema(responses_df.schema).json(output)
    quarantined_df = spark.read.schema(rejected_df.schema).parquet(quarantine)
    return output_df.selectExpr(
        *LINE_KEY, "'ok' AS status", "to_json(response) AS response_json"
    ).union(quarantined_df.selectExpr(*LINE_KEY, "problem", "NULL"))


def score_rows(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Score an indicator table with a saved classifier and write a recommendation for each row."""
    classifier = load_classifier(spark, model, version)
    storage.require_disjoint_paths(spark, [source, model], [output])
    return storage.write_and_reload(
        scoring.recommend(INDICATOR_ROWS.read(spark, source), classifier), output
    )


def score_housing(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score a housing table with a saved network and write the predicted house value for each block."""
    predictions = scoring.with_house_values(
        HOUSING_BLOCKS.read(spark, source), load_housing_network(spark, model)
    )
    storage.require_disjoint_paths(spark, [source, model], [output])
    return storage.write_and_reload(predictions.select("block_id", "predicted"), output)


def score_sequences(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    step_width: int = STEP_WIDTH,
) -> DataFrame:
    """Score the sequences in column ``x`` with a saved LSTM and write each row's logits and predicted class."""
    classifier = load_sequence_classifier(spark, model, width=step_width)
    predictions = scoring.with_sequence_classes(
        repartition_small_scan(spark.read.parquet(source)), classifier
    )
    storage.require_disjoint_paths(spark, [source, model], [output])
    return storage.write_and_reload(predictions.drop("x"), output)


def score_summaries(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Write a saved softmax model's probabilities and predicted class for each sample with valid steps."""
    vectors = sequences.build_summary_vectors(
        SEQUENCE_SAMPLES.read(spark, source), "sample_id"
    )
    predictions = scoring.with_softmax_classes(
        vectors, load_softmax(spark, model, sequences.SUMMARY_WIDTH)
    )
    storage.require_disjoint_paths(spark, [source, model], [output])
    return storage.write_and_reload(predictions.drop("features"), output)


def answer_requests(
    spark: SparkSession,
    source: str,
    model: str,
    version: int | None = None,
    hooks: Hooks | None = None,
) -> DataFrame:
    """Score a table of requests using ``hooks``. The default hooks serve a saved classifier."""
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.read(spark, source))
    return score_with_hooks(requests_df, hooks or Hooks(), model, version)


def write_responses(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Score deduplicated requests with a saved classifier of any input width, and write the responses as JSON.

    Rejected requests are written with their status and body instead. Returns the reloaded responses.
    """
    storage.require_disjoint_paths(spark, [source, model], [output])
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.read(spark, source))
    scored_df = requests.score_requests(
        requests_df, load_classifier(spark, model, version, width=None)
    )
    json_expr = f"{requests.response_json()} AS response_json"
    responses_df = scored_df.selectExpr(
        "request_id",
        "status",
        "codes",
        "confidences",
        json_expr,
        requests.REJECTED_PAYLOAD_EXPR,
    )
    storage.overwrite_writer(responses_df, output).format("json").save()
    return read_responses(spark, output)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses written by ``write_responses``."""
    return spark.read.schema(_RESPONSE_SCHEMA).json(path)


def replay_requests(
    spark: SparkSession, source: str, deployments: str, model: str
) -> DataFrame:
    """Replay each logged request against the model version its endpoint was serving at request time."""
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.read(spark, source))
    versioned_df = requests.with_deployed_version(
        requests_df, DEPLOYMENTS.read(spark, deployments)
    )
    return map_classifiers(
        filter_versions_by_width(read_pairs(spark, model)),
        "model_version",
        lambda classifiers, shard_filter: requests.replayed_requests(
            versioned_df.filter(shard_filter), classifiers
        ),
    )


def refresh_recommendations(
    spark: SparkSession,
    source: str,
    registry_log: str,
    model: str,
    output: str,
    base_version: int = SERVED_VERSION,
    model_group: str = MODEL_GROUP,
) -> DataFrame:
    """Incrementally refresh the stored recommendations with the group's latest approved, loadable version.

    The initial load uses ``base_version``. After that, only rows whose recommendation changes are upserted. The
    last applied version and the new one are scored in a single pass, which avoids reading the stored table. Reruns
    are no-ops. Rows are compared with the stored table only if the source changed or the last run was interrupted.
    """
    changes = REGISTRY_LOG.read(spark, registry_log).filter(
        col("model_group") == model_group
    )
    approved_df = registry.get_latest_entries(changes).filter(registry.IS_APPROVED)
    loadable_df = approved_df.join(
        filter_versions_by_width(read_pairs(spark, model)), "model_version", "left_semi"
    )
    target_version = loadable_df.selectExpr(
        f"coalesce(max(model_version), {base_version})"
    ).first()[0]

    table = KeyedTable(
        spark,
        output,
        "row_id bigint, old_code int, code int, set_by_version bigint",
        ["row_id"],
    )
    marker = f"{output}/applied.json"
    inputs = [base_version, storage.table_fingerprint(spark, source)]
    state = (
        storage.read_json(spark, marker)
        if storage.exists(spark, marker) and storage.n_bytes(spark, marker)
        else {}
    )
    applied_version = state["version"] if state.get("inputs") == inputs else None
    if applied_version == target_version:
        return table.read()

    versions = {
        "old_code": base_version,
        "code": target_version,
        "code_so_far": base_version if applied_version is None else applied_version,
    }
    prediction_cols = {
        version: scoring.predicted_code(load_classifier(spark, model, version))
        for version in set(versions.values())
    }
    features_df = select_finite_features(INDICATOR_ROWS.read(spark, source), "row_id")
    scored_df = materialize_scratch_table(
        features_df.select(
            "row_id",
            *(
                prediction_cols[version].alias(name)
                for name, version in versions.items()
            ),
        ),
        "codes",
    )
    recommendations = scored_df.selectExpr(
        "*",
        f"IF(code = old_code, {base_version}L, {target_version}L) AS set_by_version",
    )

    storage.write_bytes(spark, marker)
    if not table.exists():
        table.upsert(
            scored_df.selectExpr(
                "row_id",
                "old_code",
                "old_code AS code",
                f"{base_version}L AS set_by_version",
            )
        )
        applied_version = base_version
    if applied_version is None:
        table.upsert(
            recommendations.join(table.read(), ["row_id", "code"], "left_anti")
        )
    else:
        table.upsert(recommendations.filter("code <> code_so_far"))
    storage.write_json(spark, marker, {"inputs": inputs, "version": target_version})
    return table.read()
