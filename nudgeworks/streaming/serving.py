"""Streaming implementation of the scoring endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nudgeworks.domain import MODEL_GROUP
from nudgeworks.jobs.release import serving_history
from nudgeworks.operators import requests, timelines
from nudgeworks.operators.hooks import Hooks, score_with_hooks
from nudgeworks.session import cached, checkpoint_to_shared_dir, create_local_df
from nudgeworks.sources import storage
from nudgeworks.sources.classifier_store import (
    load_classifier,
    filter_uniform_width_versions,
    read_pairs,
    map_classifiers,
)
from nudgeworks.sources.tables import SCORE_REQUESTS
from nudgeworks.streaming.running import batch_partition_path, run_stream

_RESPONSES_SCHEMA = (
    "request_id bigint, model_version bigint, status string, codes array<int>, response_json string, "
    "rejected struct<content_type: string, request_body: string>"
)


def serve_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    version: int | None = None,
    every: str | None = None,
    hooks: Hooks | None = None,
) -> DataFrame:
    """Deduplicate, validate and score requests, and write the responses as JSON.

    The output is partitioned by status: successful responses go under ``status=ok`` and rejected requests under their
    rejection reason. If ``hooks`` is given, user code handles model loading, parsing and prediction.
    """
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.stream(spark, source))
    if hooks:
        responses_df = score_with_hooks(requests_df, hooks, model, version)
    else:
        responses_df = requests.score_requests(
            requests_df, load_classifier(spark, model, version, width=None)
        ).selectExpr(
            "request_id",
            "status",
            f"{requests.response_json()} AS response_json",
            requests.REJECTED_PAYLOAD_EXPR,
        )
    writer = (
        responses_df.writeStream.format("json")
        .option("path", output)
        .partitionBy("status")
    )
    run_stream(spark, writer, checkpoint, every)
    return (
        spark.read.schema(responses_df.schema).json(output).select(responses_df.columns)
    )


def serve_deployed(
    spark: SparkSession,
    source: str,
    serving: str,
    model: str,
    output: str,
    checkpoint: str,
    model_group: str = MODEL_GROUP,
    every: str | None = None,
) -> DataFrame:
    """Score each request once, using the model version that was deployed when it was received.

    The serving history (see ``release.record_deployments``) and the stored linear models are reloaded for every
    micro-batch, so a promotion or withdrawal takes effect without a restart. Requests are validated against their
    version's feature count. A request gets the status ``no_model`` if no version is deployed or that version is not
    stored. A micro-batch that was already written is skipped on replay, so responses never change.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        batch_path = batch_partition_path(output, batch_id)
        with cached(batch_df):
            # count() also runs the deduplication, whose state must be committed even if nothing is written.
            if not batch_df.count() or storage.exists(
                session, f"{batch_path}/_SUCCESS"
            ):
                return
            history_df = (
                serving_history(session, serving)
                .read()
                .filter(col("model_group") == model_group)
            )
            versioned_df = timelines.with_value_as_of(
                batch_df, "received_at", history_df, "model_version"
            )
            pairs_df = read_pairs(session, model).join(
                versioned_df.select("model_version").distinct(),
                "model_version",
                "left_semi",
            )

            def score_subset(classifiers: dict, predicate: str) -> DataFrame:
                return requests.replayed_requests(
                    versioned_df.filter(predicate),
                    classifiers,
                    "content_type",
                    "request_body",
                )

            scored_df = map_classifiers(
                checkpoint_to_shared_dir(filter_uniform_width_versions(pairs_df)),
                "model_version",
                score_subset,
                width=None,
            )
            responses_df = scored_df.selectExpr(
                "*",
                f"{requests.response_json()} AS response_json",
                requests.REJECTED_PAYLOAD_EXPR,
            )
            storage.overwrite_writer(
                responses_df.drop("content_type", "request_body"), batch_path
            ).format("json").save()

    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.stream(spark, source))
    run_stream(
        spark, requests_df.writeStream.foreachBatch(score_batch), checkpoint, every
    )
    if not storage.exists(spark, output):
        return create_local_df(spark, _RESPONSES_SCHEMA, [])
    return spark.read.schema(_RESPONSES_SCHEMA).json(output).drop("batch_id")
