"""Check that every query expressible in SQL matches its reference SQL on typical and edge-case tables."""

import pytest

from nudgeworks.plans import (
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    preparation,
    preparation_sql,
    release,
    release_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_duckdb_query

QUERY_SQL_PAIRS = [
    (exports.csv_tree_manifest, exports_sql.FILE_MANIFEST),
    (exports.empty_folder_guard, exports_sql.FOLDER_CONTENTS),
    (exports.infer_csv_types, exports_sql.COLUMN_TYPES),
    (exports.union_schema_report, exports_sql.UNION_SCHEMA),
    (exports.load_channel_first_11, exports_sql.LEADING_INDICATOR_EXAMPLES),
    (exports.load_channel_last_4, exports_sql.TRAILING_LABEL_EXAMPLES),
    (exports.csv_round_trip, exports_sql.CSV_ROUND_TRIP_ROWS),
    (preparation.encode_intervention_codes, preparation_sql.ENCODED_LABELS),
    (preparation.decode_class_codes, preparation_sql.DECODED_CODES),
    (preparation.stable_hash_split, preparation_sql.HASH_SPLIT),
    (preparation.stratified_folds, preparation_sql.STRATIFIED_FOLDS),
    (preparation.resolve_param_grid, preparation_sql.RESOLVED_GRID),
    (preparation.poly_feature_map, preparation_sql.QUADRATIC_FEATURES),
    (preparation.sequence_shape_report, preparation_sql.SEQUENCE_SHAPES),
    (preparation.sequence_summary_features, preparation_sql.SEQUENCE_SUMMARIES),
    (preparation.build_sequence_tensors, preparation_sql.LEARNER_SEQUENCES),
    (scoring.score_indicator_rows, scoring_sql.ROW_RECOMMENDATIONS),
    (scoring.score_kernel_models, scoring_sql.KERNEL_PREDICTIONS),
    (scoring.batch_transform_job, scoring_sql.LINE_RESPONSES),
    (scoring.parse_score_requests, scoring_sql.REQUEST_ROWS),
    (scoring.replay_requests_as_deployed, scoring_sql.REPLAYED_RESPONSES),
    (scoring.rescore_on_promotion, scoring_sql.PROMOTED_RECOMMENDATIONS),
    (scoring.predict_housing_values, scoring_sql.HOUSE_VALUES),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.classification_report, evaluation_sql.CLASS_REPORT),
    (evaluation.intervention_metrics, evaluation_sql.INTERVENTION_SCORES),
    (evaluation.evaluate_by_course, evaluation_sql.COURSE_SCORES),
    (evaluation.version_leaderboard, evaluation_sql.VERSION_RANKING),
    (evaluation.majority_baseline, evaluation_sql.MAJORITY_ACCURACY),
    (evaluation.margin_loss_report, evaluation_sql.MARGIN_LOSSES),
    (evaluation.housing_mse, evaluation_sql.HOUSING_ERRORS),
    (release.flatten_metric_reports, release_sql.FLAT_METRICS),
    (release.locate_model_artifact, release_sql.MODEL_FILES),
    (release.metric_gate_job, release_sql.GATE_DECISIONS),
    (release.register_models_job, release_sql.MERGED_REGISTRY),
    (release.deploy_approved_job, release_sql.SERVED_VERSIONS),
    (release.best_approved_version, release_sql.MOST_ACCURATE_VERSIONS),
    (streams.serve_requests_stream, streams_sql.REQUEST_RESPONSES),
    (streams.serve_promotions_stream, streams_sql.PROMOTED_RESPONSES),
    (streams.stream_ingest_exports, streams_sql.INGESTED_EXAMPLES),
    (streams.stream_endpoint_recommendations, streams_sql.DAILY_ENDPOINT_STATS),
    (streams.stream_daily_accuracy_gate, streams_sql.DAILY_ACCURACY),
    (streams.stream_approved_versions, streams_sql.APPROVED_VERSIONS),
]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_duckdb_query(data_dir, statement)
    )
