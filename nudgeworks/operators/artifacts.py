"""Locate the model file among the artifacts in a run's model folder."""

from pyspark.sql import DataFrame


def resolve_model_files(runs: DataFrame) -> DataFrame:
    """Resolve each run's evaluation and serving model paths, using ``archive!member`` for archived models.

    Evaluation only searches an archive named ``model.tar.gz``. Serving prefers a standalone ``.joblib`` file
    to any ``.tar.gz`` archive. If several paths match, the first in byte order is used, so the result does
    not depend on directory listing order.
    """
    evaluation_path = _archived_model_path_sql(
        _first_path_sql("substring_index(path, '/', -1) = 'model.tar.gz'")
    )
    standalone_path = _first_path_sql("endswith(path, '.joblib')")
    archived_path = _archived_model_path_sql(
        _first_path_sql("endswith(path, '.tar.gz')")
    )
    model_paths = runs.selectExpr(
        "run_id",
        f"{evaluation_path} AS evaluation_model",
        f"coalesce({standalone_path}, {archived_path}) AS serving_model",
    )
    return model_paths.distinct()


def _first_path_sql(condition: str) -> str:
    return f"array_min(filter(artifacts.file_path, path -> {condition}))"


def _archived_model_path_sql(archive: str) -> str:
    entries = "filter(artifacts, entry -> entry.file_path = archive AND entry.members IS NOT NULL)"
    member = rf"array_min(filter(flatten({entries}.members), member -> member RLIKE r'(?i)\.joblib\z'))"
    return f"transform(array({archive}), archive -> concat(archive, '!', {member}))[0]"
