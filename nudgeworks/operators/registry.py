"""Derive model versions and their approval status from the registry change log.

An *entry* is one version of a model group, with the run and status of its latest change. Selection within
a group uses map-side partial aggregation, so groups with many versions need no special skew handling.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nudgeworks.domain import APPROVAL_STATUSES, APPROVED, GATE_THRESHOLD
from nudgeworks.functions import sql
from nudgeworks.operators import timelines
from nudgeworks.operators.ranking import with_group_position
from nudgeworks.operators.relational import join_skewed_lookup, aggregate_by
from nudgeworks.session import checkpoint_to_shared_dir, create_local_df

ENTRY_KEY = ["model_group", "model_version"]
IS_APPROVED = f"approval_status = {sql.text(APPROVED)}"


def validate_approval_status(approval_status: str) -> None:
    """Raise ``ValueError`` if the approval status is unknown."""
    if approval_status not in APPROVAL_STATUSES:
        raise ValueError(
            f"Unknown approval status {approval_status!r}; expected one of {', '.join(APPROVAL_STATUSES)}"
        )


def get_latest_entries(change_log: DataFrame) -> DataFrame:
    """Return the latest entries of a batch or streaming log. Late-arriving changes never override newer ones."""
    latest = aggregate_by(
        change_log,
        ENTRY_KEY,
        latest="max(struct(changed_at, change_id, run_id, approval_status))",
    )
    return latest.select(*ENTRY_KEY, "latest.run_id", "latest.approval_status")


def build_new_entries(
    runs: DataFrame, registered: DataFrame, approval_status: str = APPROVED
) -> DataFrame:
    """Build entries for finished runs that have an ``accuracy`` and whose ``run_id`` is not in ``registered``.

    Versions are assigned consecutively in order of finish time, starting after the group's highest version.
    """
    validate_approval_status(approval_status)
    evaluated = runs.filter("finished_at IS NOT NULL AND accuracy IS NOT NULL")
    unregistered = evaluated.join(
        registered.select("run_id").distinct(), "run_id", "left_anti"
    )
    pending = checkpoint_to_shared_dir(
        unregistered.select("model_group", "finished_at", "run_id")
    )
    max_versions = aggregate_by(
        registered, ["model_group"], highest="max(model_version)"
    )
    ranked = with_group_position(pending, ["model_group"], ["finished_at", "run_id"])
    return join_skewed_lookup(ranked, max_versions, "model_group").selectExpr(
        "model_group",
        "coalesce(highest, 0) + place + 1 AS model_version",
        "run_id",
        f"{sql.text(approval_status)} AS approval_status",
    )


def approved_with_accuracy(entries: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Inner join approved entries to the checkpointed ``accuracies``, excluding runs with a null ``accuracy``."""
    return entries.filter(IS_APPROVED).join(
        accuracies.filter("accuracy IS NOT NULL"), "run_id"
    )


def select_most_accurate(candidates: DataFrame) -> DataFrame:
    """Select the most accurate candidate per model group, breaking ties by highest version."""
    best = aggregate_by(
        candidates,
        ["model_group"],
        n_candidates="count(*)",
        best="max(struct(accuracy, model_version, run_id))",
    )
    return best.select(
        "model_group",
        "n_candidates",
        "best.model_version",
        "best.run_id",
        "best.accuracy",
    )


def summarize_approvals(entries: DataFrame) -> DataFrame:
    """Return each model group's total and approved version counts, and its latest approved version and run."""
    return aggregate_by(
        entries.selectExpr(
            "*", f"IF({IS_APPROVED}, model_version, NULL) AS approved_version"
        ),
        ["model_group"],
        n_versions="count(*)",
        n_approved="count(approved_version)",
        model_version="max(approved_version)",
        run_id="max_by(run_id, approved_version)",
    )
