"""Streaming job that tracks the latest approved version of each model group from the registry change log."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.operators import registry
from nudgeworks.operators.relational import join_skewed_lookup
from nudgeworks.session import checkpoint_to_shared_dir
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.tables import REGISTRY_LOG
from nudgeworks.streaming.running import N_BUCKETS, run_stream

_ENTRIES_SCHEMA = (
    "model_group string, model_version bigint, run_id bigint, approval_status string"
)
_GROUPS_SCHEMA = "model_group string, n_versions bigint, n_approved bigint, model_version bigint, run_id bigint"


def follow_approvals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Maintain each group's highest approved version in ``output/groups``, rolling back if an approval is withdrawn.

    The streaming state holds the latest change per version, so a hot group is distributed across all tasks.
    Changed versions are upserted into ``output/entries``, and the affected groups are re-aggregated from the
    buckets that contain them.
    """
    entries_table = KeyedTable(
        spark, f"{output}/entries", _ENTRIES_SCHEMA, registry.ENTRY_KEY, n_buckets
    )
    groups_table = KeyedTable(
        spark, f"{output}/groups", _GROUPS_SCHEMA, ["model_group"], n_buckets
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes_df = checkpoint_to_shared_dir(batch_df)
        entries_table.upsert(changes_df)
        affected_df = join_skewed_lookup(
            entries_table.read_near(changes_df),
            changes_df.select("model_group").distinct(),
            "model_group",
            "left_semi",
        )
        groups_table.upsert(registry.summarize_approvals(affected_df))

    latest_df = registry.get_latest_entries(REGISTRY_LOG.stream(spark, source))
    run_stream(
        spark,
        latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        every,
    )
    return groups_table.read()
