"""Streaming job that classifies each learner from their most recent activity steps."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from nudgeworks.domain import SEQUENCE_STEPS
from nudgeworks.functions import sql
from nudgeworks.functions.arrow import to_vector
from nudgeworks.operators import sequences
from nudgeworks.operators.scoring import with_sequence_classes
from nudgeworks.session import cached
from nudgeworks.sources import storage
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.network_store import load_sequence_classifier
from nudgeworks.sources.tables import ACTIVITY_STEPS
from nudgeworks.streaming.running import N_BUCKETS, batch_partition_path, run_stream

_RECENT_STEPS_SCHEMA = "learner_id bigint, n_steps int, last_step_id bigint"
_STATE_SCHEMA = (
    "ticks array<bigint>, step_ids array<bigint>, readings array<array<float>>"
)


def classify_learners(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    length: int = SEQUENCE_STEPS,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Reclassify the learners who have new steps, and upsert them into ``output/learners``.

    Each learner's recent steps are kept in the state store, so a micro-batch's cost scales with its input and the
    history is never read back from the output. Late-arriving steps are inserted in event-time order.
    """
    classifier = load_sequence_classifier(spark, model)
    schema = f"{_RECENT_STEPS_SCHEMA}, logits array<double>, predicted int"
    learners_table = KeyedTable(
        spark, f"{output}/learners", schema, ["learner_id"], n_buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_df = batch_df.where("unusable IS NOT NULL").select("unusable.*")
            storage.write_table(
                quarantine_df, batch_partition_path(f"{output}/quarantine", batch_id)
            )
            learners_table.upsert(
                with_sequence_classes(batch_df.where("unusable IS NULL"), classifier)
            )

    steps_df = ACTIVITY_STEPS.stream(spark, source)
    validated_df = steps_df.selectExpr("*", f"{sequences.STEP_ERROR_EXPR} AS problem")
    invalid_df = validated_df.where("problem IS NOT NULL").selectExpr(
        "struct(*) AS unusable"
    )
    updates_df = _track_recent_steps(
        sequences.filter_valid_steps(steps_df), length
    ).unionByName(invalid_df, allowMissingColumns=True)
    run_stream(
        spark,
        updates_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )
    return learners_table.read()


def latest_steps_per_learner(steps: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each learner's last ``length`` distinct steps within a record batch."""
    keys = np.column_stack(
        [to_vector(steps[name]) for name in ("learner_id", "tick", "step_id")]
    )
    unique_keys, row_indices = np.unique(keys, axis=0, return_index=True)
    recency_rank = (
        np.searchsorted(unique_keys[:, 0], unique_keys[:, 0], side="right")
        - np.arange(len(unique_keys))
        - 1
    )
    return steps.take(row_indices[recency_rank < length])


def _track_recent_steps(steps_df: DataFrame, length: int) -> DataFrame:
    """Emit one row per learner with new steps, with their last ``length`` steps in ``x``, oldest first.

    Each learner is processed in separate pandas DataFrames, where per-column overhead far outweighs the cost of
    the few values they hold. They are therefore read and built row by row.
    """
    schema = StructType.fromDDL(f"{_RECENT_STEPS_SCHEMA}, x array<array<float>>")
    columns = pd.Index(schema.names)

    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (latest_steps_per_learner(batch, length) for batch in batches)

    def update_state(
        key: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        recent_steps = list(zip(*state.get)) if state.exists else []
        for pdf in pdfs:
            recent_steps += (
                (ts, step_id, values.tolist())
                for _, ts, step_id, values in pdf.to_numpy(object).tolist()
            )
            recent_steps = sorted({step[:2]: step for step in recent_steps}.values())[
                -length:
            ]
        timestamps, step_ids, readings = map(list, zip(*recent_steps))
        state.update((timestamps, step_ids, readings))
        row = [*key, len(recent_steps), step_ids[-1], readings]
        yield pd.DataFrame(np.array([row], dtype=object), columns=columns, dtype=object)

    # Prune older steps before the shuffle to limit skew from very active learners.
    events_df = steps_df.selectExpr(
        "learner_id",
        f"{sql.to_epoch_micros('recorded_at')} AS tick",
        "step_id",
        "readings",
    )
    by_learner = events_df.mapInArrow(prune_batches, events_df.schema).groupBy(
        "learner_id"
    )
    return by_learner.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
