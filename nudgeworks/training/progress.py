"""Training checkpoints that let an interrupted run resume from its last saved epoch."""

import hashlib
import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from nudgeworks.sources import storage

State = dict[str, np.ndarray]


def fingerprint(columns: Sequence[str]) -> str:
    """Return a SQL aggregate expression that hashes the columns' contents independently of row order."""
    return f"string(sum(CAST(xxhash64({', '.join(columns)}) AS decimal(20, 0))))"


class CheckpointStore:
    """Per-epoch checkpoints for one run, stored in a subdirectory named after a hash of the run's inputs.

    A run with different data, initial weights or settings therefore never resumes from these checkpoints.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, start: np.ndarray, *settings: object
    ):
        digest = hashlib.sha256(start.tobytes() + repr(settings).encode()).hexdigest()
        self._spark = spark
        self._folder = f"{base_path}/run-{digest[:16]}"

    def save(self, epoch: int, **state: np.ndarray) -> None:
        """Save the state after ``epoch`` updates. The checkpoint is committed once its ``.done`` marker is written."""
        buffer = io.BytesIO()
        np.savez(buffer, **state)
        storage.write_bytes(
            self._spark, f"{self._folder}/{epoch:06d}.npz", buffer.getvalue()
        )
        storage.write_bytes(self._spark, f"{self._folder}/{epoch:06d}.done")

    def latest(self, max_epoch: int) -> tuple[int, State]:
        """Return the latest saved epoch at or before ``max_epoch`` and its state, or ``(0, {})`` if there is none."""
        saved_epochs = (
            int(name.removesuffix(".done"))
            for name in storage.glob_paths(self._spark, self._folder, "*.done")
        )
        epoch = max((epoch for epoch in saved_epochs if epoch <= max_epoch), default=0)
        if not epoch:
            return 0, {}
        return epoch, dict(
            np.load(
                io.BytesIO(
                    storage.read_bytes(self._spark, f"{self._folder}/{epoch:06d}.npz")
                )
            )
        )
