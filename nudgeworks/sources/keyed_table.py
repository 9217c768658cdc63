"""Upserts on plain Parquet directories."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from nudgeworks.session import create_local_df
from nudgeworks.sources import storage

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_DELTAS_PER_SNAPSHOT = 8


class KeyedTable:
    """A merge-on-read table with one row per key. Concurrent writers are not supported.

    Each write adds a numbered directory, either a snapshot or a delta of changed rows, which is committed once Spark
    writes its ``_SUCCESS`` marker. Interrupted writes are therefore invisible to readers, and retries are
    idempotent. Files are never deleted: directories older than the latest snapshot are left to a retention policy.

    With ``n_buckets``, each directory is partitioned by a hash of the first key column, and snapshots are taken per
    bucket. A write then reads and rewrites only the affected buckets. A table's bucket count must not change,
    but it is not needed to read the full table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._bucket = (
            n_buckets
            and f"concat(pmod(xxhash64({key[0]}), {n_buckets}), '-of-{n_buckets}')"
        )
        self._n_buckets = n_buckets

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._rows_in(self._live_folders().values())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the buckets that the keys in ``df`` hash to."""
        active_folders = self._live_folders()
        buckets = df.selectExpr(self._bucket).distinct().collect()
        return self._rows_in(
            [
                active_folders[bucket]
                for (bucket,) in buckets
                if bucket in active_folders
            ]
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing stored rows with matching keys. Keys in ``df`` must be unique."""
        self._add(df.select(self._columns), _CHANGES if self.exists() else _SNAPSHOT)
        if to_compact := [
            folders
            for folders in self._live_folders().values()
            if len(folders) > _DELTAS_PER_SNAPSHOT
        ]:
            self._add(self._rows_in(to_compact), _SNAPSHOT)

    def upsert_row(self, values: Sequence) -> None:
        """Upsert a single row, with values in the table's column order."""
        self.upsert(create_local_df(self._spark, self._schema, [values]))

    def merge(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows of ``df``."""
        self.upsert(
            df.select(self._columns).subtract(self.read()) if self.exists() else df
        )

    def mirror(self, df: DataFrame) -> None:
        """Upsert ``df`` and delete all other keys. Skips the write if the table already matches ``df``."""
        if self._bucket:
            raise ValueError("A table with buckets cannot lose keys")
        df = df.select(self._columns)
        if self.exists():
            current_df = self.read()
            if df.subtract(current_df).union(current_df.subtract(df)).isEmpty():
                return
        self._add(df, _SNAPSHOT)

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each bucket to its latest committed snapshot and the deltas committed since."""
        committed = [
            marker.partition("/")[0] for marker in self._matching("[0-9]*-*/_SUCCESS")
        ]
        partition_folders = self._matching("[0-9]*-*/bucket=*")
        active_folders = {}
        for folder in partition_folders or committed:
            version_folder, _, bucket = folder.partition("/bucket=")
            if (
                self._n_buckets
                and bucket
                and not bucket.endswith(f"-of-{self._n_buckets}")
            ):
                raise ValueError(
                    f"The table at {self._location} has bucket {bucket}, not {self._n_buckets} buckets"
                )
            if version_folder in committed:
                active_folders[bucket] = (
                    [folder]
                    if version_folder.endswith(_SNAPSHOT)
                    else [*active_folders.get(bucket, ()), folder]
                )
        return active_folders

    def _matching(self, pattern: str) -> list[str]:
        return storage.glob_paths(self._spark, self._location, pattern)

    def _add(self, df: DataFrame, write_type: str) -> None:
        existing_folders = self._matching("[0-9]*-*")
        next_version = (
            int(existing_folders[-1].partition("-")[0]) + 1 if existing_folders else 1
        )
        writer = df.write
        if self._bucket:
            bucketed_df = df.selectExpr("*", f"{self._bucket} AS bucket").hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self._location}/{next_version:09d}-{write_type}")

    def _rows_in(self, buckets: Collection[list[str]]) -> DataFrame:
        """Read the snapshots of the given buckets and apply the latest change for each key."""
        folders = [folder for bucket_folders in buckets for folder in bucket_folders]
        snapshots, deltas = (
            [folder for folder in folders if write_type in folder]
            for write_type in (_SNAPSHOT, _CHANGES)
        )
        if not deltas:
            return self._scan(snapshots)
        updates_df = self._scan(deltas)
        if len(deltas) > 1:
            # Directories are numbered sequentially, so file paths sort in write order.
            latest_row = expr(
                f"max_by(struct({', '.join(self._columns)}), _metadata.file_path) AS newest"
            )
            updates_df = (
                updates_df.groupBy(self._key).agg(latest_row).select("newest.*")
            )
        updated_keys_df = updates_df.selectExpr(
            *(f"{name} AS newer_{name}" for name in self._key)
        )
        join_condition = expr(
            " AND ".join(f"{name} <=> newer_{name}" for name in self._key)
        )
        return (
            self._scan(snapshots)
            .join(updated_keys_df, join_condition, "left_anti")
            .union(updates_df)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, self._schema, [])
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._location}/{folder}" for folder in folders)
        )
