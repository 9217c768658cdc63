"""Input tables and their declared schemas. Timestamps have no time zone and are interpreted as UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import HOUSING_COLUMNS, INDICATORS, LABEL_COLUMNS
from nudgeworks.session import get_parallelism
from nudgeworks.sources import storage

_BATCH_BYTES_PER_CORE = 512 << 20


def columns_of_type(names: tuple[str, ...], sql_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"`{name}` {sql_type}" for name in names)


@dataclass(frozen=True)
class TableSpec:
    """A Parquet table definition: its default name within a data directory, and its schema."""

    name: str
    schema: str

    def within(self, data_dir: str) -> str:
        """Return the table's path in a data directory."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table at ``location`` with the declared schema."""
        storage.require_exists(spark, location, f"{self.name} table")
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.within(data_dir))

    def stream(
        self, spark: SparkSession, location: str, in_portions: bool = True
    ) -> DataFrame:
        """Read the files arriving in a directory, or a single file, as a stream.

        With ``in_portions``, a large backlog is split into several micro-batches, so an interruption loses little work.
        """
        storage.require_exists(spark, location, f"{self.name} table")
        reader = spark.readStream.schema(self.schema)
        if in_portions:
            reader = reader.option(
                "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * get_parallelism(spark)
            )
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, slash, name = location.rstrip("/").rpartition("/")
        return reader.parquet(
            f"{parent}{slash}{{{name}}}"
            if storage.is_parquet_path(location)
            else location
        )


INDICATOR_ROWS = TableSpec(
    "indicator_rows",
    "row_id bigint, course_id bigint, exported_at timestamp_ntz, "
    f"{columns_of_type(INDICATORS, 'double')}, {columns_of_type(LABEL_COLUMNS, 'int')}",
)
EXPORT_FILES = TableSpec(
    "export_files", "file_path string, modified_at timestamp_ntz, file_text string"
)
SCORE_REQUESTS = TableSpec(
    "score_requests",
    "request_id bigint, received_at timestamp_ntz, endpoint_name string, content_type string, request_body string",
)
HOUSING_BLOCKS = TableSpec(
    "housing_blocks",
    f"block_id bigint, channel string, {columns_of_type(HOUSING_COLUMNS, 'double')}",
)
SEQUENCE_SAMPLES = TableSpec(
    "sequence_samples",
    "sample_id bigint, channel string, x array<array<float>>, y bigint",
)
ACTIVITY_STEPS = TableSpec(
    "activity_steps",
    "step_id bigint, learner_id bigint, recorded_at timestamp_ntz, readings array<float>",
)
ARTIFACTS_TYPE = "array<struct<file_path: string, members: array<string>>>"
TRAINING_RUNS = TableSpec(
    "training_runs",
    f"run_id bigint, model_group string, finished_at timestamp_ntz, report_json string, artifacts {ARTIFACTS_TYPE}",
)
REGISTRY_LOG = TableSpec(
    "registry_log",
    "change_id bigint, model_group string, model_version bigint, run_id bigint, "
    "approval_status string, changed_at timestamp_ntz",
)
DEPLOYMENTS = TableSpec(
    "deployments",
    "endpoint_name string, deployed_at timestamp_ntz, model_version bigint",
)
SVM_PAIRS = TableSpec(
    "svm_pairs",
    "model_version bigint, class_a int, class_b int, weights array<double>, intercept double, "
    "prob_a double, prob_b double",
)
KERNEL_PAIRS = TableSpec(
    "kernel_pairs",
    "model_name string, class_a int, class_b int, kernel string, poly_degree int, gamma double, "
    "vectors array<array<double>>, coefs array<double>, intercept double",
)
NET_LAYERS = TableSpec(
    "net_layers",
    "model_name string, layer_name string, weights array<array<double>>, bias array<double>",
)
