"""Read and write the CSV directories used to pass data between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import INDICATORS, INTERVENTIONS, LABEL_COLUMNS
from nudgeworks.sources import storage
from nudgeworks.sources.tables import columns_of_type

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_SCHEMA = (
    f"{columns_of_type(INDICATORS, 'double')}, {columns_of_type(INTERVENTIONS, 'int')}"
)


def write_csv_folder(df: DataFrame, location: str) -> None:
    """Write one CSV file per partition, each with a header, overwriting any previous output."""
    storage.overwrite_writer(df, location).options(**_CSV_OPTIONS).format("csv").save()


def write_indicator_csv(
    df: DataFrame, location: str, ids: tuple[str, ...] = ("row_id",)
) -> None:
    """Write the ``ids``, indicator and label columns at full precision. Null and NaN become empty fields."""
    indicator_exprs = (f"nanvl({name}, NULL) AS {name}" for name in INDICATORS)
    label_exprs = (
        f"{column} AS `{name}`" for column, name in zip(LABEL_COLUMNS, INTERVENTIONS)
    )
    write_csv_folder(df.selectExpr(*ids, *indicator_exprs, *label_exprs), location)


def read_indicator_csv(
    spark: SparkSession, location: str, ids: tuple[str, ...] = ("row_id",)
) -> DataFrame:
    """Read a directory or file written by ``write_indicator_csv``. Fails on a header mismatch or malformed field."""
    storage.require_exists(spark, location)
    df = spark.read.options(**_CSV_OPTIONS).csv(
        location,
        schema=", ".join([*(f"{name} bigint" for name in ids), _EXPORT_SCHEMA]),
        mode="FAILFAST",
        enforceSchema=False,
        positiveInf="Infinity",
        negativeInf="-Infinity",
    )
    return df.toDF(*ids, *INDICATORS, *LABEL_COLUMNS)
