"""Validate, split and summarize activity sequences."""

from pyspark.sql import DataFrame

from nudgeworks.domain import SEQUENCE_CLASSES, SEQUENCE_STEPS, STEP_WIDTH
from nudgeworks.functions import sql
from nudgeworks.operators.ranking import with_group_position
from nudgeworks.operators.relational import aggregate_by

# SQL templates that summarize one feature across a sequence's steps.
SUMMARY_EXPRS = {
    "last_values": "element_at({0}, -1)",
    "mean_values": "aggregate({0}, 0D, (total, value) -> total + value) / size({0})",
    "min_values": "array_min({0})",
    "max_values": "array_max({0})",
    "change_values": "element_at({0}, -1) - element_at({0}, 1)",
}
SUMMARY_WIDTH = len(SUMMARY_EXPRS) * STEP_WIDTH
STEP_ERROR_EXPR = f"""CASE
    WHEN learner_id IS NULL THEN 'no_learner'
    WHEN recorded_at IS NULL THEN 'no_time'
    WHEN NOT {sql.is_finite_vector('readings', STEP_WIDTH)} THEN 'bad_readings'
END"""
_STEP_KEY = ["learner_id", "recorded_at", "step_id"]
_ORDERED_STEPS = "sort_array(collect_list(struct(recorded_at, step_id, readings)))"


def has_valid_steps_sql(width: int = STEP_WIDTH) -> str:
    """Return a non-nullable SQL predicate: ``x`` is non-empty and every step has ``width`` finite values."""
    return f"((forall(x, step -> size(step) = {width}) AND {sql.all_finite('flatten(x)')}) IS TRUE)"


def sample_error_sql(width: int = STEP_WIDTH, n_classes: int = SEQUENCE_CLASSES) -> str:
    """Return a SQL expression for a sample's validation error; null if the sample is valid for training."""
    return f"""CASE
        WHEN x IS NULL OR size(x) = 0 THEN 'no_steps'
        WHEN NOT {has_valid_steps_sql(width)} THEN 'bad_step'
        WHEN y IS NULL OR y NOT BETWEEN 0 AND {n_classes - 1} THEN 'bad_class'
    END"""


def filter_valid_samples(
    samples: DataFrame, width: int = STEP_WIDTH, n_classes: int = SEQUENCE_CLASSES
) -> DataFrame:
    """Return the samples that are valid for training."""
    return samples.filter(
        f"y BETWEEN 0 AND {n_classes - 1} AND {has_valid_steps_sql(width)}"
    )


def filter_valid_steps(steps: DataFrame) -> DataFrame:
    """Return the steps that have a learner id, a timestamp and valid readings. Duplicates are kept."""
    has_valid_readings = sql.is_finite_vector("readings", STEP_WIDTH)
    return steps.filter(
        f"learner_id IS NOT NULL AND recorded_at IS NOT NULL AND {has_valid_readings}"
    )


def build_shape_report(samples: DataFrame) -> DataFrame:
    """Report each channel's sample count, min and max dimensions, and number of valid samples and their classes."""
    shapes = samples.selectExpr(
        "channel",
        "coalesce(array_size(x), 0) AS n_steps",
        "transform(x, step -> array_size(step)) AS widths",
        f"IF(({sample_error_sql()}) IS NULL, int(y), NULL) AS usable_class",
    )
    return aggregate_by(
        shapes,
        ["channel"],
        n_samples="count(*)",
        min_steps="min(n_steps)",
        max_steps="max(n_steps)",
        min_width="min(array_min(widths))",
        max_width="max(array_max(widths))",
        n_usable="count(usable_class)",
        n_classes="size(collect_set(usable_class))",
    )


def summarize_sequences(samples: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``n_steps`` and the ``SUMMARY_EXPRS`` columns for each sample with valid steps."""
    series = {
        f"track_{i}": f"transform(x, step -> double(step[{i}]))"
        for i in range(STEP_WIDTH)
    }
    summaries = (
        f"{sql.array(map(template.format, series))} AS {name}"
        for name, template in SUMMARY_EXPRS.items()
    )
    return (
        samples.filter(has_valid_steps_sql())
        .selectExpr(
            *keep_cols,
            "size(x) AS n_steps",
            *(f"{expr} AS {name}" for name, expr in series.items()),
        )
        .selectExpr(*keep_cols, "n_steps", *summaries)
    )


def build_summary_vectors(samples: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and all summaries concatenated into a ``features`` vector."""
    return summarize_sequences(samples, *keep_cols).selectExpr(
        *keep_cols, f"concat({', '.join(SUMMARY_EXPRS)}) AS features"
    )


def split_into_sequences(steps: DataFrame, length: int = SEQUENCE_STEPS) -> DataFrame:
    """Split each learner's valid, deduplicated steps into time-ordered sequences; the last may be shorter.

    No task holds a learner's entire log: steps are numbered in range partitions and then grouped by sequence.
    """
    valid_df = filter_valid_steps(steps)
    ranked = with_group_position(
        valid_df.dropDuplicates(_STEP_KEY),
        _STEP_KEY[:1],
        _STEP_KEY[1:],
        similar=valid_df,
    )
    numbered = ranked.selectExpr("*", f"place DIV {length} AS sequence_no")
    return aggregate_by(
        numbered, ["learner_id", "sequence_no"], steps=_ORDERED_STEPS
    ).selectExpr(
        "learner_id",
        "sequence_no",
        "size(steps) AS n_steps",
        "steps[0].step_id AS first_step_id",
        "steps.readings AS x",
    )
