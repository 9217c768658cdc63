"""Parse the line table into cells and training examples, by column name or by position.

The example parsers return every data line with its ``features``, ``code`` and ``problem``. ``problem`` is null
for a valid line, and otherwise ``malformed``, ``wrong_width``, ``bad_indicators`` or ``bad_labels``.
The raw text is retained only for invalid lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nudgeworks.domain import INDICATORS, INTERVENTIONS
from nudgeworks.functions import codes, csv_text, sql
from nudgeworks.operators.relational import aggregate_by

MAX_LABELS = 31
# Spark's CSV reader rejects files with more columns than this.
MAX_UNION_COLUMNS = 20_480


def with_parsed_cells(lines: DataFrame) -> DataFrame:
    """Add each line's ``cells`` and an ``is_malformed`` flag for invalid quoting or too many cells."""
    parsed = lines.selectExpr("*", sql.pushdown_barrier(cells=csv_text.cells("line")))
    return parsed.selectExpr(
        "*", "(array_size(cells) <= n_columns) IS NOT TRUE AS is_malformed"
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Apply ``with_parsed_cells`` to the data lines, skipping headers."""
    return with_parsed_cells(lines.filter("row_no > 0"))


def parse_examples_by_name(
    lines: DataFrame, n_features: int = len(INDICATORS)
) -> DataFrame:
    """Parse examples in any column order. ``lines`` must be read with the ``export_columns`` for ``n_features``."""
    features = csv_text.cells_at(f"slice(places, 1, {n_features})")
    labels = csv_text.cells_at(f"slice(places, {n_features + 1}, {len(INTERVENTIONS)})")
    return _build_examples(lines, "true", features, labels, str(len(INTERVENTIONS)))


def parse_examples_by_feature_count(
    lines: DataFrame, n_features: int = len(INDICATORS)
) -> DataFrame:
    """Parse the first ``n_features`` columns as indicators and the rest as labels."""
    return _parse_examples_by_position(
        lines, str(n_features), f"(n_columns - {n_features})"
    )


def parse_examples_by_label_count(
    lines: DataFrame, n_labels: int = len(INTERVENTIONS)
) -> DataFrame:
    """Parse the last ``n_labels`` columns as labels and the rest as indicators."""
    return _parse_examples_by_position(
        lines, f"(n_columns - {n_labels})", str(n_labels)
    )


def parse_examples_by_shape(
    lines: DataFrame, n_features: int, n_labels: int = len(INTERVENTIONS)
) -> DataFrame:
    """Parse files with exactly ``n_features + n_labels`` columns, flagging other files' lines as ``wrong_width``."""
    return _parse_examples_by_position(
        lines, str(n_features), str(n_labels), f"n_columns = {n_features + n_labels}"
    )


def union_columns(headers: DataFrame) -> list[str]:
    """Return the columns of a union by name: the most common header in its original order, then the rest sorted."""
    layouts = aggregate_by(headers, ["header"], rarity="-count(*)")
    exploded = layouts.selectExpr(
        "struct(rarity, xxhash64(header)) AS layout",
        "posexplode(header) AS (place, name)",
    )
    column_positions = aggregate_by(
        exploded, ["name"], home="min(struct(layout, place))"
    )
    columns = column_positions.select("home.*", "name").take(MAX_UNION_COLUMNS + 1)
    if len(columns) > MAX_UNION_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_UNION_COLUMNS} different columns; do they all have headers?"
        )
    columns.sort()
    base_columns = [
        column.name for column in columns if column.layout == columns[0].layout
    ]
    return base_columns + sorted(column.name for column in columns[len(base_columns) :])


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``row`` of trimmed values for the columns requested on read, null where missing."""
    return parse_data_lines(lines).selectExpr(
        "file_path",
        "row_no",
        "IF(is_malformed, line, NULL) AS line",
        "IF(is_malformed, 'malformed', NULL) AS problem",
        f"{csv_text.values(csv_text.cells_at('places'))} AS row",
    )


def align_columns(
    records: DataFrame, source_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from ``parse_records`` output that was read with ``source_columns``."""
    index_by_name = {name: index for index, name in enumerate(source_columns)}
    return records.selectExpr(
        *(f"get(row, {index_by_name[name]})" for name in columns)
    ).toDF(*columns)


def _parse_examples_by_position(
    lines: DataFrame, n_features: str, n_labels: str, condition: str = "true"
) -> DataFrame:
    is_valid_width = (
        f"{condition} AND {n_features} >= 1 AND {n_labels} BETWEEN 1 AND {MAX_LABELS}"
    )
    features = f"IF(size(cells) >= {n_features}, slice(cells, 1, {n_features}), NULL)"
    labels = (
        f"IF(size(cells) = n_columns, slice(cells, {n_features} + 1, {n_labels}), NULL)"
    )
    return _build_examples(lines, is_valid_width, features, labels, n_labels)


def _build_examples(
    lines: DataFrame,
    is_valid_width: str,
    feature_cells: str,
    label_cells: str,
    n_labels: str,
) -> DataFrame:
    parse_expr = sql.pushdown_barrier(
        n_cells="array_size(cells)",
        features=f"IF({is_valid_width}, {csv_text.parse_doubles(feature_cells)}, NULL)",
        code=f"IF({is_valid_width}, {codes.pack_label_cells(label_cells)}, NULL)",
    )
    problem = f"""CASE
        WHEN (n_cells <= n_columns) IS NOT TRUE THEN 'malformed'
        WHEN NOT ({is_valid_width}) THEN 'wrong_width'
        WHEN {sql.all_finite('features')} IS NOT TRUE THEN 'bad_indicators'
        WHEN code IS NULL THEN 'bad_labels'
    END"""
    parsed = lines.filter("row_no > 0").selectExpr(
        "*", f"{csv_text.cells('line')} AS cells"
    )
    validated = parsed.selectExpr("*", parse_expr).selectExpr(
        "*", f"{n_labels} AS n_labels", f"{problem} AS problem"
    )
    return validated.selectExpr(
        "file_path",
        "row_no",
        "IF(problem IS NULL, NULL, line) AS line",
        "features",
        "n_labels",
        "code",
        "problem",
    )
