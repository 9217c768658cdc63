"""DuckDB SQL fragments shared by the reference queries, independent of the library's implementation."""

INDICATORS = "[i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11]"
INDICATOR_NAMES = "['i1', 'i2', 'i3', 'i4', 'i5', 'i6', 'i7', 'i8', 'i9', 'i10', 'i11']"
LABEL_NAMES = "['Peer-Work', 'Reflection', 'Additional-Resources', 'Reminders']"
LABELS = "[peer_work, reflection, additional_resources, reminders]"
ROW_HASH = "('0x' || md5(row_id || '|42')[:8])::BIGINT"


def all_match(items: str, condition: str, item_var: str = "v") -> str:
    """Build a predicate that checks ``condition`` is true (not false or null) for every list item."""
    return f"(len(list_filter({items}, lambda {item_var}: {condition})) = len({items}))"


def bits_to_int(bits: str) -> str:
    """Build SQL that converts a list of bits, most significant first, to an integer."""
    return f"list_sum(list_transform(list_reverse({bits}), lambda d, k: try_cast(d AS DOUBLE) * 2 ** (k - 1)))::INT"


def response_json(code: str) -> str:
    """Build SQL that formats a class code as a JSON recommendation."""
    template = '{"Peer-Work":"%d","Reflection":"%d","Additional-Resources":"%d","Reminders":"%d"}'
    return f"printf('{template}', {code} // 8, {code} // 4 % 2, {code} // 2 % 2, {code} % 2)"


def split_lines(text: str) -> str:
    """Build SQL that strips a leading BOM and splits CSV text into non-empty lines."""
    return rf"list_filter(regexp_split_to_array(regexp_replace({text}, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> '')"


def parse_cells(line: str) -> str:
    """Build SQL that parses a CSV line into unquoted cells, or null if the quoting is malformed."""
    cell_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:(?:{cell_pattern}),)*') THEN list_transform(
        regexp_extract_all({line} || ',', '({cell_pattern}),', 1),
        lambda c: if(c[1] = '"', replace(c[2:-2], '""', '"'), c)) END"""


def number(cell: str) -> str:
    """Build SQL that parses a trimmed cell as a finite double, or null if invalid."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({cell} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cell}, '{number_pattern}') AND isfinite({value}) THEN {value} END"


def parse_numbers(cells: str) -> str:
    """Build SQL that parses a list of trimmed cells as numbers."""
    return f"list_transform({cells}, lambda n: {number('n')})"


def cells_by_name(column_names: str) -> str:
    """Build SQL that selects values from ``cells`` by their column names in ``header``."""
    return f"list_transform({column_names}, lambda name: cells[list_position(header, name)])"


def predict_by_vote(pair_margins: str, keys: str) -> str:
    """Build a one-vs-one voting subquery over rows with a class pair and its ``margin``.

    The subquery returns the ``predicted`` code and its ``n_votes`` per ``keys``.
    """
    return f"""(
        SELECT {keys}, if(margin > 0, class_a, class_b) AS predicted, count(*)::INT AS n_votes
        FROM {pair_margins} GROUP BY {keys}, predicted
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, predicted) = 1)"""


def predict_linear(
    relation: str, keys: str, join_condition: str = "p.model_version = 8"
) -> str:
    """Build a ``predict_by_vote`` subquery for rows with features ``x``.

    Margins come from the saved pairwise linear models ``p`` that match ``join_condition``.
    """
    margin = (
        "p.intercept + list_sum(list_transform(p.weights, lambda w, k: w * r.x[k]))"
    )
    pair_margins = f"""(SELECT r.*, p.model_version AS version, p.class_a, p.class_b, {margin} AS margin
        FROM {relation} r JOIN svm_pairs p ON {join_condition})"""
    return predict_by_vote(pair_margins, keys)


FINITE_ROWS = f"(SELECT *, {INDICATORS} AS x FROM indicator_rows WHERE {all_match(INDICATORS, 'isfinite(v)')})"

VALID_ROWS = f"""(
    SELECT *, 8 * peer_work + 4 * reflection + 2 * additional_resources + reminders AS actual
    FROM {FINITE_ROWS} WHERE {all_match(LABELS, 'v IN (0, 1)')})"""

SERVED_PREDICTIONS = predict_linear(
    VALID_ROWS, "row_id, course_id, exported_at, actual"
)

COMPATIBLE_VERSIONS = "(SELECT model_version FROM svm_pairs GROUP BY ALL HAVING bool_and(len(weights) = 11))"

EXPORT_LINES_CTES = f"""
texts AS (
    SELECT file_path, lower(file_path) LIKE '%.csv' AS is_csv, {split_lines('file_text')} AS lines FROM export_files),
files AS MATERIALIZED (SELECT *, ifnull({parse_cells('lines[1]')}, []) AS header FROM texts),
numbered AS (
    SELECT file_path, is_csv, header, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS row_no
    FROM files WHERE len(header) > 0),
data_lines AS MATERIALIZED (
    SELECT file_path, is_csv, header, row_no,
        CASE WHEN len(raw) <= len(header) THEN list_resize(list_transform(raw, lambda c:
            if(trim(c, ' ') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, trim(c, ' '))), len(header))
        END AS cells
    FROM (SELECT *, {parse_cells('line')} AS raw FROM numbered))"""

IS_VALID_EXAMPLE = "list_count(features) = len(features) AND " + all_match(
    "labels", "v IN ('0', '1')"
)

_BODY_NUMBERS = parse_numbers(
    f"list_transform({parse_cells('line')}, lambda t: trim(t, ' '))"
)

REQUEST_LINES_CTES = f"""
bodies AS (SELECT *, {split_lines('request_body')} AS lines FROM (SELECT DISTINCT * FROM score_requests)),
body_lines AS MATERIALIZED (
    SELECT request_id, row_no, {_BODY_NUMBERS} AS x
    FROM (SELECT request_id, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS row_no FROM bodies)),
sound AS (
    SELECT request_id FROM body_lines GROUP BY ALL HAVING bool_and(ifnull(len(x) = 11 AND list_count(x) = 11, false))),
requests AS MATERIALIZED (
    SELECT request_id, received_at, endpoint_name, CASE
        WHEN content_type IS DISTINCT FROM 'text/csv' THEN 'unsupported_type'
        WHEN {parse_cells('lines[1]')} = {INDICATOR_NAMES} AND request_id IN (FROM sound) THEN 'ok'
        ELSE 'bad_body' END AS status
    FROM bodies),
request_lines AS (SELECT * FROM body_lines JOIN requests USING (request_id) WHERE status = 'ok')"""


def json_number(document: str, path: str) -> str:
    """Build SQL that extracts the number at a JSON path, or null if it is missing or not numeric."""
    is_number = f"json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN json_extract_string({document}, '{path}')::DOUBLE END"


RUN_METRICS = f"""(
    SELECT *, {json_number('report', '$.regression_metrics.accuracy.value')} AS accuracy,
        {json_number('report', '$.regression_metrics.mse.value')} AS mse
    FROM (SELECT DISTINCT run_id, model_group, finished_at, if(json_valid(report_json), report_json, NULL) AS report
        FROM training_runs))"""

REGISTRY_ENTRIES = """(
    SELECT model_group, model_version, run_id, approval_status FROM registry_log
    QUALIFY row_number() OVER (PARTITION BY model_group, model_version ORDER BY changed_at DESC, change_id DESC) = 1)"""

_FEATURES = "[longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income]"


def _housing_layer(relation: str, layer_name: str, activation: str) -> str:
    output = activation.format(
        "(list_sum(list_transform(w, lambda v, j: v * r.h[j])) + l.bias[k])"
    )
    return f"""(SELECT r.* REPLACE (list_transform(l.weights, lambda w, k: {output}) AS h)
        FROM {relation} r JOIN net_layers l ON l.model_name = 'housing' AND l.layer_name = '{layer_name}')"""


_INPUTS = f"(SELECT *, if({all_match(_FEATURES, 'isfinite(v)')}, {_FEATURES}, NULL) AS h FROM housing_blocks)"
_HIDDEN = _housing_layer(
    _housing_layer(_INPUTS, "dense1", "tanh{}"), "dense2", "1 / (1 + exp(-{}))"
)

HOUSING_PREDICTIONS = (
    f"(SELECT *, h[1] AS predicted FROM {_housing_layer(_HIDDEN, 'dense3', '{}')})"
)
