"""Expressions for parsing the CSV dialect used by exports and scoring requests.

Lines end in LF or CRLF; empty lines and a leading byte-order mark are ignored. A cell that starts
with a double quote may contain commas and doubled quotes, and its closing quote must be followed by a
comma or the end of the line. Any other quote is a literal character. Spark's built-in CSV reader repairs
malformed quoting and accepts numbers such as ``2d``, whereas these jobs must report both.
"""

from nudgeworks.functions import sql

# Strings treated as missing values.
MISSING_CELLS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# All quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_NUMBER = rf"\A{NUMBER_PATTERN}\z"
_SHORT_DECIMAL = r"\A-?+[0-9]{1,18}+(?:\.[0-9]++)?+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"


def is_csv_path(path: str) -> str:
    """Check whether a path ends in ``.csv`` (case-insensitive)."""
    return rf"({path} RLIKE r'(?i)\.csv\z')"


def strip_bom(text: str) -> str:
    """Remove a leading byte-order mark, if present."""
    return rf"IF(startswith({text}, '\ufeff'), substring({text}, 2), {text})"


def lines(text: str) -> str:
    """Split text into non-empty lines."""
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def first_line(text: str) -> str:
    """Extract the first non-empty line without scanning the rest; null if there is none."""
    return (
        rf"nullif(regexp_extract({text}, r'\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)', 1), '')"
    )


def cells(line: str) -> str:
    """Split a line into unquoted cells; null if its quoting is malformed."""
    terminated_line = f"concat({line}, ',')"
    unquoted_cell = """replace(substring(raw, 2, length(raw) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {terminated_line} RLIKE r'\A(?:(?:{CELL_PATTERN}),)*+\z' THEN transform(
            regexp_extract_all({terminated_line}, r'({CELL_PATTERN}),', 1), raw -> IF(startswith(raw, '"'), {unquoted_cell}, raw))
    END"""


def value(cell: str) -> str:
    """Trim surrounding spaces from a data cell and convert missing values to null."""
    return f"IF(trim({cell}) IN ({', '.join(map(sql.text, MISSING_CELLS))}), NULL, trim({cell}))"


def values(row: str) -> str:
    """Apply ``value`` to every cell in an array."""
    return f"transform({row}, cell -> {value('cell')})"


def kind(cell: str) -> str:
    """Infer a cell's type: ``i`` (64-bit integer), ``n`` (other finite number), ``m`` (missing) or ``t`` (text)."""
    return f"""CASE
        WHEN {cell} RLIKE r'{_SHORT_DECIMAL}' THEN IF(contains({cell}, '.'), 'n', 'i')
        WHEN {value(cell)} IS NULL THEN 'm'
        WHEN {cell} RLIKE r'{_INTEGER}' AND try_cast({cell} AS bigint) IS NOT NULL THEN 'i'
        WHEN {cell} RLIKE r'{_NUMBER}' AND {sql.is_finite(f'try_cast({cell} AS double)')} THEN 'n'
        ELSE 't'
    END"""


def parse_doubles(row: str) -> str:
    """Parse an array of cells as doubles. Missing or non-numeric cells become null; overflows become infinite."""
    return f"transform({row}, cell -> IF(cell RLIKE r'{_NUMBER}', double(cell), NULL))"


def column_indices(names: str, header: str = "header") -> str:
    """Map an array of names to the zero-based index of each one's first match in the header, or -1 if absent."""
    return f"transform({names}, name -> int(array_position({header}, name)) - 1)"


def cells_at(indices: str, row: str = "cells") -> str:
    """Select cells by an array of indices, returning null for out-of-range indices."""
    return f"transform({indices}, place -> get({row}, place))"
