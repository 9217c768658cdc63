"""Convert indicator rows to training examples with a ``features`` array and a class ``code``."""

from pyspark.sql import DataFrame

from nudgeworks.domain import INDICATORS, N_CODES
from nudgeworks.functions import codes, sql
from nudgeworks.operators.relational import aggregate_by

FEATURES = sql.array(INDICATORS)
HAS_FINITE_FEATURES = sql.is_finite(*INDICATORS)
IS_VALID = f"({HAS_FINITE_FEATURES} AND {codes.are_binary()})"


def select_finite_features(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and ``features`` from rows whose indicators are all finite."""
    return df.filter(HAS_FINITE_FEATURES).selectExpr(
        *keep_columns, f"{FEATURES} AS features"
    )


def select_valid_examples(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns``, ``features`` and ``code`` from rows that are valid for training."""
    return df.filter(IS_VALID).selectExpr(
        *keep_columns, f"{FEATURES} AS features", f"{codes.pack_labels()} AS code"
    )


def validate_examples(df: DataFrame) -> DataFrame:
    """Add ``features``, ``code`` and a ``problem`` column with the validation error, if any."""
    problem = (
        f"IF({HAS_FINITE_FEATURES}, {codes.label_error_reason()}, 'bad_indicators')"
    )
    return df.selectExpr(
        "*",
        f"{FEATURES} AS features",
        f"{codes.pack_labels()} AS code",
        f"{problem} AS problem",
    )


def encode_labels(df: DataFrame, strict: bool = False) -> DataFrame:
    """Encode labels as ``bits`` and ``code``. Invalid labels set ``problem``, or fail the query if ``strict``."""
    if strict:
        error_expr = f"raise_error(concat('Row ', row_id, ' has an invalid label: ', {codes.label_error_reason()}))"
        df = df.filter(f"IF({codes.are_binary()}, true, {error_expr})")
    encoded = df.selectExpr(
        "row_id",
        f"{codes.label_error_reason()} AS problem",
        f"IF(problem IS NULL, {codes.pack_labels()}, NULL) AS code",
    )
    return encoded.selectExpr(
        "row_id", f"{codes.code_bits('code')} AS bits", "code", "problem"
    )


def decode_codes(df: DataFrame) -> DataFrame:
    """Decode each ``code`` into padded bits, unpadded bits and recommendation JSON. Fails if it is out of range."""
    return df.selectExpr(
        "*",
        f"{codes.code_bits('code')} AS bits",
        f"{codes.code_bits('code', pad=False)} AS short_bits",
        f"to_json({codes.label_struct('code')}) AS label_json",
    )


def code_counts(df: DataFrame) -> DataFrame:
    """Count rows per class ``code``, reporting 0 for codes that never occur."""
    observed = df.filter(codes.are_binary()).selectExpr(
        f"{codes.pack_labels()} AS code", "1L AS n_rows"
    )
    all_codes = df.sparkSession.range(0, N_CODES, 1, 1).selectExpr("int(id)", "0L")
    return aggregate_by(observed.union(all_codes), ["code"], n_rows="sum(n_rows)")
