"""Expressions for bit-packing binary intervention labels into a class code and unpacking them.

The first label is the most significant bit, so labels 1, 0, 1, 0 map to code 10. Decoding to a bit string or a
recommendation raises an error if the code is negative or needs more bits than there are labels.
"""

from collections.abc import Sequence

from nudgeworks.domain import INTERVENTIONS, LABEL_COLUMNS
from nudgeworks.functions import sql


def are_binary(labels: Sequence[str] = LABEL_COLUMNS) -> str:
    """Build a predicate that is true if every label is 0 or 1, and false or null otherwise."""
    return f"(({' | '.join(labels)}) IN (0, 1))"


def label_error_reason(labels: Sequence[str] = LABEL_COLUMNS) -> str:
    """Return the validation error (``null_label`` or ``not_binary``), or null if the labels can be packed."""
    any_null = " OR ".join(f"{label} IS NULL" for label in labels)
    return f"CASE WHEN {any_null} THEN 'null_label' WHEN NOT {are_binary(labels)} THEN 'not_binary' END"


def pack_labels(labels: Sequence[str] = LABEL_COLUMNS) -> str:
    """Pack integer labels into a class code. The result is only valid where ``are_binary`` is true."""
    return (
        "("
        + " | ".join(
            f"shiftleft({label}, {bit})" for bit, label in enumerate(reversed(labels))
        )
        + ")"
    )


def pack_label_cells(cells: str) -> str:
    """Pack an array of up to 31 string labels into a class code; null unless each trims to exactly 0 or 1."""
    bit = "CASE trim(label) WHEN '0' THEN 0 WHEN '1' THEN 1 END"
    return f"aggregate({cells}, 0, (code, label) -> 2 * code + {bit})"


def label_bit(code: str, index: int, n_labels: int = len(INTERVENTIONS)) -> str:
    """Extract the label at ``index`` as the integer 0 or 1. Index 0 is the most significant bit."""
    return f"(shiftright({code}, {n_labels - 1 - index}) & 1)"


def code_bits(code: str, n_labels: int = len(INTERVENTIONS), pad: bool = True) -> str:
    """Format a class code as a bit string."""
    return _with_range_check(
        f"lpad(bin({code}), {n_labels}, '0')" if pad else f"bin({code})", code, n_labels
    )


def label_struct(code: str, names: Sequence[str] = INTERVENTIONS) -> str:
    """Decode a class code into a recommendation struct with a "0" or "1" field per intervention."""
    fields = (
        f"{sql.text(name)}, string({label_bit(code, index, len(names))})"
        for index, name in enumerate(names)
    )
    return _with_range_check(f"named_struct({', '.join(fields)})", code, len(names))


def _with_range_check(decoded: str, code: str, n_labels: int) -> str:
    error_expr = (
        f"raise_error(concat('Class code ', {code}, ' does not fit {n_labels} labels'))"
    )
    return f"CASE WHEN {code} < 0 OR {code} >= {2**n_labels} THEN {error_expr} WHEN {code} IS NOT NULL THEN {decoded} END"
