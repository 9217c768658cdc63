"""Deterministic pseudorandom numbers hashed from row keys, stable across task retries and repartitioning."""

from collections.abc import Sequence

from nudgeworks.functions import sql


def draw(key_columns: Sequence[str], seed: int, salt: str) -> str:
    """Hash a row key to a uniform 64-bit integer. Different seeds or salts give independent values."""
    return f"xxhash64({', '.join(key_columns)}, {int(seed)}L, {sql.text(salt)})"


def sampling_threshold(sample_size: float, n_rows: int) -> str:
    """Return the inclusive hash upper bound that samples about ``sample_size`` of ``n_rows`` rows, up to all rows."""
    fraction = min(1, sample_size / max(n_rows, 1))
    return f"{int(fraction * 2**64) - 2**63 - 1}L"
