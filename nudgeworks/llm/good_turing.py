"""Good-Turing discounting for Katz backoff (Katz, 1987)."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

# Fallback for counts that Good-Turing does not discount. Without it, a context followed only by frequent words would
# reserve no probability mass for unseen words.
MIN_DISCOUNT = 1e-3


@dataclass(frozen=True)
class Discounts:
    """Amounts subtracted from n-gram counts, indexed by count from 0. The last entry applies to all higher counts."""

    by_count: tuple[float, ...]

    @classmethod
    def estimate(cls, count_of_counts: Mapping[int, int], largest: int) -> Self:
        """Estimate discounts for counts up to ``largest``, given the count of counts up to ``largest + 1``.

        If a discount ratio is not strictly between 0 and 1, as happens in small or highly repetitive corpora, that
        count falls back to ``MIN_DISCOUNT``, like the counts above ``largest``.
        """
        n = [count_of_counts.get(count, 0) for count in range(largest + 2)]
        cutoff_ratio = (largest + 1) * n[largest + 1] / n[1] if n[1] else 1

        def compute_discount(count: int) -> float:
            if not n[count] or cutoff_ratio >= 1:
                return MIN_DISCOUNT
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio) / (
                1 - cutoff_ratio
            )
            return count * (1 - ratio) if 0 < ratio < 1 else MIN_DISCOUNT

        return cls((0.0, *map(compute_discount, range(1, largest + 1)), MIN_DISCOUNT))

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Look up the discount for each count."""
        return np.array(self.by_count).take(counts, mode="clip")
