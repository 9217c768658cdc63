"""Kernel functions and their finite-dimensional feature maps."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

KERNELS = ("linear", "rbf", "poly")


@dataclass(frozen=True)
class Kernel:
    """A kernel: ``linear`` is <x, z>, ``rbf`` is exp(-gamma * ||x - z||^2) and ``poly`` is (gamma * <x, z>)^degree."""

    name: str = "linear"
    gamma: float = 1.0
    degree: int = 1

    def __post_init__(self) -> None:
        if self.name not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.name!r}; expected one of {', '.join(KERNELS)}"
            )

    def between(self, x: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the rows of ``x`` and the rows of ``vectors``."""
        if self.name == "linear":
            return x @ vectors.T
        if self.name == "poly":
            products = x @ (self.gamma * vectors).T
            return math.prod([products] * self.degree, start=np.ones_like(products))
        left, right = self.exponent_factors(x, vectors)
        exponents = left @ right.T
        return np.exp(exponents, out=exponents)

    def exponent_factors(
        self, x: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return augmented rows for ``x`` and ``vectors`` whose pairwise dot products are -gamma * ||x - z||^2."""
        # Two extra columns let a single matrix product compute 2 * <x, z> - ||x||^2 - ||z||^2.
        left = np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))])
        right = np.column_stack(
            [2 * vectors, -np.ones(len(vectors)), -np.square(vectors).sum(axis=1)]
        )
        return left, self.gamma * right


def polynomial_terms(width: int, degree: int) -> list[tuple[tuple[int, ...], int]]:
    """Return the feature indices and multinomial coefficient of each term in the expansion of <x, z>^degree."""
    return [
        (
            indices,
            math.factorial(degree)
            // math.prod(map(math.factorial, Counter(indices).values())),
        )
        for indices in combinations_with_replacement(range(width), degree)
    ]


@dataclass(frozen=True, eq=False)
class Landmarks:
    """A feature map whose dot products approximate a kernel (the Nystroem method; Williams and Seeger, 2001)."""

    kernel: Kernel
    vectors: np.ndarray
    projection: np.ndarray

    @classmethod
    def spanning(cls, kernel: Kernel, vectors: np.ndarray) -> "Landmarks":
        """Build a feature map that reproduces the kernel exactly when either argument is in ``vectors``."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.between(vectors, vectors))
        is_significant = eigenvalues > 1e-9 * eigenvalues[-1]
        return cls(
            kernel,
            vectors,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.kernel.between(x, self.vectors) @ self.projection
