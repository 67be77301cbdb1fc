"""Exact inner products of integer vectors from float32 matrix products.

Each matrix is reduced modulo several small primes.  The reduced components are so small
that a float32 product of a block of columns stays below 2**24 and is exact.  The products
modulo each prime then give the signed integer by Chinese remaindering.
"""

from __future__ import annotations

import numpy as np

#: Odd primes below 256; their balanced residues are at most 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Columns whose products of two residues still add up to less than 2**24.
COLUMNS = (1 << 24) // 125**2


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as hold every integer from -bound to bound."""
    span = 1
    for count, prime in enumerate(PRIMES, 1):
        span *= prime
        if span > 2 * bound:
            return PRIMES[:count]
    raise ValueError(f"inner products of up to {bound} do not fit into 64-bit scores; scale the vectors down")


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime-1)/2 to (prime-1)/2, exact for integers held as floats."""
    rest = np.fmod(values, prime)
    half = prime // 2
    return rest - prime * (rest > half) + prime * (rest < -half)


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The matrix modulo each prime, as float32."""
    return [balanced(matrix, p).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """``left @ right.T`` as int64, from the residues of both."""
    total, scale = None, 1
    for k, prime in enumerate(primes):
        part = sum(balanced(left[k][:, c:c + COLUMNS] @ right[k][:, c:c + COLUMNS].T, prime)
                   for c in range(0, left[k].shape[1], COLUMNS))
        if total is None:
            total = balanced(part, prime).astype(np.int64)
        else:
            # The next digit in mixed radix: what is missing modulo this prime.
            missing = balanced(part - balanced(total, prime), prime)
            total += balanced(missing * pow(scale, -1, prime), prime).astype(np.int64) * scale
        scale *= prime
    return total
