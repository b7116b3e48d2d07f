"""Exact eigenvalues of integer matrices, and their eigenvectors to double precision.

The characteristic polynomial of an integer matrix has integer coefficients. Each is computed
modulo many primes and put together by the Chinese remainder theorem. Positive semidefinite
matrices have real roots only, so sign changes after shifting the polynomial count the roots
above any point exactly, which isolates them to any precision.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top`` (at most 2 ** 31) whose product exceeds ``product``."""
    found, reached = [], 1
    number = top - 1 - top % 2
    while reached <= product:
        if _is_prime(number):
            found.append(number)
            reached *= number
        number -= 2
    return found


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every odd number below 2 ** 32."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 7, 61):
        power = pow(base, n - 1 >> twos, n)
        if base % n == 0 or power in (1, n - 1):
            continue
        for _ in range(twos - 1):
            power = power * power % n
            if power == n - 1:
                break
        else:
            return False
    return n > 2


def coefficient_bound(trace: int, size: int) -> int:
    """More than twice any coefficient for a positive semidefinite matrix of this trace and size."""
    mean = trace // max(size, 1) + 1
    return 2 * (mean + 1) ** size + 1


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo ``prime``, the constant one first.

    The matrix is brought to Hessenberg form by similar matrices; its leading blocks' polynomials
    then follow from each other.
    """
    size = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] -= h[k, k] * blocks[k] % prime
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % prime
            blocks[k + 1] -= int(h[i, k]) * product % prime * blocks[i] % prime
        blocks[k + 1] %= prime
    return blocks[size]


def combine(residues: Iterable[tuple[int, list[int]]]) -> list[int]:
    """The integers of least size with these remainders: pairs of a prime and all remainders."""
    values, modulus = None, 1
    for prime, rest in residues:
        if values is None:
            values = [0] * len(rest)
        inverse = pow(modulus, -1, prime)
        values = [v + modulus * ((r - v) * inverse % prime) for v, r in zip(values, rest)]
        modulus *= prime
    return [v - modulus if 2 * v > modulus else v for v in values or []]


def _above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, with their multiplicity, if all roots are real."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, first - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def real_roots(polynomial: list[int], most: int, bits: int = 80) -> list[Fraction]:
    """The ``most`` largest positive roots in falling order, repeated ones as often as they occur.

    All roots must be real and not negative. Each is given to ``bits`` binary digits.
    """
    while polynomial and polynomial[0] == 0:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    if degree < 1:
        return []
    top = abs(polynomial[-2]).bit_length() + 1
    found: list[Fraction] = []
    # Roots are sought as integers after scaling; smaller roots need a finer scale.
    open_ranges = [(0, 1 << top, degree, 0, 0)]
    while open_ranges and len(found) < most:
        low, high, count_low, count_high, scale = open_ranges.pop()
        if count_low == count_high:
            continue
        if low > 0 and high - low <= max(1, low >> bits):
            found += [Fraction(low + high, 2 << scale)] * (count_low - count_high)
            continue
        if high - low < 2 or low == 0 and high < 1 << bits:
            low, high, scale = low << bits, high << bits, scale + bits
        scaled = [c << scale * (degree - i) for i, c in enumerate(polynomial)]
        if count_low - count_high == 1 and low > 0:
            low, high = _halve(scaled, low, high, bits)
            open_ranges.append((low, high, count_low, count_high, scale))
            continue
        middle = (low + high) // 2
        count = _above(scaled, middle)
        open_ranges += [(low, middle, count_low, count, scale), (middle, high, count, count_high, scale)]
    return found[:most]


def _halve(polynomial: list[int], low: int, high: int, bits: int) -> tuple[int, int]:
    """Narrow a range with a single root above ``low`` and up to ``high``, by signs alone."""

    def sign(point: int) -> int:
        value = 0
        for c in reversed(polynomial):
            value = value * point + c
        return (value > 0) - (value < 0)

    at_high = sign(high)
    if at_high == 0:
        return high - 1, high
    while high - low > max(1, low >> bits):
        middle = (low + high) // 2
        at = sign(middle)
        if at == 0:
            return middle - 1, middle
        low, high = (low, middle) if at == at_high else (middle, high)
    return low, high


def eigenvectors(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors for the given eigenvalues, one per row, orthogonal to each other.

    Inverse iteration finds the null space of the shifted matrix. Single roots are then refined
    with exactly computed residuals; roots closer than a billionth of the largest one share a
    null space, in which any orthonormal vectors serve.
    """
    size = len(matrix)
    unit = float(roots[0])
    scaled = np.array([[float(Fraction(v) / roots[0]) for v in row] for row in matrix])
    draw = np.random.default_rng(0)
    out: list[np.ndarray] = []
    first = 0
    while first < len(roots):
        last = first + 1
        while last < len(roots) and roots[last - 1] - roots[last] < roots[0] / 10**9:
            last += 1
        shift = float(roots[first] / roots[0])
        # A shift just beside the root keeps the matrix invertible.
        shifted = scaled - (shift + 4e-16) * np.eye(size)
        vectors = np.linalg.qr(draw.standard_normal((size, last - first)))[0]
        for _ in range(4):
            try:
                vectors = np.linalg.qr(np.linalg.solve(shifted, vectors))[0]
            except np.linalg.LinAlgError:
                shifted = shifted - 1e-15 * np.eye(size)
        if last - first == 1:
            vectors = _refine(matrix, roots[first], scaled - shift * np.eye(size), vectors[:, 0], unit)[:, None]
        out += list(vectors.T)
        first = last
    return np.array(out)


def _refine(matrix: list[list[int]], root: Fraction, shifted: np.ndarray, vector: np.ndarray, unit: float) -> np.ndarray:
    """Two Newton steps; residuals are summed in whole numbers, so no digits cancel."""
    size = len(vector)
    bordered = np.zeros((size + 1, size + 1))
    bordered[:size, :size] = shifted
    for _ in range(2):
        whole = [int(v * (1 << 62)) for v in vector.tolist()]
        value = root.numerator * (1 << 64) // root.denominator
        rest = [float(Fraction((sum(a * x for a, x in zip(row, whole)) << 64) - value * own, 1 << 126)) / unit for row, own in zip(matrix, whole)]
        bordered[:size, size] = bordered[size, :size] = vector
        vector = vector - np.linalg.solve(bordered, [*rest, 0.0])[:size]
        vector = vector / np.linalg.norm(vector)
    return vector
