"""Eigenvectors of a symmetric matrix by mixed-precision refinement.

Single-precision eigenvectors are corrected by matrix products in a higher
precision (Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition", 2018 and 2019).  The correction divides by the distance of two
eigenvalues, so vectors whose eigenvalues lie too close for the present accuracy
are separated by solving the small problem within their own space.
"""

from __future__ import annotations

import numpy as np

MOST_STEPS = 20
# Eigenvalues are close when they differ by less than this many times the present error.
CLOSE = 10
#: Extended where the machine has it, otherwise double.
HIGH = np.longdouble


def _slices(a: np.ndarray, axis: int, bits: int) -> list[np.ndarray]:
    """Three double matrices that sum to ``a`` in all but its last digits, each
    with so few ``bits`` that products of two such matrices are exact."""
    slices = []
    for _ in range(3):
        unit = np.ldexp(HIGH(1), np.frexp(np.abs(a).max(axis, keepdims=True))[1] - bits)
        slices.append((np.rint(a / unit) * unit).astype(float))
        a = a - slices[-1]
    return slices


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in high precision, from exact products in double."""
    bits = (53 - a.shape[1].bit_length()) // 2
    left, right = _slices(a, 1, bits), _slices(b, 0, bits)
    total = np.zeros((len(a), b.shape[1]), HIGH)
    for i, j in (2, 1), (1, 2), (2, 0), (1, 1), (0, 2), (1, 0), (0, 1), (0, 0):
        total += left[i] @ right[j]
    return total


def _groups(values: np.ndarray, apart: float) -> list[slice]:
    """Runs of at least two falling ``values`` with steps of at most ``apart``."""
    edges = [0, *(np.flatnonzero(-np.diff(values) > apart) + 1), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Nearly orthogonal columns, made orthogonal to high precision."""
    return x + _product(x, np.eye(x.shape[1], dtype=HIGH) - _product(x.T, x)) / 2


def _separated(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The ``vectors`` turned so that ``matrix`` is diagonal among them."""
    own = _orthogonal(np.linalg.qr(vectors.astype(float))[0].astype(HIGH))
    turned = _product(matrix, own)
    middle = (own * turned).sum() / own.shape[1]
    inner = _product(own.T, turned - middle * own)
    size = np.abs(inner).max()
    if size == 0:
        return own
    turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1]
    return _product(own, _orthogonal(turn[:, ::-1].astype(HIGH)))


def _residuals(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``x`` lacks to orthogonality, ``a`` between its columns, eigenvalues."""
    off = np.eye(len(a), dtype=HIGH) - _product(x.T, x)
    inner = _product(x.T, _product(a, x))
    off, inner = (off + off.T) / 2, (inner + inner.T) / 2  # so that a correction for two close values is a turn
    return off, inner, np.diag(inner) / (1 - np.diag(off))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, to double
    precision.  Vectors of equal eigenvalues are any orthogonal ones."""
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = np.asarray(matrix, HIGH) / HIGH(scale)
    rounding = 8 * len(a) * np.finfo(HIGH).eps  # what products can't resolve
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(HIGH)
    for _ in range(MOST_STEPS):
        x = x[:, np.argsort(-(x * _product(a, x)).sum(0) / (x * x).sum(0), kind="stable")]
        off, inner, values = _residuals(a, x)
        apart = np.abs(inner - np.diag(np.diag(inner)))
        error = max(apart.sum(0).max() + np.abs(off).sum(0).max(), rounding)
        close = [g for g in _groups(values, CLOSE * error) if apart[g, g].max() > rounding]
        if close:
            for group in close:
                x[:, group] = _separated(a, x[:, group])
            off, inner, values = _residuals(a, x)
        gaps = values[None, :] - values[:, None]
        change = inner + values[None, :] * off
        far = np.abs(gaps) > CLOSE * np.maximum(np.abs(change), rounding)
        change = np.where(far, change / np.where(far, gaps, 1), off / 2)
        x = x + _product(x, change)
        noise = np.where(far, rounding / np.where(far, np.abs(gaps), 1), 0)
        if not close and np.all(np.abs(change) <= np.maximum(noise, np.finfo(float).eps)):
            break
    x = _orthogonal(x)
    values = (x * _product(a, x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * HIGH(scale)).astype(float), x[:, order].astype(float)
