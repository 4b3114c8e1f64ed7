"""Random draws keyed on row content.

``rand()`` depends on how rows are partitioned, so a re-run on another
cluster shape gives other draws. These draws hash a seed, a salt and key
columns instead: the same row always gets the same number, on any layout.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Uniform draw in (0, 1) from a 64-bit hash of seed, salt and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    # Keep 53 bits so the value is exact as a double, then centre it in its cell.
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def keyed_normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, f"{salt}:u1", *keys)
    u2 = keyed_uniform(seed, f"{salt}:u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_poisson(seed: int, salt: str, mean: float, *keys: Column | str, max_k: int = 12) -> Column:
    """Poisson(``mean``) draw by inverting the CDF at a keyed uniform.

    Counts above ``max_k`` are returned as ``max_k``; for the small means used in
    bagging (about 0.1) their probability is far below 1e-15.
    """
    u = keyed_uniform(seed, salt, *keys)
    expr = F.lit(max_k)
    for k, c in reversed(list(enumerate(poisson_cdf(mean, max_k)))):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def poisson_cdf(mean: float, max_k: int) -> list[float]:
    """Probabilities of at most 0, 1, ... ``max_k - 1``."""
    cdf, p, bounds = 0.0, math.exp(-mean), []
    for k in range(max_k):
        cdf += p
        bounds.append(cdf)
        p *= mean / (k + 1)
    return bounds


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_further(before: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``xxhash64(..., value)`` for batches in a task, where ``before`` is the hash of the columns ahead; 42 if there are none.

    All are uint64, so that draws made here equal those of the column expressions. ``values`` of int32 count as ``int``, others as ``long``.
    """
    if values.dtype == np.int32:
        h = before + _P5 + np.uint64(4) ^ values.astype(np.uint32).astype(np.uint64) * _P1
        h = _turn(h, 23) * _P2 + _P3
    else:
        h = before + _P5 + np.uint64(8) ^ _turn(values.view(np.uint64) * _P2, 31) * _P1
        h = _turn(h, 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))
