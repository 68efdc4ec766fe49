"""String similarity for blocked candidate pairs.

Spark has no Jaro-Winkler function, so it runs as an Arrow-batched pandas UDF. It is only
applied to candidate pairs that already agree on blocking keys, never to a full pairing.
This module builds no Column at import time and is pickled by value, so Python workers
need neither a session nor this package on their path.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaro_winkler(a: str | None, b: str | None, prefix_weight: float = 0.1, max_prefix: int = 4) -> float | None:
    """Jaro-Winkler similarity (Winkler 1990) of two strings; None if either is missing."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    reach = max(max(la, lb) // 2 - 1, 0)
    used_b = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - reach), min(lb, i + reach + 1)
        for j in range(lo, hi):
            if not used_b[j] and b[j] == ch:
                used_b[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used_b[j]]
    half_transpositions = sum(1 for x, y in zip(matched_a, matched_b) if x != y)
    jaro = (m / la + m / lb + (m - half_transpositions / 2) / m) / 3
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_weight * (1 - jaro)


@pandas_udf(DoubleType())
def jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaro_winkler(x, y) for x, y in zip(a, b)], dtype="float64")
