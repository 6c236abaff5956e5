"""String similarity functions that Spark lacks.

Spark has ``levenshtein`` but no Jaro-Winkler.  ``jaro_winkler`` is an Arrow
batched pandas UDF; callers apply it to *distinct* value pairs (or after a
cheap JVM-side prune), never to every candidate row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PREFIX_SCALE = 0.1
PREFIX_MAX = 4
BOOST_ABOVE = 0.7


def jaro(a: str, b: str) -> float:
    """Jaro similarity of two strings (1.0 for two equal strings)."""
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    a_hit = [False] * la
    b_hit = [False] * lb
    m = 0
    for i, ch in enumerate(a):
        lo = max(0, i - window)
        hi = min(lb, i + window + 1)
        for j in range(lo, hi):
            if not b_hit[j] and b[j] == ch:
                a_hit[i] = b_hit[j] = True
                m += 1
                break
    if m == 0:
        return 0.0
    t = 0
    j = 0
    for i in range(la):
        if a_hit[i]:
            while not b_hit[j]:
                j += 1
            if a[i] != b[j]:
                t += 1
            j += 1
    t //= 2
    return (m / la + m / lb + (m - t) / m) / 3.0


def jaro_winkler_py(a: str | None, b: str | None) -> float | None:
    """Jaro-Winkler: Jaro plus a common-prefix boost applied only above 0.7."""
    if a is None or b is None:
        return None
    j = jaro(a, b)
    if j <= BOOST_ABOVE:
        return j
    prefix = 0
    for x, y in zip(a[:PREFIX_MAX], b[:PREFIX_MAX]):
        if x != y:
            break
        prefix += 1
    return j + prefix * PREFIX_SCALE * (1.0 - j)


@F.pandas_udf(DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    cache: dict[tuple[str, str], float | None] = {}
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
            continue
        key = (x, y)
        v = cache.get(key)
        if v is None:
            v = jaro_winkler_py(x, y)
            cache[key] = v
        out.append(v)
    return pd.Series(out, dtype="float64")


def jaro_winkler(a: Column, b: Column) -> Column:
    """Jaro-Winkler similarity; equal strings give 1 without leaving the JVM."""
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")) \
        .when(a == b, F.lit(1.0)) \
        .otherwise(_jaro_winkler_udf(a, b))


def jaro_winkler_may_reach(a: Column, b: Column, threshold: float) -> Column:
    """JVM-side necessary condition for ``jaro_winkler(a, b) >= threshold``.

    Jaro is at most ``(2 + s/l) / 3`` for lengths ``s <= l`` and the prefix
    boost at most ``0.4 * (1 - jaro)``, so a pair whose length ratio is below
    ``5 * threshold - 4`` cannot reach the threshold.  Used to skip the
    Python similarity for pairs that are sure to fail.
    """
    la, lb = F.length(a), F.length(b)
    ratio = F.least(la, lb) / F.greatest(la, lb)
    bound = 5.0 * threshold - 4.0 - 1e-9  # the threshold itself is within reach
    return a.isNotNull() & b.isNotNull() & (ratio >= F.lit(bound))


def normalized_levenshtein(a: Column, b: Column) -> Column:
    """Edit distance divided by the longer length: 0 for equal, 1 for no overlap."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")) \
        .when(longest == 0, F.lit(0.0)) \
        .otherwise(F.levenshtein(a, b) / longest)
