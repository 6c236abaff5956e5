"""Seeded random draws that do not depend on partitioning.

``F.rand`` depends on how rows are laid out in partitions, so a re-run or a
recomputed task after an executor loss could draw differently.  Every draw
here is a pure function of ``(seed, purpose, row key)`` through 64-bit
xxHash, so it is repeatable and safe to recompute.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def hash64(seed: int, purpose: str, *keys: Column) -> Column:
    """A 64-bit hash of the seed, a purpose label and the row's key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from the key columns."""
    h = F.shiftright(hash64(seed, purpose, *keys), 11)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def uniform_open(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1), safe for logarithms."""
    return (F.floor(uniform(seed, purpose, *keys) * F.lit(_TWO_53)) + 0.5) / F.lit(_TWO_53)


def normal(seed: int, purpose: str, mean: float, sd: float, *keys: Column) -> Column:
    """A normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform_open(seed, purpose + ":u1", *keys)
    u2 = uniform_open(seed, purpose + ":u2", *keys)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def beta(seed: int, purpose: str, a: float, b: float, *keys: Column) -> Column:
    """A Beta(a, b) draw by Joehnk's method, for small ``a`` and ``b``.

    Of pairs u^(1/a), v^(1/b) with uniform u and v, the first with a sum of at most 1 counts,
    and its first part over the sum is the draw.  So many pairs are drawn that all fail
    less than once in 10^12 rows; such a row gets the mean.
    """
    accepted = math.gamma(1 + a) * math.gamma(1 + b) / math.gamma(1 + a + b)
    tries = math.ceil(math.log(1e-12) / math.log1p(-accepted))
    if tries > 500:
        raise ValueError(f"Beta({a}, {b}) would need {tries} tries a row")

    def pair(i: Column) -> Column:
        return F.struct(F.pow(uniform_open(seed, purpose + ":u", i, *keys), F.lit(1 / a)).alias("x"),
                        F.pow(uniform_open(seed, purpose + ":v", i, *keys), F.lit(1 / b)).alias("y"))

    pairs = F.filter(F.transform(F.sequence(F.lit(1), F.lit(tries)), pair), lambda p: p["x"] + p["y"] <= 1)
    first = F.try_element_at(pairs, F.lit(1))
    return F.coalesce(first["x"] / (first["x"] + first["y"]), F.lit(a / (a + b)))


def index_below(n: Column | int, seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform integer in [0, n)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, purpose, *keys) * n_col).cast("long")
