"""Column expressions that clean one field of a record.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" after lower-casing and stripping.
NULL_TOKENS = ("nan", "none", "null", "<na>", "")

# Whole-value make synonyms and the canonical make they stand for.
MAKE_ALIASES = {
    "vw": "volkswagen",
    "chevy": "chevrolet",
    "mercedes-benz": "mercedes",
    "mercedes benz": "mercedes",
}

# Fuel spellings recoded before the vocabulary check, and the allowed fuels.
FUEL_ALIASES = {"gasoline": "gas"}
FUEL_VALUES = ("gas", "diesel", "electric", "hybrid")

# Transmission spellings recoded before the vocabulary check, and the allowed values.
TRANSMISSION_ALIASES = {"auto": "automatic", "man": "manual", "mnd": "manual"}
TRANSMISSION_VALUES = ("automatic", "manual")

# Identifier alphabets: the vehicle-identifier alphabet leaves out I, O and Q.
VIN_ALPHABET = "A-HJ-NPR-Z0-9"
PLAIN_ALPHABET = "A-Z0-9"
VIN_LENGTH = 17

YEAR_MIN = 1900
YEAR_MAX = 2026

_EDGE_SPACE = r"^\s+|\s+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def standardize(c: Column, null_tokens: Iterable[str] = NULL_TOKENS, lower: bool = True) -> Column:
    """Strip and, unless told otherwise, lower-case a text value; null tokens in any case become null."""
    v = strip(c.cast("string"))
    return F.when(~F.lower(v).isin(*null_tokens), F.lower(v) if lower else v)


def replace_whole(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass unchanged."""
    out = c
    chain = None
    for src, dst in mapping.items():
        chain = (F.when(c == src, F.lit(dst)) if chain is None
                 else chain.when(c == src, F.lit(dst)))
    if chain is not None:
        out = chain.otherwise(c)
    return out


def compact(c: Column) -> Column:
    """Keep only ``[a-z0-9]``; an empty result becomes null."""
    v = F.regexp_replace(c, "[^a-z0-9]", "")
    return F.when(F.length(v) > 0, v)


def restrict_domain(c: Column, aliases: Mapping[str, str], allowed: Iterable[str]) -> Column:
    """Recode whole values, then null every value outside ``allowed``."""
    v = replace_whole(c, aliases)
    return F.when(v.isin(*list(allowed)), v)


def positive_number(c: Column, numeric: bool = False) -> Column:
    """Parse a positive number from text: keep digits and dots, null if unparseable or <= 0.

    Signs and separators vanish, so ``-500`` gives 500 and ``$12,500`` gives
    12500; ``1.2.3`` and ``0`` give null.  Numeric inputs follow the same
    rule: their absolute value is kept when above zero.
    """
    if numeric:
        v = F.abs(c.cast("double"))
        return F.when(~F.isnan(v) & (v > 0), v)
    s = F.regexp_replace(c.cast("string"), "[^0-9.]", "")
    ok = s.rlike(r"^[0-9]*\.?[0-9]*$") & s.rlike("[0-9]")
    v = F.when(ok, s.cast("double"))
    return F.when(v > 0, v)


def bounded_integer(c: Column, lo: int = YEAR_MIN, hi: int = YEAR_MAX,
                    numeric: bool = False) -> Column:
    """Parse an integral number in the closed range [lo, hi]; anything else is null."""
    if numeric:
        d = c.cast("double")
    else:
        s = strip(c.cast("string"))
        d = F.when(s.rlike(_DECIMAL), s.cast("double"))
    ok = (d == F.floor(d)) & d.between(lo, hi)
    return F.when(ok, d.cast("int"))


def clean_identifier(c: Column, alphabet: str = VIN_ALPHABET, length: int = VIN_LENGTH) -> Column:
    """Upper-case, drop characters outside ``alphabet``; valid only at ``length``
    characters that are not all one repeated character."""
    v = F.regexp_replace(F.upper(c), f"[^{alphabet}]", "")
    one_char = v == F.repeat(F.substring(v, 1, 1), length)
    return F.when((F.length(v) == length) & ~one_char, v)


def composite_field(*cols: Column) -> Column:
    """Join values with a space, nulls as empty, stripped; empty becomes null."""
    v = strip(F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols]))
    return F.when(F.length(v) > 0, v)
