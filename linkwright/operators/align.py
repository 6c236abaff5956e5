"""Aligning raw sources to one mediated record schema.

``align_source`` maps a source's columns to the mediated names (a plain
dict), drops repeated deliveries of the same listing, and cleans every field
with the expressions of :mod:`linkwright.functions.cleaning`.  The whole
operator is one projection plus one aggregation on the listing id, so the
cleaning runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linkwright.functions import cleaning as C

MEDIATED_FIELDS = ("vin", "make", "model", "year", "price", "mileage",
                   "fuel_type", "transmission", "body_type")
TEXT_FIELDS = ("vin", "make", "model", "fuel_type", "transmission", "body_type")
ALIGNED_COLUMNS = ("source", "listing_id") + MEDIATED_FIELDS + ("vin_clean",)


@dataclass(frozen=True)
class SourceSpec:
    """How one raw source maps onto the mediated schema."""

    name: str
    id_column: str
    mapping: Mapping[str, str]
    repeats_possible: bool = True


# Classified-ads feed: raw text as scraped.
DEALER_SPEC = SourceSpec(
    name="left",
    id_column="listing_id",
    mapping={"vin": "VIN", "make": "manufacturer", "model": "model", "year": "year",
             "price": "price", "mileage": "odometer", "fuel_type": "fuel",
             "transmission": "transmission", "body_type": "type"},
    repeats_possible=True,
)

# Dealer-inventory feed: typed, in its own vocabulary.
MARKET_SPEC = SourceSpec(
    name="right",
    id_column="listing_id",
    mapping={"vin": "vin", "make": "make_name", "model": "model_name", "year": "year",
             "price": "price", "mileage": "mileage", "fuel_type": "fuel_type",
             "transmission": "transmission", "body_type": "body_type"},
    repeats_possible=False,
)


def map_schema(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Keep the id and the mapped columns, renamed to the mediated names."""
    cols = [F.col(spec.id_column).cast("long").alias("listing_id")]
    for dst, src in spec.mapping.items():
        cols.append(F.col(src).alias(dst))
    out = raw.select(*cols)
    if spec.repeats_possible:
        # Repeated deliveries of a listing are exact copies, so a hash
        # aggregate over the mapped columns keeps one row per listing id.
        out = out.distinct()
    return out


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def clean_fields(mapped: DataFrame) -> DataFrame:
    """Apply every field rule of the mediated schema to mapped records.

    Rules for absent columns are skipped, so partial sources align too.
    """
    present = set(mapped.columns)
    texts = [f for f in MEDIATED_FIELDS if f in present and (f in TEXT_FIELDS or not is_numeric(mapped, f))]
    # The rules name their input several times, so it is a column of its own before they apply.
    lowered = mapped.withColumns({f: F.lower(C.strip(F.col(f).cast("string"))) for f in texts})
    plain = lowered.withColumns({f: F.when(~F.col(f).isin(*C.NULL_TOKENS), F.col(f)) for f in texts})
    rules = {}
    if "make" in present:
        rules["make"] = C.replace_whole(F.col("make"), C.MAKE_ALIASES)
    if "model" in present:
        rules["model"] = C.compact(F.col("model"))
    if "fuel_type" in present:
        rules["fuel_type"] = C.restrict_domain(F.col("fuel_type"), C.FUEL_ALIASES, C.FUEL_VALUES)
    if "transmission" in present:
        rules["transmission"] = C.restrict_domain(
            F.col("transmission"), C.TRANSMISSION_ALIASES, C.TRANSMISSION_VALUES)
    for f in ("price", "mileage"):
        if f in present:
            rules[f] = C.positive_number(F.col(f), numeric=f not in texts)
    if "year" in present:
        rules["year"] = C.bounded_integer(F.col("year"), numeric="year" not in texts)
    out = plain.withColumns(rules)
    if "vin" in present:
        out = out.withColumn("vin_clean", C.clean_identifier(F.col("vin"), C.VIN_ALPHABET))
    return out


def align_source(raw: DataFrame, spec: SourceSpec, fields: Collection[str] | None = None) -> DataFrame:
    """Map, de-duplicate and clean one raw source into aligned records.

    With ``fields``, only these mediated fields are read, cleaned and returned.
    """
    if fields is not None:
        spec = replace(spec, mapping={dst: src for dst, src in spec.mapping.items() if dst in fields})
    cleaned = clean_fields(map_schema(raw, spec))
    return cleaned.select(F.lit(spec.name).alias("source"), *[
        c for c in ALIGNED_COLUMNS[1:] if c in cleaned.columns])
