"""Field cleaning rules on hand-written values, including odd ones."""

from pyspark.sql import functions as F

from linkwright.functions import cleaning as C
from linkwright.operators import align as A


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_standardize_and_aliases(spark):
    got = one_col(spark, [" Chevy ", "None", "vw golf", "\tNaN\n", None, "<NA>"],
                  lambda c: C.replace_whole(C.standardize(c), C.MAKE_ALIASES))
    assert got == ["chevrolet", None, "vw golf", None, None, None]


def test_compact(spark):
    got = one_col(spark, ["F-150 XL", "--", None, "Café 3"], lambda c: C.compact(C.standardize(c)))
    assert got == ["f150xl", None, None, "caf3"]


def test_domains(spark):
    fuel = one_col(spark, ["gasoline", "flex fuel", "gas", "hybrid"],
                   lambda c: C.restrict_domain(c, C.FUEL_ALIASES, C.FUEL_VALUES))
    trans = one_col(spark, ["mnd", "a", "auto", "cvt"],
                    lambda c: C.restrict_domain(c, C.TRANSMISSION_ALIASES, C.TRANSMISSION_VALUES))
    assert fuel == ["gas", None, "gas", "hybrid"]
    assert trans == ["manual", None, "automatic", None]


def test_positive_numbers(spark):
    got = one_col(spark, ["$12,500", "-500", "0", "1.2.3", "", None, "12."], C.positive_number)
    assert got == [12500.0, 500.0, None, None, None, None, 12.0]


def test_years(spark):
    got = one_col(spark, ["1899", "1900", "2018.0", "2018.5", "2027", "nan", "4d", " 2001 "],
                  C.bounded_integer)
    assert got == [None, 1900, 2018, None, None, None, None, 2001]


def test_identifiers(spark):
    vins = ["0" * 17, "vn-000000000000042", "VO000000000000042", None, "ab"]
    strict = one_col(spark, vins, lambda c: C.clean_identifier(c, C.VIN_ALPHABET))
    plain = one_col(spark, vins, lambda c: C.clean_identifier(c, C.PLAIN_ALPHABET))
    assert strict == [None, "VN000000000000042", None, None, None]
    assert plain == [None, "VN000000000000042", "VO000000000000042", None, None]


def test_composite(spark):
    df = spark.createDataFrame([("ford", "f150"), (None, "f150"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(C.composite_field(F.col("a"), F.col("b"))).collect()]
    assert got == ["ford f150", "f150", None]


def test_aligning_cleans_each_text_once(spark):
    raw = spark.createDataFrame([(1, " VW ", "Diesel"), (2, "None", "coal")], "listing_id long, manufacturer string, fuel string")
    aligned = A.align_source(raw, A.DEALER_SPEC, ("make", "fuel_type"))
    assert sorted(aligned.select("listing_id", "make", "fuel_type").collect()) == [(1, "volkswagen", "diesel"), (2, None, None)]
    assert aligned._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2
