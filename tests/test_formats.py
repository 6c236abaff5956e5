"""Sinks and sources of the line formats round-trip exactly."""

import json
import os
import tempfile

from linkwright.operators.textpairs import parse_pair_lines


def test_csv_round_trip_with_types_and_bad_values(spark):
    from linkwright.sources import files
    df = spark.createDataFrame([(1, "ford", "2018"), (2, "a, \"quoted\" make", "20x8"), (3, None, "1999")],
                               "id long, make string, year string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, columns=["id", "make", "year"], types={"id": "bigint", "year": "int"})
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "ford", 2018), (2, 'a, "quoted" make', None), (3, None, 1999)]
    assert files.read_csv(spark, path, limit=2).count() == 2


def test_entry_text_positions(spark):
    from linkwright.sources import files
    folder = tempfile.mkdtemp(prefix="entries-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("COL x VAL 1\n\n   \nCOL x VAL 2\nCOL x VAL 3\n")
    got = [(r["entry_id"], r["line"]) for r in files.read_entry_text(spark, folder).orderBy("entry_id").collect()]
    assert got == [(0, "COL x VAL 1"), (1, "COL x VAL 2"), (2, "COL x VAL 3")]
