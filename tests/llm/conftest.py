import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and blank texts, repeated rows, clashing names."""
    long = "\n".join(f"Row {i} of a long table has its own words number {i * i}." for i in range(3000))
    rows = [(1, "Some words of a short text.", "en", "a", 27, "x"), (1, "Some words of a short text.", "en", "a", 27, "x"),
            (2, None, "en", "a", None, None), (3, "", None, None, 0, "y"), (None, "no id here", "de", "b", 10, "z"),
            (None, None, None, None, None, None), (4, " \n\t ", "de", "b", 4, "z"), (5, long, "en", "a", len(long), "w"),
            (6, long, "en", "b", len(long), "w")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, `key` string")
