"""CSV lines of any width, with quotes in unusual places (made up for the test)."""

import pytest
from faresight.functions.csv_text import field_count, fields

CASES = {
    ",".join(str(i) for i in range(70)): [str(i) for i in range(70)],
    'a,x"1,2"y,b': ["a", "x1,2y", "b"],
    'a,"open, to the end': ["a", "open, to the end"],
    '"say ""hi"" now",,': ['say "hi" now', None, None],
    '"",b': [None, "b"],
    "": [None],
}


@pytest.mark.parametrize("line", CASES)
def test_count_and_values_agree(spark, line):
    row = spark.createDataFrame([(line,)], "line string").select(field_count("line").alias("n"), fields("line").alias("f")).first()
    assert (row.n, row.f) == (len(CASES[line]), CASES[line])
