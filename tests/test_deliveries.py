"""Export parsing and delivery monitoring, against SQL and a plain-Python parser."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mise.functions.parsing import export_fields, lenient_long, typed_action_columns
from tests import brute


def _none(v):
    return None if pd.isna(v) else v


def _tuples(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_none(v) if not isinstance(v, (list, tuple)) else v for v in row)
            for row in frame.itertuples(index=False)]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def parsed(tables):
    return brute.parse_lines(brute.read(tables, "csv_lines"))


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 12 ", 12), ("12.", 12), ("12.7", 12), ("-12.7", -12), ("+5", 5), (".5", 0),
     ("-.5", 0), ("1e3", None), ("abc", None), ("", None), ("NaN", None), ("-", None),
     ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807), (None, None)],
)
def test_lenient_time_field(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_long(F.col("t")).alias("v")).first().v == value
    assert brute.lenient_long(text) == value


@pytest.mark.parametrize(
    "line,ingredient",
    [("a,1,2,add", None), ("b,1,2,add,", None), ('c,1,2,add,""', None), ("d,1,2,add,salt,extra", "salt"),
     ("e,x,2.7,add, salt", " salt"), ('f,1,2,add,"salt, sea"', "salt, sea")],
)
def test_field_rules(spark, line, ingredient):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(*typed_action_columns(export_fields(F.col("line")))).first()
    assert row.ingredient == ingredient
    assert brute.split_fields(line)[4] == ingredient
