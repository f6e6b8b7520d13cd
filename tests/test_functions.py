"""Column expressions on small made-up rows, odd values included."""

import datetime as dt

import pytest

from claimscope.functions import (
    age_group,
    age_years,
    code_numeric,
    code_rollup,
    count_if,
    first_digit,
    n_distinct_null_as_value,
    strict_sum,
    sum0,
)
from pyspark.sql import functions as F


def test_code_rollup(spark):
    codes = ["0389", "V5869", "E8889", "E88", "42", "", None, "e8889"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(code_rollup("code")).collect()]
    assert got == ["038", "V58", "E888", "E88", "42", "", None, "e88"]


def test_code_numeric(spark):
    codes = ["0389", "V5869", "E8889", "VE12", "EV12", "V", "ABC", "00", None, "12.5"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(code_numeric("code")).collect()]
    assert got == [389.0, 5869.0, 8889.0, 12.0, 12.0, None, None, 0.0, None, 12.5]


def test_age_and_bracket(spark):
    rows = [(dt.date(1940, 1, 1), dt.date(2009, 12, 1)), (dt.date(2009, 6, 1), dt.date(2009, 12, 1)), (None, dt.date(2009, 1, 1))]
    df = spark.createDataFrame(rows, "dob date, at date")
    out = df.select(age_years("dob", "at").alias("a")).select("a", age_group("a").alias("g")).collect()
    assert out[0].a == pytest.approx(70.0, abs=0.1) and out[0].g == "Old"
    assert out[1].a == pytest.approx(0.5, abs=0.05) and out[1].g == "Very Old"
    assert out[2].a is None and out[2].g == "Very Old"


def test_null_policy_aggregates(spark):
    # Made-up groups: 'a' has a missing value, 'b' is complete, 'c' is all missing.
    rows = [("a", 1, "x"), ("a", None, None), ("b", 2, "y"), ("b", 3, "y"), ("c", None, None)]
    df = spark.createDataFrame(rows, "g string, v int, s string")
    out = {
        r.g: r
        for r in df.groupBy("g")
        .agg(sum0("v").alias("s0"), strict_sum("v").alias("ss"), n_distinct_null_as_value("s").alias("nd"), count_if(F.col("v") > 1).alias("ci"))
        .collect()
    }
    assert (out["a"].s0, out["a"].ss, out["a"].nd, out["a"].ci) == (1, None, 2, 0)
    assert (out["b"].s0, out["b"].ss, out["b"].nd, out["b"].ci) == (5, 5, 1, 2)
    assert (out["c"].s0, out["c"].ss, out["c"].nd) == (0, None, 1)


def test_first_digit(spark):
    df = spark.createDataFrame([(389.0,), (0.052,), (7.0,), (1e12,)], "x double")
    assert [r[0] for r in df.select(first_digit("x")).collect()] == [3, 5, 7, 1]


def test_csv_columns_are_found_by_their_header(spark, scratch):
    import pytest
    from pyspark.sql import types as T

    from claimscope.sources.tables import read_csv_typed, typed_schema

    with open(f"{scratch}/claims.csv", "w") as f:  # a made-up delivery
        f.write("amount,extra,id,day\n7,x,a,2009-01-02\nNA,x,,2009-02-30\npending,x,c,\n")
    schema = typed_schema(["id", "amount", "day"], T.StringType(), {"amount": T.LongType(), "day": T.DateType()})
    rows = [(r.id, r.amount, str(r.day)) for r in read_csv_typed(spark, f"{scratch}/claims.csv", schema).collect()]
    assert rows == [("a", 7, "2009-01-02"), (None, None, "None"), ("c", None, "None")]
    with pytest.raises(ValueError, match="lacks the columns absent"):
        read_csv_typed(spark, f"{scratch}/claims.csv", typed_schema(["absent"], T.StringType()))
