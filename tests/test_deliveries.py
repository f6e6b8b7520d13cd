"""Delivered claim files: reading by header, unusable values, and applying them to stored claims."""

import datetime as dt

from pyspark.sql import functions as F

from claimscope.sources.deliveries import refreshed, typed_rows
from claimscope.sources.tables import INPATIENT_SCHEMA

# Lines made up for these tests: two files with their own columns and column order.
LINES = [
    (1, 1, "ClaimID, BeneID ,InscClaimAmtReimbursed,ClaimStartDt,BatchNo"),
    (2, 1, 'C1, B1 ,"1,068",2009-02-03,x'),
    (3, 1, '"C""2",NA,-5,2009-02-30,"a,b",surplus'),
    (4, 1, ",B3,pending"),
    (5, 1, "   "),
    (6, 2, "BeneID,DeductibleAmtPaid,ClaimID"),
    (7, 2, 'B4,"12,34",0389'),
    (7, 2, 'B4,"12,34",0389'),
]


def test_cells_follow_the_header_of_their_file(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file_id long, line string")
    rows = typed_rows(lines).select("line_id", "BeneID", "ClaimID", "InscClaimAmtReimbursed", "ClaimStartDt", "DeductibleAmtPaid", "Provider", "bad_values")
    assert sorted(map(tuple, rows.collect())) == [
        (2, "B1", "C1", 1068, dt.date(2009, 2, 3), None, None, 0),
        (3, None, 'C"2', -5, None, None, None, 1),
        (4, "B3", None, None, None, None, None, 1),
        (7, "B4", "0389", None, None, None, None, 1),
        (7, "B4", "0389", None, None, None, None, 1),
    ]


def test_no_lines_give_no_rows(spark):
    assert typed_rows(spark.createDataFrame([], "line_id long, file_id long, line string")).isEmpty()


def _claims(spark, rows):
    """Claims of which only id, deductible and group code matter."""
    given = spark.createDataFrame(rows, "ClaimID string, DeductibleAmtPaid long, DiagnosisGroupCode string, line_id long, delivered array<string>")
    return given.select("line_id", "delivered", *[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in INPATIENT_SCHEMA])


def test_later_lines_win_and_columns_not_delivered_stay(spark):
    every, some = INPATIENT_SCHEMA.fieldNames(), [c for c in INPATIENT_SCHEMA.fieldNames() if c != "DeductibleAmtPaid"]
    stored = _claims(spark, [("A", 1, "a", 0, []), ("A", 1, "a", 0, []), ("B", 2, "b", 0, [])]).drop("line_id", "delivered")
    news = _claims(spark, [("A", 7, None, 12, every), ("A", 9, "x", 11, every), ("A", None, "y", 13, some), ("C", None, "c", 14, some)])
    once = refreshed(stored, news)
    got = once.select("ClaimID", "DeductibleAmtPaid", "DiagnosisGroupCode", "change")
    assert sorted(map(tuple, got.collect())) == [("A", 7, "y", "replaced"), ("B", 2, "b", "kept"), ("C", None, "c", "added")]
    again = refreshed(once.drop("change"), news).drop("change")
    assert sorted(map(str, again.collect())) == sorted(map(str, once.drop("change").collect()))
