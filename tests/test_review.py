"""Peak load of physicians: overlapping claims of a patient count once, and long care needs no row for each day."""

import datetime as dt

from claimscope.plans.review import peak_days


def test_peak_load_counts_a_patient_once_a_day(spark):
    day = lambda n: dt.date(2009, 1, 1) + dt.timedelta(n)
    # made-up care: patient a has overlapping and nested claims, b and c meet a on day 5, d comes after a gap
    care = [("X", "a", 0, 9), ("X", "a", 2, 3), ("X", "a", 8, 11), ("X", "b", 5, 5), ("X", "c", 5, 6), ("X", "d", 20, 20), ("Y", "a", 4, 4), ("Y", "a", 4, 4)]
    rows = [(p, b, day(f), day(l)) for p, b, f, l in care]
    found = peak_days(spark.createDataFrame(rows, "physician string, BeneID string, first date, last date")).collect()
    assert sorted(map(tuple, found)) == [("X", 3, day(5), 13), ("Y", 1, day(4), 1)]


def test_centuries_of_care_make_few_rows(spark):
    care = [("X", f"b{k}", dt.date(1000, 1, 1), dt.date(9000, 1, 1)) for k in range(2000)]  # made-up dates
    found = peak_days(spark.createDataFrame(care, "physician string, BeneID string, first date, last date")).first()
    assert (found.peak, found.peak_day, found.days) == (2000, dt.date(1000, 1, 1), (dt.date(9000, 1, 1) - dt.date(1000, 1, 1)).days + 1)
