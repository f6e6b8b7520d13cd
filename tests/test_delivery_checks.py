"""Types of delivered columns and profiles of delivered claims, recomputed line by line."""

import datetime as dt
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from claimscope.plans import delivery_checks as dc
from claimscope.sources.deliveries import typed_rows

# Lines made up for this test.
LINES = [
    (1, 1, "id,amount,day,mixed,none,id"),
    (2, 1, '0389,"1,068",2009-02-28,5,NA,1'),
    (3, 1, "12,-5.25,2008-02-29,x,,2"),
    (4, 1, '-0,7,2009-02-30,"1,06",,3'),
    (5, 2, "amount,Day,big"),
    (6, 2, "9223372036854775807,2009-01-01,9223372036854775808"),
    (7, 2, ".5,,1e5"),
    (8, 3, "empty"),
]


def test_types_of_columns(spark, scratch):
    found = dc.column_types(spark.createDataFrame(LINES, "line_id long, file_id long, line string"), f"{scratch}/misfits").collect()
    rows = {(r.column_name, r.type): tuple(r)[2:] for r in found}
    assert len(found) == len(rows) == 32
    assert [rows["id", t] for t in dc.TYPES] == [(3, 1, 2, False), (3, 1, 2, False), (3, 3, 2, False), (3, 0, None, True)]
    assert [rows["amount", t] for t in dc.TYPES] == [(5, 2, 3, False), (5, 1, 7, False), (5, 5, 2, False), (5, 0, None, True)]
    assert rows["day", "date"] == (3, 1, 4, False) and rows["Day", "date"] == (1, 0, None, True)
    assert rows["mixed", "bigint"] == (3, 2, 3, False) and rows["big", "double"] == (2, 1, 7, False) and rows["big", "bigint"][1] == 2
    assert [rows[c, t] for c in ("none", "empty") for t in dc.TYPES] == [(0, 0, None, False)] * 3 + [(0, 0, None, True)] + [(0, 0, None, False)] * 3 + [(0, 0, None, True)]


def is_date(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and dt.date.fromisoformat(text))
    except ValueError:
        return False


def test_misfits_of_nearly_fitting_types(spark, mid_dir, scratch):
    found = {(r.column_name, r.type): r for r in dc.infer_types(spark, mid_dir, f"{scratch}/misfits").collect()}
    written = spark.read.parquet(f"{scratch}/misfits").collect()
    nearly = {k for k, r in found.items() if 0 < r.misfits <= 0.1 * r.cells}
    assert {(r.column_name, r.type) for r in written} == nearly and ("ClaimStartDt", "date") in nearly
    assert len(written) == sum(found[k].misfits for k in nearly)
    assert not any(is_date(r.cell) for r in written if r.type == "date")
    assert sum(r.chosen for r in found.values()) == len({c for c, _ in found})


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    lines, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("claim_delivery", "provider_labels"))
    profile = dc.DeliveryProfile(spark, f"{scratch}/summaries")
    first = lines.agg(F.min("file_id")).first()[0]
    profile.add(lines.where(F.col("file_id") == first), labels, first=True)
    profile.add(lines, labels)
    profile.add(lines, labels)  # nothing new
    fraud = {r.Provider: r.PotentialFraud for r in labels.collect()}
    values = {}
    for r in typed_rows(lines).collect():
        if r.Provider in fraud:
            days = lambda a, b: None if a is None or b is None else (a - b).days
            made = {"InscClaimAmtReimbursed": r.InscClaimAmtReimbursed, "DeductibleAmtPaid": r.DeductibleAmtPaid, "ClaimDuration": days(r.ClaimEndDt, r.ClaimStartDt), "InhospitalDuration": days(r.DischargeDt, r.AdmissionDt)}
            for m, v in made.items():
                values.setdefault((m, fraud[r.Provider]), []).append(v)
    for found in (profile.profile(), dc.delivery_profile(spark, base)):
        rows = {(r.measure, r.PotentialFraud): r for r in found.collect()}
        assert set(rows) == set(values) and found.columns == ["measure", "PotentialFraud", "n", "missing", "min", "max", "quantiles"]
        for key, all_values in values.items():
            r, known = rows[key], sorted(v for v in all_values if v is not None)
            assert (r.n, r.missing) == (len(known), len(all_values) - len(known))
            if not known:
                assert (r.min, r.max, r.quantiles) == (None, None, None)
                continue
            assert (r.min, r.max) == (known[0], known[-1]) and [q.p for q in r.quantiles] == dc.PROBS
            assert [q.value for q in r.quantiles] == sorted(q.value for q in r.quantiles)
            for q in r.quantiles:
                low, high = known.index(q.value) + 1, len(known) - known[::-1].index(q.value)
                assert low - 1 - 0.01 * r.n <= q.p * r.n <= high + 1 + 0.01 * r.n and q.z == pytest.approx(NormalDist().inv_cdf(q.p))
