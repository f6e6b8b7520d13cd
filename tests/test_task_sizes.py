"""Claim jobs get more tasks as the claims grow, so that no task has to sort on disk."""

import pytest

from claimscope import session
from claimscope.models import fraud


class Enough(Exception):
    """Ends a job once its settings are seen."""


@pytest.mark.parametrize(
    "place, step, job",
    [(fraud, "provider_claim_base", fraud.model_features)],
)
def test_tasks_follow_the_claims(spark, small_dir, monkeypatch, place, step, job):
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before, seen = [spark.conf.get(n) for n in names], []

    def look(*_):
        seen.extend(spark.conf.get(n) for n in names)
        raise Enough

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(place, step, look)
    with pytest.raises(Enough):
        job(spark, small_dir)
    claims = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("inpatient_claims", "outpatient_claims"))
    assert seen == [str(-(-claims // 100)), session.TASK_BYTES]
    assert [spark.conf.get(n) for n in names] == before


def test_few_rows_keep_the_number_of_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session.small_tasks(spark, 10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
