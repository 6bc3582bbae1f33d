"""Jobs that change data write every table they made, and lose no row."""

import os

import pytest
from pyspark.sql import functions as F

from plie.operators import deletions, enrolment, groups
from plie.operators.quality import SNAPSHOT_TABLES
from plie.plans import jobs
from plie.session import new_work_dir
from plie.sources.snapshot import Tables


@pytest.mark.parametrize("change", [
    enrolment.enrolment_requests, groups.group_membership_requests,
    lambda t: deletions.delete_classes(t, t["classes"].where(F.col("status") == "cancelled"))],
    ids=["enrolments", "memberships", "class deletions"])
def test_every_table_of_a_change_is_written(spark, sf001, monkeypatch, change):
    folder = new_work_dir(spark, "written-test")
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: folder)
    made = change(Tables(spark, sf001))
    returned = jobs.write_changes(spark, "any", made)
    assert returned.exceptAll(made.decisions).isEmpty() and returned.count() == made.decisions.count()
    for name, table in made.tables.items():
        written = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*table.columns)
        assert written.count() == table.count(), name


def test_ingest_keeps_rule_breaking_rows_whole(spark, sf001):
    target = new_work_dir(spark, "ingest-test")
    jobs.snapshot_ingest(spark, sf001, target)
    stored = Tables(spark, sf001)
    for name in SNAPSHOT_TABLES:
        valid = spark.read.parquet(os.path.join(target, f"{name}.parquet"))
        broken = spark.read.parquet(os.path.join(target, "_quarantined_rows", f"{name}.parquet"))
        assert valid.count() + broken.count() == stored[name].dropDuplicates().count(), name
        assert set(stored[name].columns) < set(broken.columns)
