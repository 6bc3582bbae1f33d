import datetime as dt
import os

from plie.plans.request_log import apply_request_log
from plie.sources.schemas import SCHEMAS
from tests.conftest import data_dir


def test_log_apply_resumes_without_redoing_finished_stages(spark, tmp_path):
    target = str(tmp_path / "run")
    first = apply_request_log(spark, data_dir("sf0.001"), target)
    rows = sorted(tuple(r) for r in first.collect())
    requests = spark.read.parquet(os.path.join(data_dir("sf0.001"), "requests.parquet")).select("request_id", "kind").distinct()
    assert [r[:2] for r in rows] == sorted(map(tuple, requests.collect())) and {r[2] for r in rows} == {True, False}
    marker = os.path.join(target, "stages", "marks", "_STAGE_DONE")
    stamp = os.path.getmtime(marker)
    again = sorted(tuple(r) for r in apply_request_log(spark, data_dir("sf0.001"), target).collect())
    assert again == rows
    assert os.path.getmtime(marker) == stamp


def test_accounts_count_as_they_were_at_each_request(spark, tmp_path):
    """Made-up accounts: an admin is switched off between two of its requests, then tries to switch itself on."""
    at = lambda minute: dt.datetime(2026, 1, 7, 18, minute, tzinfo=dt.timezone.utc)
    users = [dict(id=i, name="A", email=f"{i}@example.com", role=role, is_active=True) for i, role in ((1, "ADMIN"), (2, "ADMIN"), (3, "STUDENT"))]
    asked = [(10, 2, 3, 0), (11, 1, 2, 1), (12, 2, 3, 2), (13, 2, 2, 3), (14, 1, 2, 4), (15, 2, 3, 5)]
    requests = [dict(request_id=r, kind="toggle_active", ts=at(m), received_at=at(m), user_id=actor, subject_user_id=subject) for r, actor, subject, m in asked]
    # The student is off after request 10 and on again after request 15.
    form = {f.name: None for f in SCHEMAS["requests"]["form"].dataType} | {"email": "3@example.com", "outcome": "ok"}
    requests += [dict(request_id=r, kind="login", ts=at(m) + dt.timedelta(seconds=s), received_at=at(m), form=form) for r, m, s in ((20, 0, -9), (21, 3, 0), (22, 6, 0))]
    source = str(tmp_path / "source")
    for name, rows in (("users", users), ("requests", requests)):
        spark.createDataFrame([[r.get(f) for f in SCHEMAS[name].fieldNames()] for r in rows], SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    got = {r.request_id: r.applied for r in apply_request_log(spark, source, str(tmp_path / "run")).collect()}
    assert got == {10: True, 11: True, 12: False, 13: False, 14: True, 15: True, 20: True, 21: False, 22: True}
