import datetime as dt

import pytest
from pyspark.sql import Row

from plie.operators.enrolment import enrolment_requests
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from tests import models
from tests.conftest import data_dir

# Accounts, names, emails and files below are made up for the tests.


def _plain(df):
    return [r.asDict() for r in df.collect()]


def _request(rid, minute, kind="enrol", **kw):
    base = {f.name: None for f in SCHEMAS["requests"].fields}
    base.update(request_id=rid, kind=kind, ts=dt.datetime(2026, 1, 6, 10, minute, tzinfo=dt.timezone.utc),
                received_at=dt.datetime(2026, 1, 6, 10, minute, tzinfo=dt.timezone.utc))
    base.update(kw)
    return Row(**base)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_matches_sequential_model_on_real_requests(spark, snapshot):
    src = data_dir(snapshot)
    t = Tables(spark, src)
    got = {r.request_id: r.decision for r in enrolment_requests(t).decisions.collect()}
    users = {u["id"]: u for u in _plain(t["users"])}
    want = models.enrolment(users, _plain(t["classes"]), _plain(t["students"]),
                            _plain(t["class_enrollments"]),
                            _plain(t["requests"].where("kind = 'enrol'")))
    assert got == want
    assert "enrolled" in set(got.values())


def test_first_come_first_served_with_two_seats(spark):
    users = [Row(**{**{f.name: None for f in SCHEMAS["users"].fields},
                    "id": 1, "name": "admin", "email": "a@x.io", "role": "ADMIN", "is_active": True})]
    classes = [Row(**{**{f.name: None for f in SCHEMAS["classes"].fields},
                      "id": 10, "class_name": "c", "instructor_id": 1, "class_date": dt.date(2026, 2, 1),
                      "class_time": "18:00:00", "current_students": 0, "max_students": 2})]
    students = [Row(**{**{f.name: None for f in SCHEMAS["students"].fields}, "id": s, "user_id": 100 + s})
                for s in (1, 2, 3, 4)]
    dropped = [Row(id=1, class_id=10, student_id=4, enrolled_at=None, status="dropped")]
    reqs = [_request(1, 1, user_id=1, class_id=10, student_id=1),
            _request(2, 2, user_id=1, class_id=10, student_id=1),
            _request(3, 3, user_id=1, class_id=10, student_id=4),
            _request(4, 4, user_id=1, class_id=10, student_id=2),
            _request(5, 5, user_id=1, class_id=10, student_id=3),
            _request(6, 6, user_id=1, class_id=10, student_id=4),
            _request(5, 5, user_id=1, class_id=10, student_id=3)]
    frames = {"users": users, "classes": classes, "students": students, "class_enrollments": dropped,
              "requests": reqs}
    t = Tables(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    res = enrolment_requests(t)
    got = {r.request_id: r.decision for r in res.decisions.collect()}
    assert got == {1: "enrolled", 2: "already_enrolled", 3: "duplicate_key", 4: "enrolled",
                   5: "full", 6: "full"}
    assert res.tables["classes"].collect()[0].current_students == 2
    assert res.tables["class_enrollments"].where("status = 'active'").count() == 2
