"""Random request batches: the set-based operators equal the one-at-a-time models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from plie.operators.enrolment import enrolment_requests
from plie.operators.groups import group_membership_requests
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from tests import models

# Accounts, classes and groups below are made up for the tests.
UTC = dt.timezone.utc
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _row(table, **kw):
    base = {f.name: None for f in SCHEMAS[table].fields}
    base.update(kw)
    return Row(**base)


def _tables(spark, **rows):
    return Tables(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


USERS = [_row("users", id=1, name="a", email="a@x.io", role="ADMIN", is_active=True),
         _row("users", id=2, name="b", email="b@x.io", role="STUDENT", is_active=True),
         _row("users", id=3, name="c", email="c@x.io", role="ADMIN", is_active=False)]
STUDENTS = [_row("students", id=s, user_id=100 + s) for s in range(1, 6)]


def _requests(kind_ids, events):
    out = []
    for i, (kind, actor, key, student, minute) in enumerate(events, start=1):
        ts = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)
        out.append(_row("requests", request_id=i, kind=kind_ids[kind], user_id=actor, student_id=student,
                        ts=ts, received_at=ts, **key))
    return out


event = st.tuples(st.integers(0, 1), st.sampled_from([1, 1, 1, 2, 3, 9]), st.integers(1, 3),
                  st.integers(1, 6), st.integers(0, 30))


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=25), seats=st.lists(st.integers(0, 3), min_size=2, max_size=2),
       dropped=st.sets(st.tuples(st.integers(1, 2), st.integers(1, 5)), max_size=3))
def test_random_enrolment_batches(spark, events, seats, dropped):
    classes = [_row("classes", id=c, class_name="c", instructor_id=1, class_date=dt.date(2026, 3, 1),
                    class_time="18:00:00", current_students=0, max_students=seats[c - 1]) for c in (1, 2)]
    enrollments = [_row("class_enrollments", id=10 + i, class_id=c, student_id=s, status="dropped")
                   for i, (c, s) in enumerate(sorted(dropped))]
    reqs = _requests({0: "enrol", 1: "enrol"},
                     [(k, a, {"class_id": c}, s, m) for k, a, c, s, m in events])
    t = _tables(spark, users=USERS, students=STUDENTS, classes=classes,
                class_enrollments=enrollments or [], requests=reqs)
    got = {r.request_id: r.decision for r in enrolment_requests(t).decisions.collect()}
    want = models.enrolment({u["id"]: u.asDict() for u in USERS}, [c.asDict() for c in classes],
                            [s.asDict() for s in STUDENTS], [e.asDict() for e in enrollments],
                            [r.asDict() for r in reqs])
    assert got == want


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=25), caps=st.lists(st.integers(0, 3), min_size=2, max_size=2),
       members=st.dictionaries(st.tuples(st.integers(1, 2), st.integers(1, 5)),
                               st.sampled_from(["active", "inactive"]), max_size=3))
def test_random_group_batches(spark, events, caps, members):
    groups = [_row("dance_groups", id=g, group_name="g", max_students=caps[g - 1],
                   current_students=sum(1 for (gg, _), s in members.items() if gg == g and s == "active"))
              for g in (1, 2)]
    gm = [_row("group_members", id=20 + i, group_id=g, student_id=s, status=st_)
          for i, ((g, s), st_) in enumerate(sorted(members.items()))]
    reqs = _requests({0: "join_group", 1: "leave_group"},
                     [(k, a, {"group_id": g}, s, m) for k, a, g, s, m in events])
    t = _tables(spark, users=USERS, students=STUDENTS, dance_groups=groups, group_members=gm or [],
                requests=reqs)
    got = {r.request_id: r.decision for r in group_membership_requests(t).decisions.collect()}
    want, _ = models.group_membership({u["id"]: u.asDict() for u in USERS}, [g.asDict() for g in groups],
                                      [s.asDict() for s in STUDENTS], [m.asDict() for m in gm], [], [],
                                      [r.asDict() for r in reqs])
    assert got == want


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from([7, 9, 11]), st.integers(1, 3), st.integers(1, 4),
                                 st.sampled_from([True, False, None]), st.booleans(), st.integers(0, 120)),
                       min_size=1, max_size=20),
       stored=st.dictionaries(st.tuples(st.integers(1, 2), st.integers(1, 3)), st.sampled_from([True, False, None]),
                              max_size=3),
       clock_minutes=st.lists(st.tuples(st.integers(0, 60), st.one_of(st.none(), st.integers(61, 130))),
                              min_size=2, max_size=2))
def test_random_mark_batches(spark, events, stored, clock_minutes):
    from plie.operators.marks import attendance_marks
    start = dt.datetime(2026, 1, 10, 18, 0)
    users = [_row("users", id=7, name="i", email="i@x.io", role="INSTRUCTOR", is_active=True),
             _row("users", id=9, name="s", email="s@x.io", role="STUDENT", is_active=True)]
    instructors = [_row("instructors", id=3, user_id=7)]
    classes = [_row("classes", id=c, class_name="c", instructor_id=3, class_date=start.date(), class_time="18:00:00",
                    status="ongoing") for c in (1, 2)]
    students = [_row("students", id=s, user_id=100 + s, attended_classes=0) for s in (1, 2, 3)]
    attendance = [_row("attendance", id=50 + i, class_id=c, student_id=s, is_present=p, marked_by=7)
                  for i, ((c, s), p) in enumerate(sorted(stored.items()))]
    clock_rows = [_row("instructor_class_attendance", id=c, instructor_id=3, class_id=c,
                       tag_in_time=start + dt.timedelta(minutes=a),
                       tag_out_time=None if b is None else start + dt.timedelta(minutes=b))
                  for c, (a, b) in zip((1, 2), clock_minutes)]
    reqs = []
    for i, (actor, c, s, present, bulk, minute) in enumerate(events, start=1):
        ts = (start + dt.timedelta(minutes=minute, seconds=i)).replace(tzinfo=UTC)
        reqs.append(_row("requests", request_id=i, kind="mark", user_id=actor, class_id=c, student_id=s,
                         is_present=present, bulk=bulk, ts=ts, received_at=ts))
    t = _tables(spark, users=users, instructors=instructors, classes=classes, students=students,
                attendance=attendance or [], instructor_class_attendance=clock_rows, requests=reqs)
    res = attendance_marks(t)
    got = {r.request_id: r.decision for r in res.decisions.collect()}
    want, state, inc = models.marks({u["id"]: u.asDict() for u in users}, [i.asDict() for i in instructors],
                                    [c.asDict() for c in classes], [s.asDict() for s in students],
                                    [a.asDict() for a in attendance], [x.asDict() for x in clock_rows],
                                    [r.asDict() for r in reqs])
    assert got == want
    table = {(r.class_id, r.student_id): (r.is_present, r.check_in_time) for r in res.tables["attendance"].collect()}
    assert table == state
    after = {r.id: r.attended_classes for r in res.tables["students"].collect()}
    assert {k: v for k, v in after.items() if v} == inc


@SETTINGS
@given(forms=st.lists(st.tuples(st.sampled_from([None, "", " A", "Al", " Bo ", " Z ", "\U0001F600"]),
                                st.sampled_from([None, "x", "a@x.io", " A@X.io ", "b@x.io\t", "a@x.io"]),
                                st.sampled_from([None, "", "student", "ADMIN", "instructor", "boss"]),
                                st.integers(0, 30)), min_size=1, max_size=15))
def test_random_signup_batches(spark, forms):
    from plie.operators.accounts import user_signups
    reqs = []
    for i, (name, email, role, minute) in enumerate(forms, start=1):
        ts = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)
        form = Row(name=name, email=email, role=role, phone=None, address=None, outcome=None, transaction_id=None,
                   payment_date=None, payment_time=None, payment_type=None, setting_key=None, setting_value=None)
        reqs.append(_row("requests", request_id=i, kind="signup", ts=ts, received_at=ts, form=form))
    t = _tables(spark, users=USERS, requests=reqs)
    got = {r.request_id: (list(r.errors), r.decision) for r in user_signups(t).decisions.collect()}
    want = models.signups({u["id"]: u.asDict() for u in USERS}, [r.asDict(recursive=True) for r in reqs])
    assert got == want
