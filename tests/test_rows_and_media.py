import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from plie.operators import accounts, media, rows
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables

# Accounts, names, emails and files below are made up for the tests.

UTC = dt.timezone.utc


def _row(table, **kw):
    base = {f.name: None for f in SCHEMAS[table].fields}
    base.update(kw)
    return Row(**base)


def _tables(spark, **rows_):
    return Tables(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows_.items()})


def test_insert_defaults_and_required_fields(spark):
    t = _tables(spark)
    req = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, 9, tzinfo=UTC), "Salsa", 3, dt.date(2026, 2, 1), "18:00:00", 0, ""),
         (2, dt.datetime(2026, 1, 5, 9, tzinfo=UTC), "", 3, dt.date(2026, 2, 1), "18:00:00", 45, None),
         (3, dt.datetime(2026, 1, 5, 9, tzinfo=UTC), "Tango", 3, dt.date(2025, 12, 1), "18:00:00", 45, None),
         (4, dt.datetime(2026, 1, 5, 9, tzinfo=UTC), "Jive", 3, dt.date(2026, 2, 1), "18:00:00", 300, None)],
        "request_id long, ts timestamp, class_name string, instructor_id long, class_date date, "
        "class_time string, max_students int, status string")
    req = req.withColumn("duration_minutes", req.max_students.cast("int") * 0 + 300 * (req.request_id == 4).cast("int"))
    res = rows.insert_rows(t, "classes", req)
    got = {r.request_id: r.decision for r in res.decisions.collect()}
    assert got == {1: "inserted", 2: "missing_class_name", 3: "date_in_past", 4: "invalid_duration_range"}
    new = res.tables["classes"].collect()
    assert len(new) == 1
    assert (new[0].max_students, new[0].status, new[0].duration_minutes) == (20, "scheduled", 60)


def test_patch_null_keeps_and_group_change_enrols_members(spark):
    t = _tables(
        spark,
        classes=[_row("classes", id=1, class_name="A", instructor_id=1, class_date=dt.date(2026, 2, 1),
                      class_time="18:00:00", status="scheduled", current_students=0, max_students=2)],
        group_members=[_row("group_members", id=1, group_id=7, student_id=s, status="active") for s in (1, 2, 3)])
    patches = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, tzinfo=UTC), 1, None, 7),
         (2, dt.datetime(2026, 1, 6, tzinfo=UTC), 1, "A2", None),
         (3, dt.datetime(2026, 1, 6, tzinfo=UTC), 99, "X", None)],
        "request_id long, ts timestamp, id long, class_name string, group_id long")
    res = rows.patch_rows(t, "classes", patches)
    assert {r.request_id: r.decision for r in res.decisions.collect()} == {1: "patched", 2: "patched",
                                                                          3: "not_found"}
    c = res.tables["classes"].collect()[0]
    assert (c.class_name, c.group_id, c.current_students) == ("A2", 7, 3)
    assert res.tables["class_enrollments"].count() == 3


def test_profile_edits_clear_and_refuse_taken_email(spark):
    t = _tables(spark, users=[
        _row("users", id=1, name="Ann", email="ann@x.io", role="STUDENT", phone="1", address="a"),
        _row("users", id=2, name="Bo", email="bo@x.io", role="INSTRUCTOR")],
        instructors=[_row("instructors", id=5, user_id=2, bio="old")])
    edits = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, tzinfo=UTC), 1, "partial", None, None, "", None, None),
         (2, dt.datetime(2026, 1, 5, tzinfo=UTC), 2, "full", "Bo", "ann@x.io", None, None, None),
         (3, dt.datetime(2026, 1, 6, tzinfo=UTC), 2, "partial", "Bob", None, "9", "b", "new bio")],
        "request_id long, ts timestamp, user_id long, mode string, name string, email string, "
        "phone string, address string, bio string")
    res = accounts.profile_updates(t, edits)
    assert {r.request_id: r.decision for r in res.decisions.collect()} == {1: "updated", 2: "email_in_use",
                                                                          3: "updated"}
    users = {r.id: r for r in res.tables["users"].collect()}
    assert users[1].phone is None and users[1].address == "a"
    assert (users[2].name, users[2].email, users[2].profile_complete) == ("Bob", "bo@x.io", True)
    assert res.tables["instructors"].collect()[0].bio == "new bio"


def test_media_audit_findings(spark):
    t = _tables(spark, users=[_row("users", id=1, name="a", email="a@x.io", role="STUDENT",
                                   photo_url="/uploads/p1.jpg"),
                              _row("users", id=2, name="b", email="b@x.io", role="STUDENT",
                                   photo_url="/uploads/p2.jpg")],
                announcements=[_row("announcements", id=1, title="t", description="d", category="EVENTS",
                                    media_type="IMAGE", media_url="/uploads/e1.pdf",
                                    image_storage="/uploads/e1.pdf", created_by=1,
                                    price=Decimal("0.00"))])
    files = spark.createDataFrame([("/uploads/p1.jpg", 6 * 1024 * 1024, "image/jpeg"),
                                   ("/uploads/e1.pdf", 10, "application/pdf"),
                                   ("/uploads/stray.png", 10, "image/png")],
                                  "path string, size long, content_type string")
    got = {(r.path, r.finding) for r in media.media_audit(t, files).collect()}
    assert got == {("/uploads/p1.jpg", "too_large"), ("/uploads/p2.jpg", "missing"),
                   ("/uploads/e1.pdf", "wrong_type"), ("/uploads/stray.png", "orphaned")}


def test_one_email_goes_to_one_account_and_full_edits_clear(spark):
    import datetime as dt

    from plie.operators.accounts import profile_updates
    # Accounts and edits are made up for the test.
    users = [_row("users", id=i, name=f"n{i}", email=f"u{i}@x.io", role="STUDENT", phone="1", address="a") for i in (1, 2, 3)]
    at = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    edits = [(1, at, 1, "full", "A", "free@x.io", None, "new", None), (2, at, 2, "full", "B", "free@x.io", "2", None, None),
             (3, at, 3, "partial", "", "stolen@x.io", None, "", None), (4, at, 3, "full", "", "ok@x.io", None, None, None)]
    t = Tables(spark, None, {"users": spark.createDataFrame(users, SCHEMAS["users"])})
    change = profile_updates(t, spark.createDataFrame(
        edits, "request_id long, ts timestamp, user_id long, mode string, name string, email string, phone string, address string, bio string"))
    assert {r.request_id: r.decision for r in change.decisions.collect()} == {1: "updated", 2: "email_in_use", 3: "updated", 4: "missing_fields"}
    assert {r.id: (r.name, r.email, r.phone, r.address) for r in change.tables["users"].collect()} == {
        1: ("A", "free@x.io", None, "new"), 2: ("n2", "u2@x.io", "1", "a"), 3: ("n3", "u3@x.io", "1", None)}
