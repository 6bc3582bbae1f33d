import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from plie.operators import counters, deletions, rows
from plie.operators.groups import group_membership_requests
from plie.operators.marks import attendance_marks
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from tests.conftest import data_dir

# Accounts, names, emails and files below are made up for the tests.

UTC = dt.timezone.utc


def _row(table, **kw):
    base = {f.name: None for f in SCHEMAS[table].fields}
    base.update(kw)
    return Row(**base)


def _tables(spark, **rows_):
    return Tables(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows_.items()})


def test_trigger_arithmetic_keeps_the_reference_quirks(spark):
    t = _tables(spark, classes=[_row("classes", id=1, class_name="c", instructor_id=1, class_date=dt.date(2026, 1, 1),
                                     class_time="10:00:00", current_students=0)],
                students=[_row("students", id=5, user_id=9, total_classes=0, attended_classes=0)])
    enr = SCHEMAS["class_enrollments"]
    old = spark.createDataFrame([], enr)
    # insert then delete an active enrolment: seats +1 -1 = 0, total +1 -2 = -1
    inserted = spark.createDataFrame([_row("class_enrollments", id=1, class_id=1, student_id=5, status="active")], enr)
    log = counters.table_changes(old, inserted).unionByName(counters.table_changes(inserted, old))
    assert counters.class_seat_counts(t, log).collect()[0].current_students == 0
    assert counters.student_total_classes(t, log).collect()[0].total_classes == -1
    # a dropped enrolment does not free its seat
    dropped = spark.createDataFrame([_row("class_enrollments", id=1, class_id=1, student_id=5, status="dropped")], enr)
    log2 = counters.table_changes(old, inserted).unionByName(counters.table_changes(inserted, dropped))
    assert counters.class_seat_counts(t, log2).collect()[0].current_students == 1
    assert counters.student_total_classes(t, log2).collect()[0].total_classes == 0
    # marks present, absent, present count twice
    att = SCHEMAS["attendance"]
    m = [spark.createDataFrame([_row("attendance", id=1, class_id=1, student_id=5, is_present=p)], att)
         for p in (True, False, True)]
    mlog = (counters.table_changes(spark.createDataFrame([], att), m[0])
            .unionByName(counters.table_changes(m[0], m[1])).unionByName(counters.table_changes(m[1], m[2])))
    assert counters.student_attended_classes(t, mlog).collect()[0].attended_classes == 2


def test_change_log_counters_match_group_batch_counters(spark):
    t = Tables(spark, data_dir("sf0.01"))
    res = group_membership_requests(t)
    got = {(r.entity, r.entity_id): r.counter
           for r in counters.enrolment_change_counters(t, res.changes["class_enrollments"]).collect()}
    classes = {("class", r.id): r.current_students or 0 for r in res.tables["classes"].collect()}
    students = {("student", r.id): r.total_classes or 0 for r in res.tables["students"].collect()}
    assert got == classes | students


def test_change_feeds_turn_the_old_tables_into_the_new_ones(spark, sf001):
    t = Tables(spark, sf001)
    for name, change in (("group_members", group_membership_requests(t)), ("class_enrollments", group_membership_requests(t)), ("attendance", attendance_marks(t))):
        feed = change.changes[name]
        assert feed.where("(op = 'INSERT') != (old IS NULL) OR new IS NULL").isEmpty()
        final = feed.groupBy("new.id").agg(F.max_by("new", F.struct("ts", "request_id")).alias("row")).select("row.*")
        table = change.tables[name]
        assert final.count() > 0 and final.exceptAll(table).isEmpty()
        assert t[name].join(final, "id", "left_anti").select(*table.columns).unionByName(final).exceptAll(table).isEmpty()


def test_set_values_last_wins_and_pay_rate_rules(spark):
    t = _tables(spark, instructors=[_row("instructors", id=1, user_id=1, pay_per_class=Decimal("30.00"))],
                classes=[_row("classes", id=3, class_name="c", instructor_id=1, class_date=dt.date(2026, 1, 1),
                              class_time="10:00:00", song_link="old")])
    req = spark.createDataFrame([(1, dt.datetime(2026, 1, 5, tzinfo=UTC), 1, Decimal("45.00")),
                                 (2, dt.datetime(2026, 1, 6, tzinfo=UTC), 1, Decimal("-1.00")),
                                 (3, dt.datetime(2026, 1, 6, tzinfo=UTC), 2, Decimal("10.00"))],
                                "request_id long, ts timestamp, id long, value decimal(10,2)")
    res = rows.set_values(t, "instructors", "pay_per_class", req)
    assert {r.request_id: r.decision for r in res.decisions.collect()} == {1: "applied", 2: "invalid_value",
                                                                          3: "not_found"}
    assert res.tables["instructors"].collect()[0].pay_per_class == Decimal("45.00")
    clear = spark.createDataFrame([(4, dt.datetime(2026, 1, 6, tzinfo=UTC), 3, None)],
                                  "request_id long, ts timestamp, id long, value string")
    assert rows.set_values(t, "classes", "song_link", clear).tables["classes"].collect()[0].song_link is None


def test_announcement_delete_cascades_to_registrations(spark):
    t = _tables(spark, announcements=[_row("announcements", id=1, title="t", description="d", category="EVENTS",
                                           media_type="IMAGE", media_url="u", created_by=1)])
    regs = spark.createDataFrame([_row("announcement_registrations", id=1, announcement_id=1, user_id=2)],
                                 SCHEMAS["announcement_registrations"])
    res = deletions.delete_announcements(t, spark.createDataFrame([(1,), (9,)], "id long"), regs)
    assert {r.id: r.decision for r in res.decisions.collect()} == {1: "deleted", 9: "not_found"}
    assert res.tables["announcement_registrations"].count() == 0
    assert res.tables["announcements"].where(F.col("id") == 1).count() == 0
