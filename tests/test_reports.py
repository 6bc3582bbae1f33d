import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from plie.operators import reports
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from tests.conftest import duck_rows, rows_of

# Accounts, names, emails and files below are made up for the tests.

CASES = [
    ("instructor_stats", reports.INSTRUCTOR_STATS_SQL, ["instructor_id"]),
    ("student_stats", reports.STUDENT_STATS_SQL, ["student_id"]),
    ("instructor_tag_summary", reports.INSTRUCTOR_TAG_SUMMARY_SQL, ["instructor_id"]),
    ("platform_statistics", reports.PLATFORM_STATISTICS_SQL, []),
    ("table_counts", reports.TABLE_COUNTS_SQL, []),
    ("attendance_rate", reports.ATTENDANCE_RATE_SQL, ["student_id"]),
    ("student_dashboard", reports.STUDENT_DASHBOARD_SQL, ["student_id"]),
    ("instructor_dashboard", reports.INSTRUCTOR_DASHBOARD_SQL, ["instructor_id"]),
    ("student_attendance_stats", reports.STUDENT_ATTENDANCE_STATS_SQL, ["student_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, duck, name, sql, key):
    df = getattr(reports, name)(Tables(spark, sf001))
    got = rows_of(df, key)
    want = duck_rows(duck, sql, df.columns, key)
    assert got == want


def _t(spark, **rows):
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}
    return Tables(spark, None, frames)


def _user(i, role, active=True, name=None):
    return Row(id=i, name=name or f"u{i}", email=f"u{i}@x.io", role=role, phone=None, address=None,
               is_active=active, profile_complete=False, last_login=None, last_failed_login=None,
               photo_url=None, created_at=dt.datetime(2025, 1, 1), updated_at=None)


def _class(i, instr, status="completed", day=dt.date(2025, 5, 1), group=None):
    return Row(id=i, class_name=f"c{i}", description=None, instructor_id=instr, class_date=day,
               class_time="18:00:00", duration_minutes=60, max_students=20, current_students=0,
               status=status, location=None, song_link=None, notes=None, group_id=group,
               created_at=None, updated_at=None)


def _instr(i, user, pay="30.00"):
    return Row(id=i, user_id=user, pay_per_class=Decimal(pay), total_classes_taught=0,
               rating=Decimal("4.50"), bio=None, specialties=None, available_days=None,
               created_at=None, updated_at=None)


def _mark(i, cls, student, present):
    return Row(id=i, class_id=cls, student_id=student, check_in_time=None, is_present=present,
               notes=None, marked_by=None, created_at=None)


def test_rate_counts_a_class_without_marks_as_one_absence(spark):
    # one class with one present mark, one class with none -> 50.00
    t = _t(spark, users=[_user(1, "INSTRUCTOR")], instructors=[_instr(1, 1)],
           classes=[_class(1, 1), _class(2, 1)], attendance=[_mark(1, 1, 7, True)])
    row = reports.instructor_stats(t).collect()[0]
    assert row.attendance_rate == Decimal("50.00") and row.total_classes == 2


def test_counter_rate_rounds_half_away_from_zero(spark):
    t = _t(spark, users=[_user(1, "STUDENT")],
           students=[Row(id=1, user_id=1, attended_classes=29, total_classes=200,
                         membership_status="active", emergency_contact=None, medical_notes=None,
                         created_at=None, updated_at=None)])
    assert reports.student_stats(t).collect()[0].attendance_rate == Decimal("14.50")


def test_platform_statistics_on_empty_tables_is_one_row_of_zeros(spark):
    rows = reports.platform_statistics(_t(spark)).collect()
    assert len(rows) == 1
    assert all(v == 0 for v in rows[0].asDict().values())


def test_completion_rate_uses_numeric_sum(spark):
    pay = [Row(id=i, student_id=1, amount=Decimal(a), payment_date=None, payment_method="cash",
               status=s, description=None, invoice_number=None, transaction_id=None, paid_by=None,
               created_at=None, updated_at=None)
           for i, a, s in [(1, "100.00", "completed"), (2, "50.00", "pending"), (2, "50.00", "pending")]]
    row = reports.platform_statistics(_t(spark, payments=pay)).collect()[0]
    assert row.completion_rate == 67 and row.total_payments == 2


def test_dashboard_keeps_fan_out_and_corrected_sum(spark):
    pay = [Row(id=1, student_id=1, amount=Decimal("40.00"), payment_date=None, payment_method="cash",
               status="completed", description=None, invoice_number=None, transaction_id=None,
               paid_by=None, created_at=None, updated_at=None)]
    members = [Row(id=i, group_id=i, student_id=1, joined_date=None, status="active", created_at=None)
               for i in (1, 2)]
    t = _t(spark, users=[_user(1, "STUDENT")], payments=pay, group_members=members,
           students=[Row(id=1, user_id=1, attended_classes=0, total_classes=0,
                         membership_status="active", emergency_contact=None, medical_notes=None,
                         created_at=None, updated_at=None)])
    row = reports.student_dashboard(t).collect()[0]
    assert (row.total_paid, row.total_paid_corrected) == (Decimal("80.00"), Decimal("40.00"))


def test_completed_count_multiplies_by_active_groups(spark):
    groups = [Row(id=i, group_name=f"g{i}", description=None, instructor_id=1, max_students=15,
                  current_students=0, status="active", schedule=None, start_date=None, end_date=None,
                  created_at=None, updated_at=None) for i in (1, 2)]
    t = _t(spark, users=[_user(1, "INSTRUCTOR")], instructors=[_instr(1, 1)], dance_groups=groups,
           classes=[_class(1, 1, "completed", dt.date(2026, 1, 5))])
    row = reports.instructor_dashboard(t, dt.date(2026, 1, 5)).collect()[0]
    assert row.completed_classes_last_month == 2


def test_approx_distinct_is_exact_for_small_counts(spark, sf001):
    t = Tables(spark, sf001)
    from pyspark.sql import functions as F
    from plie.functions.columns import month_year
    exact = (t["attendance"].where("is_present").join(
        t["classes"].select(F.col("id").alias("class_id"), "instructor_id",
                            month_year("class_date").alias("month_year")), "class_id")
        .groupBy("instructor_id", "month_year").agg(F.count_distinct("student_id").alias("n")))
    got = reports.approx_monthly_distinct_students(t)
    joined = got.join(exact, ["instructor_id", "month_year"], "full_outer")
    bad = joined.where("n is null or students_est is null or (n <= 100 and n != students_est)")
    assert bad.count() == 0


def test_quantiles_within_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    q = reports.approx_attendance_rate_quantiles(t).collect()[0]
    pop = reports.mark_rates(t).join(t["students"].selectExpr("id as student_id"), "student_id", "left_semi")
    vals = sorted(r.attendance_rate for r in pop.collect())
    n = len(vals)
    import math
    for name, p in [("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9), ("p99", .99)]:
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == q[name]]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_profile_rate_is_a_double_rounded_whole_percent(spark):
    from plie.operators.listings import user_profiles
    t = _t(spark, users=[_user(1, "STUDENT")],
           students=[Row(id=1, user_id=1, attended_classes=29, total_classes=200,
                         membership_status=None, emergency_contact=None, medical_notes=None,
                         created_at=None, updated_at=None)])
    data = user_profiles(t).collect()[0].student_data
    assert (data.attendance_rate, data.membership_status) == (14, "active")


def test_author_of_a_post_cannot_be_deleted(spark):
    from plie.operators.deletions import delete_accounts
    posts = [Row(id=1, title="t", description=None, video_url="v", thumbnail_url=None, created_by=1,
                 created_at=None, updated_at=None)]
    t = _t(spark, users=[_user(1, "STUDENT", active=False)], posts=posts)
    res = delete_accounts(t, t["users"])
    assert [tuple(r) for r in res.decisions.collect()] == [(1, "blocked", 0)]
    assert res.tables["users"].count() == 1


def test_monthly_performance_equals_a_loop_over_classes(spark, sf001):
    t = Tables(spark, sf001)
    rate = {r.id: r.pay_per_class for r in t["instructors"].collect()}
    enrolled = {}
    for r in t["class_enrollments"].where("status = 'active'").collect():
        enrolled.setdefault(r.class_id, set()).add(r.student_id)
    classes, students = {}, {}
    for r in t["classes"].where("status = 'completed'").collect():
        if r.instructor_id in rate:
            key = (r.instructor_id, r.class_date.strftime("%Y-%m"))
            classes[key] = classes.get(key, 0) + 1
            students.setdefault(key, set()).update(enrolled.get(r.id, ()))
    got = {(r.instructor_id, r.month_year): (r.total_classes, r.total_students, r.earnings)
           for r in reports.instructor_monthly_performance(t).collect()}
    assert got == {k: (n, len(students[k]), None if rate[k[0]] is None else n * rate[k[0]]) for k, n in classes.items()}


def test_distinct_counts_up_to_a_hundred_are_exact(spark):
    marks = [(g * 1000 + s, g, g * 7919 + s * 104729, True) for g in range(300) for s in range(100)]
    t = Tables(spark, None, {
        "attendance": spark.createDataFrame(marks, "id long, class_id long, student_id long, is_present boolean"),
        "classes": spark.range(300).selectExpr("id", "id AS instructor_id", "DATE'2025-03-01' AS class_date")})
    assert {r.students_est for r in reports.approx_monthly_distinct_students(t).collect()} == {100}
