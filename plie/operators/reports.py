"""Reports and aggregations over the stored tables.

Each report pre-aggregates child tables on their own keys before joining, so
no join fans out before a distinct count, and every distinct count is split
by Spark into a partial (map-side) and a final aggregation. Joins are plain
equi-joins; adaptive execution picks broadcast or sort-merge by measured size
and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import bool_true, month_year, pct_hundredths, whole_pct
from plie.sources.snapshot import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 5)


def _active_users(t: Tables) -> DataFrame:
    return t["users"].where(F.col("is_active") == F.lit(True))


def _marks_per_class(t: Tables) -> DataFrame:
    """Marks and present marks per class id (null is_present is not present)."""
    return (t["attendance"].groupBy("class_id")
            .agg(F.count(F.lit(1)).alias("n_marks"),
                 F.count_if(bool_true("is_present")).alias("n_present")))


def instructor_stats(t: Tables) -> DataFrame:
    """Per instructor with an active account: classes, distinct students marked, mark rate.

    The rate averages 100/0 over every class-mark pair, a class with no marks
    counting as one absent pair, rounded half away from zero to 2 places.
    """
    classes = t["classes"].select(F.col("id").alias("class_id"), "instructor_id")
    per_class = (classes.join(_marks_per_class(t), "class_id", "left")
                 .select("instructor_id", "class_id",
                         F.greatest(F.coalesce("n_marks", F.lit(0)), F.lit(1)).alias("pairs"),
                         F.coalesce("n_present", F.lit(0)).alias("present")))
    per_instructor = (per_class.groupBy("instructor_id")
                      .agg(F.count_distinct("class_id").alias("total_classes"),
                           F.sum("pairs").alias("pairs"), F.sum("present").alias("present")))
    students = (t["attendance"].select("class_id", "student_id")
                .join(classes, "class_id")
                .groupBy("instructor_id")
                .agg(F.count_distinct("student_id").alias("total_students")))
    base = (t["instructors"].select(F.col("id").alias("instructor_id"), "user_id")
            .join(_active_users(t).select(F.col("id").alias("user_id"),
                                          F.col("name").alias("instructor_name")), "user_id"))
    return (base.join(per_instructor, "instructor_id", "left")
            .join(students, "instructor_id", "left")
            .select("instructor_id", "instructor_name",
                    F.coalesce("total_classes", F.lit(0)).alias("total_classes"),
                    F.coalesce("total_students", F.lit(0)).alias("total_students"),
                    pct_hundredths("present", "pairs").alias("attendance_rate"))
            .orderBy(F.col("instructor_name").asc_nulls_last(), "instructor_id"))


INSTRUCTOR_STATS_SQL = """
WITH per_class AS (
  SELECT c.id AS class_id, c.instructor_id,
         greatest(count(a.id), 1) AS pairs,
         count(*) FILTER (WHERE a.is_present) AS present
  FROM classes c LEFT JOIN attendance a ON a.class_id = c.id
  GROUP BY c.id, c.instructor_id
), agg AS (
  SELECT instructor_id, count(DISTINCT class_id) AS total_classes,
         sum(pairs) AS pairs, sum(present) AS present
  FROM per_class GROUP BY instructor_id
), studs AS (
  SELECT c.instructor_id, count(DISTINCT a.student_id) AS total_students
  FROM attendance a JOIN classes c ON c.id = a.class_id GROUP BY c.instructor_id
)
SELECT i.id AS instructor_id, u.name AS instructor_name,
       coalesce(agg.total_classes, 0) AS total_classes,
       coalesce(studs.total_students, 0) AS total_students,
       CAST(CASE WHEN coalesce(agg.pairs, 0) = 0 THEN 0
            ELSE ((20000 * agg.present + agg.pairs) // (2 * agg.pairs)) / 100.0 END AS DECIMAL(5,2))
         AS attendance_rate
FROM instructors i JOIN users u ON u.id = i.user_id AND u.is_active
LEFT JOIN agg ON agg.instructor_id = i.id
LEFT JOIN studs ON studs.instructor_id = i.id
"""


def student_stats(t: Tables) -> DataFrame:
    """Per student with an active account: stored counters and the counter-based rate."""
    users = _active_users(t).select(F.col("id").alias("user_id"), F.col("name").alias("student_name"))
    return (t["students"].join(users, "user_id")
            .select(F.col("id").alias("student_id"), "student_name", "attended_classes",
                    "total_classes",
                    pct_hundredths("attended_classes", "total_classes", "decimal(12,2)")
                    .alias("attendance_rate"),
                    "membership_status")
            .orderBy(F.col("student_name").asc_nulls_last(), "student_id"))


STUDENT_STATS_SQL = """
SELECT s.id AS student_id, u.name AS student_name, s.attended_classes, s.total_classes,
       CAST(CASE WHEN s.total_classes IS NULL OR s.total_classes <= 0 THEN 0
            ELSE sign(s.attended_classes) *
                 ((20000 * abs(s.attended_classes::BIGINT) + s.total_classes) // (2 * s.total_classes))
                 / 100.0 END AS DECIMAL(12,2)) AS attendance_rate,
       s.membership_status
FROM students s JOIN users u ON u.id = s.user_id AND u.is_active
"""


def instructor_monthly_performance(t: Tables, instructor_id: int | None = None) -> DataFrame:
    """Per instructor and month: completed classes, active students, earnings at today's rate."""
    instructors = t["instructors"].select(F.col("id").alias("instructor_id"), "pay_per_class")
    classes = (t["classes"].where(F.col("status") == "completed")
               .select(F.col("id").alias("class_id"), "instructor_id",
                       month_year("class_date").alias("month_year")))
    if instructor_id is not None:
        classes = classes.where(F.col("instructor_id") == F.lit(instructor_id))
        instructors = instructors.where(F.col("instructor_id") == F.lit(instructor_id))
    classes = classes.join(instructors.select("instructor_id"), "instructor_id", "left_semi")
    counts = (classes.groupBy("instructor_id", "month_year")
              .agg(F.count_distinct("class_id").alias("total_classes")))
    students = (t["class_enrollments"].where(F.col("status") == "active")
                .select("class_id", "student_id")
                .join(classes, "class_id")
                .groupBy("instructor_id", "month_year")
                .agg(F.count_distinct("student_id").alias("total_students")))
    return (counts.join(students, ["instructor_id", "month_year"], "left")
            .join(instructors, "instructor_id")
            .select("instructor_id", "month_year", "total_classes",
                    F.coalesce("total_students", F.lit(0)).alias("total_students"),
                    (F.col("total_classes").cast("decimal(20,0)") * F.col("pay_per_class"))
                    .cast("decimal(20,2)").alias("earnings"))
            .orderBy(F.col("month_year").desc(), "instructor_id"))


def instructor_tag_summary(t: Tables) -> DataFrame:
    """Per instructor with an account: assigned, completed, clocked-in and clocked-out classes."""
    classes = (t["classes"].groupBy("instructor_id")
               .agg(F.count_distinct("id").alias("total_classes_assigned"),
                    F.count_distinct(F.when(F.col("status") == "completed", F.col("id")))
                    .alias("completed_classes")))
    tags = (t["instructor_class_attendance"].groupBy("instructor_id")
            .agg(F.count_distinct("class_id").alias("classes_tagged_in"),
                 F.count_distinct(F.when(F.col("tag_out_time").isNotNull(), F.col("class_id")))
                 .alias("classes_tagged_out"),
                 F.max("tag_in_time").alias("last_tag_in")))
    users = t["users"].select(F.col("id").alias("user_id"), F.col("name").alias("instructor_name"),
                              "email", "is_active")
    assigned = F.coalesce("total_classes_assigned", F.lit(0))
    return (t["instructors"].select(F.col("id").alias("instructor_id"), "user_id", "pay_per_class")
            .join(users, "user_id")
            .join(classes, "instructor_id", "left")
            .join(tags, "instructor_id", "left")
            .select("instructor_id", "instructor_name", "email", "pay_per_class",
                    assigned.alias("total_classes_assigned"),
                    F.coalesce("completed_classes", F.lit(0)).alias("completed_classes"),
                    F.coalesce("classes_tagged_in", F.lit(0)).alias("classes_tagged_in"),
                    F.coalesce("classes_tagged_out", F.lit(0)).alias("classes_tagged_out"),
                    "last_tag_in",
                    (assigned.cast("decimal(20,0)") * F.col("pay_per_class")).cast("decimal(20,2)")
                    .alias("potential_earnings"),
                    "is_active"))


INSTRUCTOR_TAG_SUMMARY_SQL = """
WITH c AS (
  SELECT instructor_id, count(DISTINCT id) AS total_classes_assigned,
         count(DISTINCT id) FILTER (WHERE status = 'completed') AS completed_classes
  FROM classes GROUP BY instructor_id
), g AS (
  SELECT instructor_id, count(DISTINCT class_id) AS classes_tagged_in,
         count(DISTINCT class_id) FILTER (WHERE tag_out_time IS NOT NULL) AS classes_tagged_out,
         max(tag_in_time) AS last_tag_in
  FROM instructor_class_attendance GROUP BY instructor_id
)
SELECT i.id AS instructor_id, u.name AS instructor_name, u.email, i.pay_per_class,
       coalesce(c.total_classes_assigned, 0) AS total_classes_assigned,
       coalesce(c.completed_classes, 0) AS completed_classes,
       coalesce(g.classes_tagged_in, 0) AS classes_tagged_in,
       coalesce(g.classes_tagged_out, 0) AS classes_tagged_out,
       g.last_tag_in,
       CAST(coalesce(c.total_classes_assigned, 0) * i.pay_per_class AS DECIMAL(20,2)) AS potential_earnings,
       u.is_active
FROM instructors i JOIN users u ON u.id = i.user_id
LEFT JOIN c ON c.instructor_id = i.id LEFT JOIN g ON g.instructor_id = i.id
"""


def platform_statistics(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row of platform-wide measures as of a day, with whole-percent rates.

    The four tables are projected to one narrow tagged union and folded by a
    single global aggregate: one scan per table, one row even when all are
    empty, and no join between the single-row results.
    """
    day = F.lit(as_of).cast("date")
    null_s, null_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    null_t, null_d = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("date")
    null_m = F.lit(None).cast("decimal(10,2)")

    def narrow(src, role=null_s, active=null_b, created=null_t, day_=null_d, present=null_b,
               status=null_s, amount=null_m):
        return [F.lit(src).alias("src"), role.alias("role"), active.alias("active"),
                created.alias("created"), day_.alias("day"), present.alias("present"),
                status.alias("status"), amount.alias("amount")]

    rows = (t["users"].select(*narrow("u", F.col("role"), F.col("is_active"), F.col("created_at")))
            .unionByName(t["classes"].select(*narrow("c", day_=F.col("class_date"))))
            .unionByName(t["attendance"].select(*narrow("a", present=F.col("is_present"))))
            .unionByName(t.payments().select(*narrow("p", status=F.col("status"),
                                                    amount=F.col("amount")))))
    src = F.col("src")
    zero = F.lit(0).cast("decimal(20,2)")
    agg = rows.agg(
        F.count_if(src == "u").alias("total_users"),
        F.count_if((src == "u") & (F.col("role") == "STUDENT")).alias("students"),
        F.count_if((src == "u") & (F.col("role") == "INSTRUCTOR")).alias("instructors"),
        F.count_if((src == "u") & (F.col("role") == "ADMIN")).alias("admins"),
        F.count_if((src == "u") & (F.col("active") == F.lit(True))).alias("active_users"),
        F.count_if((src == "u") & (F.col("active") == F.lit(False))).alias("pending_users"),
        F.count_if((src == "u") & (F.col("created") >= F.date_sub(day, 7).cast("timestamp_ntz")))
        .alias("new_users_7d"),
        F.count_if((src == "u") & (F.col("created") >= F.date_sub(day, 30).cast("timestamp_ntz")))
        .alias("new_users_30d"),
        F.count_if(src == "c").alias("total_classes"),
        F.count_if((src == "c") & (F.col("day") >= day)).alias("upcoming_classes"),
        F.count_if((src == "c") & (F.col("day") < day)).alias("past_classes"),
        F.count_if(src == "a").alias("total_marks"),
        F.count_if((src == "a") & (F.col("present") == F.lit(True))).alias("present_count"),
        F.count_if((src == "a") & (F.col("present") == F.lit(False))).alias("absent_count"),
        F.count_if(src == "p").alias("total_payments"),
        F.coalesce(F.sum(F.when((src == "p") & (F.col("status") == "completed"), F.col("amount"))),
                   zero).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when((src == "p") & (F.col("status") == "pending"), F.col("amount"))),
                   zero).cast("decimal(20,2)").alias("pending_revenue"),
    )
    revenue_base = F.col("total_revenue") + F.col("pending_revenue")
    return agg.select(
        "*",
        whole_pct("active_users", "total_users").alias("active_rate"),
        whole_pct("present_count", "total_marks").alias("attendance_rate"),
        F.when(F.col("total_payments") == 0, F.lit(0))
        .otherwise(whole_pct("total_revenue", revenue_base)).alias("completion_rate"),
    )


def platform_statistics_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    """DuckDB statement computing ``platform_statistics`` for ``as_of``."""
    d = as_of.isoformat()
    return f"""
WITH u AS (
  SELECT count(*) AS total_users,
         count(*) FILTER (WHERE role = 'STUDENT') AS students,
         count(*) FILTER (WHERE role = 'INSTRUCTOR') AS instructors,
         count(*) FILTER (WHERE role = 'ADMIN') AS admins,
         count(*) FILTER (WHERE is_active) AS active_users,
         count(*) FILTER (WHERE NOT is_active) AS pending_users,
         count(*) FILTER (WHERE created_at >= DATE '{d}' - INTERVAL 7 DAY) AS new_users_7d,
         count(*) FILTER (WHERE created_at >= DATE '{d}' - INTERVAL 30 DAY) AS new_users_30d
  FROM users
), c AS (
  SELECT count(*) AS total_classes,
         count(*) FILTER (WHERE class_date >= DATE '{d}') AS upcoming_classes,
         count(*) FILTER (WHERE class_date < DATE '{d}') AS past_classes
  FROM classes
), a AS (
  SELECT count(*) AS total_marks, count(*) FILTER (WHERE is_present) AS present_count,
         count(*) FILTER (WHERE NOT is_present) AS absent_count
  FROM attendance
), p AS (
  SELECT count(*) AS total_payments,
         CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS total_revenue,
         CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(20,2)) AS pending_revenue
  FROM (SELECT DISTINCT ON (id) * FROM payments)
)
SELECT u.*, c.*, a.*, p.*,
  CAST(CASE WHEN total_users = 0 THEN 0 ELSE floor(active_users::DOUBLE / total_users * 100 + 0.5) END AS INTEGER) AS active_rate,
  CAST(CASE WHEN total_marks = 0 THEN 0 ELSE floor(present_count::DOUBLE / total_marks * 100 + 0.5) END AS INTEGER) AS attendance_rate,
  CAST(CASE WHEN total_payments = 0 OR total_revenue + pending_revenue = 0 THEN 0
       ELSE floor(total_revenue::DOUBLE / (total_revenue + pending_revenue)::DOUBLE * 100 + 0.5) END AS INTEGER) AS completion_rate
FROM u, c, a, p
"""


PLATFORM_STATISTICS_SQL = platform_statistics_sql()


def table_counts(t: Tables) -> DataFrame:
    """Row counts of users, students, instructors and classes, in one row."""
    src = F.col("src")
    rows = (t["users"].select(F.lit("u").alias("src"))
            .unionByName(t["students"].select(F.lit("s").alias("src")))
            .unionByName(t["instructors"].select(F.lit("i").alias("src")))
            .unionByName(t["classes"].select(F.lit("c").alias("src"))))
    return rows.agg(F.count_if(src == "u").alias("users"), F.count_if(src == "s").alias("students"),
                    F.count_if(src == "i").alias("instructors"), F.count_if(src == "c").alias("classes"))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM students) AS students,
       (SELECT count(*) FROM instructors) AS instructors, (SELECT count(*) FROM classes) AS classes
"""


def mark_rates(t: Tables) -> DataFrame:
    """Per student id with marks in existing classes: marks, present marks and the rate."""
    marks = (t["attendance"].select("class_id", "student_id", "is_present")
             .join(t["classes"].select(F.col("id").alias("class_id")), "class_id", "left_semi"))
    return (marks.groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("marks"), F.count_if(bool_true("is_present")).alias("present"))
            .withColumn("attendance_rate", pct_hundredths("present", "marks")))


def attendance_rate(t: Tables) -> DataFrame:
    """Per student: present marks over all marks (of existing classes), in percent to 2 places."""
    return (t["students"].select(F.col("id").alias("student_id"))
            .join(mark_rates(t), "student_id", "left")
            .select("student_id",
                    F.coalesce("attendance_rate", F.lit(0).cast("decimal(5,2)")).alias("attendance_rate")))


ATTENDANCE_RATE_SQL = """
WITH m AS (
  SELECT a.student_id, count(*) AS marks, count(*) FILTER (WHERE a.is_present) AS present
  FROM attendance a WHERE a.class_id IN (SELECT id FROM classes) GROUP BY a.student_id
)
SELECT s.id AS student_id,
       CAST(CASE WHEN coalesce(m.marks, 0) = 0 THEN 0
            ELSE ((20000 * m.present + m.marks) // (2 * m.marks)) / 100.0 END AS DECIMAL(5,2)) AS attendance_rate
FROM students s LEFT JOIN m ON m.student_id = s.id
"""


def student_dashboard(t: Tables) -> DataFrame:
    """Per student with an active account: counters, mark rate, active groups, amount paid.

    ``total_paid`` keeps the stored view's join fan-out (completed payments
    times the number of active membership rows, at least one);
    ``total_paid_corrected`` is the plain sum.
    """
    users = _active_users(t).select(F.col("id").alias("user_id"), F.col("name").alias("student_name"),
                                    "email")
    groups = (t["group_members"].where(F.col("status") == "active")
              .groupBy("student_id")
              .agg(F.count_distinct("group_id").alias("active_groups"),
                   F.count(F.lit(1)).alias("active_rows")))
    paid = (t.payments().where(F.col("status") == "completed")
            .groupBy("student_id").agg(F.sum("amount").alias("paid")))
    corrected = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)")
    return (t["students"].select(F.col("id").alias("student_id"), "user_id", "attended_classes",
                                 "total_classes", "membership_status")
            .join(users, "user_id")
            .join(mark_rates(t).select("student_id", "attendance_rate"), "student_id", "left")
            .join(groups, "student_id", "left")
            .join(paid, "student_id", "left")
            .select("student_id", "student_name", "email", "attended_classes", "total_classes",
                    F.coalesce("attendance_rate", F.lit(0).cast("decimal(5,2)")).alias("attendance_rate"),
                    "membership_status",
                    F.coalesce("active_groups", F.lit(0)).alias("active_groups"),
                    (corrected * F.greatest(F.coalesce("active_rows", F.lit(0)), F.lit(1)))
                    .cast("decimal(20,2)").alias("total_paid"),
                    corrected.alias("total_paid_corrected")))


STUDENT_DASHBOARD_SQL = """
WITH m AS (
  SELECT a.student_id, count(*) AS marks, count(*) FILTER (WHERE a.is_present) AS present
  FROM attendance a WHERE a.class_id IN (SELECT id FROM classes) GROUP BY a.student_id
), g AS (
  SELECT student_id, count(DISTINCT group_id) AS active_groups, count(*) AS active_rows
  FROM group_members WHERE status = 'active' GROUP BY student_id
), p AS (
  SELECT student_id, sum(amount) AS paid
  FROM (SELECT DISTINCT ON (id) * FROM payments) WHERE status = 'completed' GROUP BY student_id
)
SELECT s.id AS student_id, u.name AS student_name, u.email, s.attended_classes, s.total_classes,
       CAST(CASE WHEN coalesce(m.marks, 0) = 0 THEN 0
            ELSE ((20000 * m.present + m.marks) // (2 * m.marks)) / 100.0 END AS DECIMAL(5,2)) AS attendance_rate,
       s.membership_status, coalesce(g.active_groups, 0) AS active_groups,
       CAST(coalesce(p.paid, 0) * greatest(coalesce(g.active_rows, 0), 1) AS DECIMAL(20,2)) AS total_paid,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS total_paid_corrected
FROM students s JOIN users u ON u.id = s.user_id AND u.is_active
LEFT JOIN m ON m.student_id = s.id LEFT JOIN g ON g.student_id = s.id LEFT JOIN p ON p.student_id = s.id
"""


def instructor_dashboard(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per instructor with an active account: upcoming classes, active groups and the
    stored view's completed count (completed classes dated on or after ``as_of``, times
    the number of active groups, at least one)."""
    day = F.lit(as_of).cast("date")
    users = _active_users(t).select(F.col("id").alias("user_id"), F.col("name").alias("instructor_name"),
                                    "email")
    upcoming = (t["classes"].where(F.col("class_date") >= day)
                .groupBy("instructor_id")
                .agg(F.count_distinct("id").alias("upcoming_classes"),
                     F.count_if(F.col("status") == "completed").alias("completed_from")))
    groups = (t["dance_groups"].where(F.col("status") == "active")
              .groupBy("instructor_id").agg(F.count_distinct("id").alias("active_groups")))
    active_groups = F.coalesce("active_groups", F.lit(0))
    return (t["instructors"].select(F.col("id").alias("instructor_id"), "user_id", "pay_per_class",
                                    "total_classes_taught", "rating")
            .join(users, "user_id")
            .join(upcoming, "instructor_id", "left")
            .join(groups, "instructor_id", "left")
            .select("instructor_id", "instructor_name", "email", "pay_per_class",
                    "total_classes_taught", "rating",
                    F.coalesce("upcoming_classes", F.lit(0)).alias("upcoming_classes"),
                    active_groups.alias("active_groups"),
                    (F.coalesce("completed_from", F.lit(0)) * F.greatest(active_groups, F.lit(1)))
                    .alias("completed_classes_last_month")))


def instructor_dashboard_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    d = as_of.isoformat()
    return f"""
WITH c AS (
  SELECT instructor_id, count(DISTINCT id) AS upcoming_classes,
         count(*) FILTER (WHERE status = 'completed') AS completed_from
  FROM classes WHERE class_date >= DATE '{d}' GROUP BY instructor_id
), g AS (
  SELECT instructor_id, count(DISTINCT id) AS active_groups
  FROM dance_groups WHERE status = 'active' GROUP BY instructor_id
)
SELECT i.id AS instructor_id, u.name AS instructor_name, u.email, i.pay_per_class,
       i.total_classes_taught, i.rating, coalesce(c.upcoming_classes, 0) AS upcoming_classes,
       coalesce(g.active_groups, 0) AS active_groups,
       coalesce(c.completed_from, 0) * greatest(coalesce(g.active_groups, 0), 1) AS completed_classes_last_month
FROM instructors i JOIN users u ON u.id = i.user_id AND u.is_active
LEFT JOIN c ON c.instructor_id = i.id LEFT JOIN g ON g.instructor_id = i.id
"""


INSTRUCTOR_DASHBOARD_SQL = instructor_dashboard_sql()


def student_attendance_stats(t: Tables) -> DataFrame:
    """For every student: distinct classes actively enrolled in, and distinct classes attended."""
    enrolled = (t["class_enrollments"].where(F.col("status") == "active")
                .groupBy("student_id").agg(F.count_distinct("class_id").alias("total_classes")))
    attended = (t["attendance"].where(F.col("is_present") == F.lit(True))
                .groupBy("student_id").agg(F.count_distinct("class_id").alias("attended_classes")))
    return (t["students"].select(F.col("id").alias("student_id"))
            .join(enrolled, "student_id", "left").join(attended, "student_id", "left")
            .select("student_id", F.coalesce("total_classes", F.lit(0)).alias("total_classes"),
                    F.coalesce("attended_classes", F.lit(0)).alias("attended_classes")))


STUDENT_ATTENDANCE_STATS_SQL = """
SELECT s.id AS student_id,
  (SELECT count(DISTINCT e.class_id) FROM class_enrollments e WHERE e.student_id = s.id AND e.status = 'active') AS total_classes,
  (SELECT count(DISTINCT a.class_id) FROM attendance a WHERE a.student_id = s.id AND a.is_present) AS attended_classes
FROM students s
"""


def approx_monthly_distinct_students(t: Tables, log2_registers: int = 14) -> DataFrame:
    """Per instructor and month: estimated distinct students marked present.

    A HyperLogLog sketch per group merges map-side, so a busy instructor never
    concentrates raw student ids in one task. With 2^14 registers the sketch holds
    small groups as plain lists of hashes, so counts up to 100 come out exact.
    """
    marks = (t["attendance"].where(F.col("is_present") == F.lit(True))
             .select("class_id", "student_id"))
    classes = t["classes"].select(F.col("id").alias("class_id"), "instructor_id",
                                  month_year("class_date").alias("month_year"))
    return (marks.join(classes, "class_id")
            .groupBy("instructor_id", "month_year")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", F.lit(log2_registers)))).cast("long").alias("students_est")))


def approx_attendance_rate_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50, p75, p90 and p99 of per-student mark-based rates.

    ``percentile_approx`` keeps a mergeable quantile summary per partition
    (relative rank error about 1/accuracy), so no task sees every value.
    """
    rates = mark_rates(t).join(t["students"].select(F.col("id").alias("student_id")),
                               "student_id", "left_semi")
    qs = F.percentile_approx("attendance_rate", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    return (rates.agg(qs.alias("q"))
            .select(*[F.col("q")[i].cast("decimal(5,2)").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])]))
