"""Denormalised listings: joins, filters and nested projections.

A per-request key of an interactive listing becomes an output column here, so
one run answers for every viewer, class or group. Profiles are reduced to one
row per owning key before joining, which keeps every listing's key unique even
when a snapshot holds repeated profile rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import bool_true, month_year
from plie.functions.text import AVAILABILITY_EMAIL_REGEX, normalized_email
from plie.operators.ordering import spread_product
from plie.session import materialize
from plie.sources.requests import actor_label, distinct_requests
from plie.sources.snapshot import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 5)


def _one_per(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``id``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("id"))
    return df.groupBy(key).agg(picked.alias("_p")).select(key, "_p.*")


def student_profiles(t: Tables) -> DataFrame:
    """Students keyed by user id (one per user)."""
    return _one_per(t["students"], "user_id", "id", "attended_classes", "total_classes",
                    "membership_status")


def instructor_profiles(t: Tables) -> DataFrame:
    """Instructors keyed by user id (one per user)."""
    return _one_per(t["instructors"], "user_id", "id", "pay_per_class", "total_classes_taught",
                    "rating", "bio")


def instructor_contacts(t: Tables) -> DataFrame:
    """instructor_id -> instructor_name, instructor_email (via the instructor's account)."""
    users = t["users"].select(F.col("id").alias("user_id"), F.col("name").alias("instructor_name"),
                              F.col("email").alias("instructor_email"))
    return (t["instructors"].select(F.col("id").alias("instructor_id"), "user_id")
            .join(users, "user_id").drop("user_id"))


def user_directory(t: Tables) -> DataFrame:
    """Every account with its instructor id and pay rate and its student id, newest first."""
    instr = instructor_profiles(t).select("user_id", F.col("id").alias("instructor_id"), "pay_per_class")
    stud = student_profiles(t).select("user_id", F.col("id").alias("student_id"))
    users = t["users"].select("id", "name", "email", "role", "phone", "address", "is_active",
                              "profile_complete", "last_login", "photo_url", "created_at", "updated_at")
    return (users.join(instr, users.id == instr.user_id, "left").drop("user_id")
            .join(stud, users.id == stud.user_id, "left").drop("user_id")
            .orderBy(F.col("created_at").desc_nulls_first(), "id"))


USER_DIRECTORY_SQL = """
SELECT u.id, u.name, u.email, u.role, u.phone, u.address, u.is_active, u.profile_complete,
       u.last_login, u.photo_url, u.created_at, u.updated_at,
       i.id AS instructor_id, i.pay_per_class, s.id AS student_id
FROM users u LEFT JOIN instructors i ON i.user_id = u.id LEFT JOIN students s ON s.user_id = u.id
"""


def user_profiles(t: Tables) -> DataFrame:
    """Every account with a role-specific nested part, defaults filled in.

    ``student_data`` for role STUDENT (rate as a whole percent of the stored
    counters, computed in double precision), ``instructor_data`` for role
    INSTRUCTOR; other roles get both null.
    """
    s = student_profiles(t).select(
        F.col("user_id").alias("s_user"), F.col("id").alias("s_id"), "attended_classes",
        "total_classes", "membership_status")
    i = instructor_profiles(t).select(
        F.col("user_id").alias("i_user"), F.col("id").alias("i_id"), "pay_per_class",
        "total_classes_taught", "rating", "bio")
    users = t["users"]
    attended = F.coalesce("attended_classes", F.lit(0))
    total = F.coalesce("total_classes", F.lit(0))
    rate = F.when(total <= 0, F.lit(0)).otherwise(
        F.floor(attended.cast("double") / total.cast("double") * 100 + 0.5).cast("int"))
    student_data = F.struct(
        F.coalesce("s_id", F.lit(0).cast("long")).alias("student_id"),
        attended.alias("attended_classes"), total.alias("total_classes"),
        rate.alias("attendance_rate"),
        F.coalesce("membership_status", F.lit("active")).alias("membership_status"))
    instructor_data = F.struct(
        F.coalesce("i_id", F.lit(0).cast("long")).alias("instructor_id"),
        F.coalesce("pay_per_class", F.lit(0).cast("decimal(10,2)")).alias("pay_per_class"),
        F.coalesce("total_classes_taught", F.lit(0)).alias("total_classes_taught"),
        F.coalesce("rating", F.lit(0).cast("decimal(3,2)")).alias("rating"),
        F.coalesce("bio", F.lit("")).alias("bio"))
    return (users.join(s, users.id == s.s_user, "left").join(i, users.id == i.i_user, "left")
            .select("id", "name", "email", "role", "phone", "address", "is_active",
                    "profile_complete", "created_at", "last_login", "updated_at",
                    F.when(F.col("role") == "STUDENT", student_data).alias("student_data"),
                    F.when(F.col("role") == "INSTRUCTOR", instructor_data).alias("instructor_data")))


def _clock_row_per_pair(t: Tables) -> DataFrame:
    """The clock row with the greatest id per (class_id, instructor_id)."""
    ica = t["instructor_class_attendance"]
    latest = F.max_by(F.struct("tag_in_time", "tag_out_time"), F.col("id"))
    return (ica.groupBy("class_id", "instructor_id").agg(latest.alias("_t"))
            .select("class_id", "instructor_id", "_t.tag_in_time", "_t.tag_out_time"))


def admin_class_list(t: Tables) -> DataFrame:
    """Every class with instructor, group name, its instructor's clock times and a mark flag."""
    classes = t["classes"].select("id", "class_name", "instructor_id", "class_date", "class_time",
                                  "duration_minutes", "max_students", "current_students", "status",
                                  "location", "song_link", "group_id")
    groups = t["dance_groups"].select(F.col("id").alias("group_id"), "group_name")
    groups = groups.groupBy("group_id").agg(F.min("group_name").alias("group_name"))
    clock = _clock_row_per_pair(t).withColumnRenamed("class_id", "id")
    marked = t["attendance"].select(F.col("class_id").alias("id")).distinct() \
        .withColumn("attendance_marked", F.lit(True))
    return (classes.join(instructor_contacts(t), "instructor_id", "left")
            .join(groups, "group_id", "left")
            .join(clock, ["id", "instructor_id"], "left")
            .join(marked, "id", "left")
            .select("id", "class_name", "instructor_id", "class_date", "class_time",
                    "duration_minutes", "max_students", "current_students", "status", "location",
                    "song_link", "group_id", "instructor_name", "instructor_email", "group_name",
                    "tag_in_time", "tag_out_time",
                    F.coalesce("attendance_marked", F.lit(False)).alias("attendance_marked"))
            .orderBy(F.col("class_date").desc(), F.col("class_time").desc(), "id"))


def _present_counts(t: Tables) -> DataFrame:
    return (t["attendance"].where(F.col("is_present") == F.lit(True))
            .groupBy("class_id").agg(F.count_distinct("student_id").alias("attendance_count")))


def visible_classes(t: Tables) -> DataFrame:
    """For every active account, the classes it may see by role, with distinct present students.

    Admins see every class: their rows are the product of admins and classes
    by definition, produced in blocks of bounded size (``spread_product``).
    """
    info = (t["classes"].select(F.col("id").alias("class_id"), "class_name", "class_date",
                                "class_time", "status", "instructor_id")
            .join(instructor_contacts(t).drop("instructor_email"), "instructor_id", "left")
            .join(_present_counts(t), "class_id", "left")
            .withColumn("attendance_count", F.coalesce("attendance_count", F.lit(0))))
    info = materialize(info)
    viewers = t["users"].where(F.col("is_active") == F.lit(True)) \
        .select(F.col("id").alias("viewer_user_id"), "role")
    cols = ["viewer_user_id", "class_id", "class_name", "class_date", "class_time", "status",
            "instructor_name", "attendance_count"]
    admins = viewers.where(F.col("role") == "ADMIN").drop("role")
    admin_rows = spread_product(info, admins).select(*cols)
    instr = (viewers.where(F.col("role") == "INSTRUCTOR")
             .join(t["instructors"].select(F.col("user_id").alias("viewer_user_id"),
                                           F.col("id").alias("instructor_id")), "viewer_user_id")
             .select("viewer_user_id", "instructor_id").distinct())
    instr_rows = instr.join(info, "instructor_id").select(*cols)
    links = t["class_enrollments"].select("class_id", "student_id").distinct()
    stud = (viewers.where(F.col("role") == "STUDENT")
            .join(t["students"].select(F.col("user_id").alias("viewer_user_id"),
                                       F.col("id").alias("student_id")), "viewer_user_id")
            .join(links, "student_id")
            .select("viewer_user_id", "class_id").distinct())
    stud_rows = stud.join(info, "class_id").select(*cols)
    return admin_rows.unionByName(instr_rows).unionByName(stud_rows)


VISIBLE_CLASSES_SQL = """
WITH info AS (
  SELECT c.id AS class_id, c.class_name, c.class_date, c.class_time, c.status, c.instructor_id,
         iu.name AS instructor_name,
         (SELECT count(DISTINCT a.student_id) FROM attendance a
          WHERE a.class_id = c.id AND a.is_present) AS attendance_count
  FROM classes c LEFT JOIN instructors i ON i.id = c.instructor_id
  LEFT JOIN users iu ON iu.id = i.user_id
), v AS (SELECT id, role FROM users WHERE is_active)
SELECT v.id AS viewer_user_id, info.class_id, class_name, class_date, class_time, status,
       instructor_name, attendance_count
FROM v JOIN info ON v.role = 'ADMIN'
UNION ALL
SELECT DISTINCT v.id, info.class_id, info.class_name, info.class_date, info.class_time, info.status,
       info.instructor_name, info.attendance_count
FROM v JOIN instructors i ON i.user_id = v.id AND v.role = 'INSTRUCTOR'
JOIN info ON info.instructor_id = i.id
UNION ALL
SELECT DISTINCT v.id, info.class_id, info.class_name, info.class_date, info.class_time, info.status,
       info.instructor_name, info.attendance_count
FROM v JOIN students s ON s.user_id = v.id AND v.role = 'STUDENT'
JOIN class_enrollments e ON e.student_id = s.id JOIN info ON info.class_id = e.class_id
"""


def upcoming_classes(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per student, enrolled classes (any enrolment status) dated on or after ``as_of``."""
    day = F.lit(as_of).cast("date")
    classes = (t["classes"].where(F.col("class_date") >= day)
               .select(F.col("id").alias("class_id"), "class_name", "class_date", "class_time",
                       "status", "instructor_id"))
    links = (t["class_enrollments"].select("class_id", "student_id")
             .join(classes.select("class_id"), "class_id", "left_semi").distinct())
    students = t["students"].select(F.col("id").alias("student_id"), "user_id")
    return (links.join(students, "student_id").join(classes, "class_id")
            .join(instructor_contacts(t), "instructor_id", "left")
            .select("student_id", "user_id", "class_id", "class_name", "class_date", "class_time",
                    "status", "instructor_name", "instructor_email")
            .orderBy("class_date", "class_time", "class_id"))


def upcoming_classes_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"""
SELECT DISTINCT s.id AS student_id, s.user_id, c.id AS class_id, c.class_name, c.class_date,
       c.class_time, c.status, iu.name AS instructor_name, iu.email AS instructor_email
FROM class_enrollments e JOIN students s ON s.id = e.student_id JOIN classes c ON c.id = e.class_id
LEFT JOIN instructors i ON i.id = c.instructor_id LEFT JOIN users iu ON iu.id = i.user_id
WHERE c.class_date >= DATE '{as_of.isoformat()}'
"""


UPCOMING_CLASSES_SQL = upcoming_classes_sql()


def class_rosters(t: Tables, instructor_user_id: int | None = None) -> DataFrame:
    """Active enrolments with the student's account, and a constant not-present flag.

    With ``instructor_user_id`` only that instructor's classes are listed.
    """
    enr = t["class_enrollments"].where(F.col("status") == "active")
    if instructor_user_id is not None:
        own = (t["classes"].select(F.col("id").alias("class_id"), "instructor_id")
               .join(t["instructors"].where(F.col("user_id") == F.lit(instructor_user_id))
                     .select(F.col("id").alias("instructor_id")), "instructor_id", "left_semi"))
        enr = enr.join(own.select("class_id"), "class_id", "left_semi")
    students = t["students"].select(F.col("id").alias("student_id"), "user_id")
    users = t["users"].select(F.col("id").alias("user_id"), "name", "email")
    return (enr.join(students, "student_id").join(users, "user_id")
            .select("class_id", "student_id", "user_id", "name", "email", "enrolled_at",
                    F.col("status").alias("enrollment_status"), F.lit(False).alias("is_present")))


CLASS_ROSTERS_SQL = """
SELECT e.class_id, e.student_id, u.id AS user_id, u.name, u.email, e.enrolled_at,
       e.status AS enrollment_status, false AS is_present
FROM class_enrollments e JOIN students s ON s.id = e.student_id JOIN users u ON u.id = s.user_id
WHERE e.status = 'active'
"""


def active_instructors(t: Tables) -> DataFrame:
    """Instructors whose account is active and has the instructor role, by name."""
    users = t["users"].where((F.col("role") == "INSTRUCTOR") & (F.col("is_active") == F.lit(True)))
    return (t["instructors"].select(F.col("id").alias("instructor_id"), "user_id")
            .join(users.select(F.col("id").alias("user_id"), "name", "email"), "user_id")
            .select("instructor_id", "user_id", "name", "email").orderBy("name", "instructor_id"))


ACTIVE_INSTRUCTORS_SQL = """
SELECT i.id AS instructor_id, i.user_id, u.name, u.email
FROM instructors i JOIN users u ON u.id = i.user_id AND u.role = 'INSTRUCTOR' AND u.is_active
"""


def active_students(t: Tables) -> DataFrame:
    """Students whose account is active with the student role; membership shown, not filtered."""
    users = t["users"].where((F.col("role") == "STUDENT") & (F.col("is_active") == F.lit(True)))
    return (t["students"].select(F.col("id").alias("student_id"), "user_id", "membership_status")
            .join(users.select(F.col("id").alias("user_id"), "name", "email"), "user_id")
            .select("student_id", "user_id", "name", "email", "membership_status")
            .orderBy("name", "student_id"))


ACTIVE_STUDENTS_SQL = """
SELECT s.id AS student_id, s.user_id, u.name, u.email, s.membership_status
FROM students s JOIN users u ON u.id = s.user_id AND u.role = 'STUDENT' AND u.is_active
"""


def active_groups(t: Tables) -> DataFrame:
    """Groups with status 'active', by name."""
    return (t["dance_groups"].where(F.col("status") == "active")
            .select("id", "group_name", "description").orderBy("group_name", "id"))


ACTIVE_GROUPS_SQL = "SELECT id, group_name, description FROM dance_groups WHERE status = 'active'"


def _active_member_counts(t: Tables) -> DataFrame:
    return (t["group_members"].where(F.col("status") == "active")
            .groupBy("group_id").agg(F.count_distinct("student_id").alias("student_count")))


def group_summary(t: Tables) -> DataFrame:
    """Every group with its instructor's name and distinct active members, newest first."""
    names = instructor_contacts(t).drop("instructor_email")
    return (t["dance_groups"].select("id", "group_name", "instructor_id", "status", "max_students",
                                     "current_students", "created_at")
            .join(names, "instructor_id", "left")
            .join(_active_member_counts(t).withColumnRenamed("group_id", "id"), "id", "left")
            .select("id", "group_name", "instructor_id", "status", "max_students", "current_students",
                    "created_at", "instructor_name",
                    F.coalesce("student_count", F.lit(0)).alias("student_count"))
            .orderBy(F.col("created_at").desc_nulls_first(), "id"))


GROUP_SUMMARY_SQL = """
SELECT g.id, g.group_name, g.instructor_id, g.status, g.max_students, g.current_students,
       g.created_at, iu.name AS instructor_name,
       (SELECT count(DISTINCT m.student_id) FROM group_members m
        WHERE m.group_id = g.id AND m.status = 'active') AS student_count
FROM dance_groups g LEFT JOIN instructors i ON i.id = g.instructor_id
LEFT JOIN users iu ON iu.id = i.user_id
"""


def group_details(t: Tables) -> DataFrame:
    """Every group with its instructor and a name-sorted list of its active members."""
    members = (t["group_members"].where(F.col("status") == "active")
               .select("group_id", "student_id", "joined_date", F.col("status").alias("membership_status"))
               .join(t["students"].select(F.col("id").alias("student_id"), "user_id"), "student_id")
               .join(t["users"].select(F.col("id").alias("user_id"), "name", "email"), "user_id"))
    member = F.struct("name", "student_id", "user_id", "email", "joined_date", "membership_status")
    nested = (members.groupBy("group_id")
              .agg(F.array_sort(F.collect_list(member)).alias("m"))
              .select(F.col("group_id").alias("id"),
                      F.transform("m", lambda x: F.struct(
                          x["student_id"].alias("student_id"), x["user_id"].alias("user_id"),
                          x["name"].alias("name"), x["email"].alias("email"),
                          x["joined_date"].alias("joined_date"),
                          x["membership_status"].alias("membership_status"))).alias("members")))
    empty = F.array().cast(nested.schema["members"].dataType)
    return (t["dance_groups"].select("id", "group_name", "instructor_id", "status", "max_students")
            .join(instructor_contacts(t), "instructor_id", "left")
            .join(nested, "id", "left")
            .select("id", "group_name", "instructor_id", "status", "max_students", "instructor_name",
                    "instructor_email", F.coalesce("members", empty).alias("members")))


def class_attendance(t: Tables) -> DataFrame:
    """Every mark with the student's name (marks of unknown students drop out)."""
    return (t["attendance"].select("id", "class_id", "student_id", "check_in_time", "is_present",
                                   "marked_by")
            .join(t["students"].select(F.col("id").alias("student_id"), "user_id"), "student_id")
            .join(t["users"].select(F.col("id").alias("user_id"), F.col("name").alias("student_name")),
                  "user_id")
            .select("id", "class_id", "student_id", "check_in_time", "is_present", "marked_by",
                    "student_name"))


CLASS_ATTENDANCE_SQL = """
SELECT a.id, a.class_id, a.student_id, a.check_in_time, a.is_present, a.marked_by, u.name AS student_name
FROM attendance a JOIN students s ON s.id = a.student_id JOIN users u ON u.id = s.user_id
"""


def student_attendance_history(t: Tables) -> DataFrame:
    """Every mark with its class and instructor, latest class first."""
    classes = t["classes"].select(F.col("id").alias("class_id"), "class_name", "class_date",
                                  "class_time", "song_link", "instructor_id")
    names = instructor_contacts(t).drop("instructor_email")
    return (t["attendance"].select("id", "student_id", "class_id", "is_present", "check_in_time")
            .join(classes, "class_id").join(names, "instructor_id")
            .select("id", "student_id", "class_id", "is_present", "check_in_time", "class_name",
                    "class_date", "class_time", "song_link", "instructor_name")
            .orderBy(F.col("class_date").desc(), F.col("class_time").desc(), "id"))


STUDENT_ATTENDANCE_HISTORY_SQL = """
SELECT a.id, a.student_id, a.class_id, a.is_present, a.check_in_time, c.class_name, c.class_date,
       c.class_time, c.song_link, u.name AS instructor_name
FROM attendance a JOIN classes c ON c.id = a.class_id JOIN instructors i ON i.id = c.instructor_id
JOIN users u ON u.id = i.user_id
"""


def tag_status(t: Tables) -> DataFrame:
    """For every class: has its assigned instructor clocked in and out (latest clock row)."""
    clock = _clock_row_per_pair(t)
    return (t["classes"].select(F.col("id").alias("class_id"), "instructor_id")
            .join(clock, ["class_id", "instructor_id"], "left")
            .select("class_id", "instructor_id",
                    F.col("tag_in_time").isNotNull().alias("tagged_in"),
                    F.col("tag_out_time").isNotNull().alias("tagged_out"),
                    "tag_in_time", "tag_out_time"))


TAG_STATUS_SQL = """
WITH latest AS (
  SELECT class_id, instructor_id, arg_max(tag_in_time, id) AS tag_in_time,
         arg_max(tag_out_time, id) AS tag_out_time, max(id) AS id
  FROM instructor_class_attendance GROUP BY class_id, instructor_id
), pick AS (
  SELECT x.class_id, x.instructor_id, x.tag_in_time, x.tag_out_time
  FROM instructor_class_attendance x JOIN latest l ON l.id = x.id
)
SELECT c.id AS class_id, c.instructor_id, p.class_id IS NOT NULL AS tagged_in,
       p.tag_out_time IS NOT NULL AS tagged_out, p.tag_in_time, p.tag_out_time
FROM classes c LEFT JOIN pick p ON p.class_id = c.id AND p.instructor_id = c.instructor_id
"""


def monthly_class_log(t: Tables, month: str | None = None) -> DataFrame:
    """Per instructor and month: every class, any status, with song link and clock times.

    A ``month`` ('yyyy-MM') filter becomes a date range on ``class_date``, so
    it prunes a month-partitioned classes table and pushes into the scan.
    """
    classes = t["classes"]
    if month is not None:
        start = F.to_date(F.lit(month + "-01"))
        classes = classes.where((F.col("class_date") >= start)
                                & (F.col("class_date") < F.add_months(start, 1)))
    clock = _clock_row_per_pair(t)
    return (classes.select(F.col("id").alias("class_id"), "instructor_id",
                           month_year("class_date").alias("month_year"), "class_name", "class_date",
                           "class_time", "status", "song_link")
            .join(clock, ["class_id", "instructor_id"], "left")
            .select("class_id", "instructor_id", "month_year", "class_name", "class_date",
                    "class_time", "status", "song_link", "tag_in_time", "tag_out_time")
            .orderBy("instructor_id", "class_date", "class_time", "class_id"))


MONTHLY_CLASS_LOG_SQL = """
WITH pick AS (
  SELECT x.class_id, x.instructor_id, x.tag_in_time, x.tag_out_time
  FROM instructor_class_attendance x
  JOIN (SELECT max(id) AS id FROM instructor_class_attendance GROUP BY class_id, instructor_id) l
    ON l.id = x.id
)
SELECT c.id AS class_id, c.instructor_id, strftime(c.class_date, '%Y-%m') AS month_year, c.class_name,
       c.class_date, c.class_time, c.status, c.song_link, p.tag_in_time, p.tag_out_time
FROM classes c LEFT JOIN pick p ON p.class_id = c.id AND p.instructor_id = c.instructor_id
"""


def post_feed(t: Tables) -> DataFrame:
    """Feed posts with their author names, newest first."""
    authors = t["users"].select(F.col("id").alias("created_by"), F.col("name").alias("author_name"))
    return (t["posts"].join(authors, "created_by", "left")
            .select("id", "title", "description", "video_url", "thumbnail_url", "created_by",
                    "author_name", "created_at", "updated_at")
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc()))


def email_availability(t: Tables) -> DataFrame:
    """Every email typed into a sign-up form: 'invalid', 'taken' or 'available'.

    The shape is checked on the raw value; a valid value is then lower-cased
    and trimmed and compared exactly with the stored emails.
    """
    candidates = (distinct_requests(t, ["signup"], [F.col("form.email").alias("email")])
                  .select("email").where(F.col("email").isNotNull()).distinct())
    valid = F.col("email").rlike(AVAILABILITY_EMAIL_REGEX)
    cands = candidates.select("email", F.when(valid, normalized_email("email")).alias("normalized"))
    stored = t["users"].select(F.col("email").alias("normalized")).distinct() \
        .withColumn("taken", F.lit(True))
    return (cands.join(stored, "normalized", "left")
            .select("email", "normalized",
                    F.when(F.col("normalized").isNull(), "invalid")
                    .when(bool_true("taken"), "taken").otherwise("available").alias("status")))


# Roles allowed to make each kind of request (sign-up and login need no actor).
REQUEST_POLICY: dict[str, tuple[str, ...]] = {
    "mark": ("INSTRUCTOR",),
    "tag_in": ("INSTRUCTOR",),
    "tag_out": ("INSTRUCTOR",),
    "enrol": ("ADMIN",),
    "toggle_active": ("ADMIN",),
    "set_pay_rate": ("ADMIN",),
    "payroll_run": ("ADMIN",),
    "payroll_paid": ("ADMIN",),
    "set_setting": ("ADMIN",),
    "registration_complete": ("ADMIN",),
    "join_group": ("ADMIN", "INSTRUCTOR"),
    "leave_group": ("ADMIN", "INSTRUCTOR"),
    "event_signup": ("STUDENT", "INSTRUCTOR"),
}
OPEN_KINDS = ("signup", "login")


def authorize_requests(t: Tables, policy: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Label every distinct request: unknown_user, inactive_user, role_not_allowed or allowed."""
    reqs = distinct_requests(t)
    return (actor_label(reqs, t, policy=policy or REQUEST_POLICY, open_kinds=OPEN_KINDS)
            .select("request_id", "kind", "user_id", F.col("actor_label").alias("label")))
