"""One job per query: ``job(spark, source) -> DataFrame``.

``source`` is a snapshot folder holding ``<table>.parquet`` datasets (the
stored tables and the ``requests`` log). Each job loads the tables it needs
with their declared schemas and returns the lazy result; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.functions.columns import utc_to_instant
from plie.operators import (accounts, clock, counters, cover, deletions, edits, enrolment, events, groups, insights, listings,
                            marks, media, monthly_reports, notifications, payroll, personal_data, quality, repairs, reports, settings)
from plie.operators.enrolment import ChangeResult
from plie.plans import request_log
from plie.sources.export import export_json
from plie.session import new_work_dir
from plie.sources.snapshot import being_written, write_snapshot
from plie.streaming import streams
from plie.sources.snapshot import Tables

AS_OF = dt.date(2026, 1, 5)


def _t(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)


def write_changes(spark: SparkSession, purpose: str, change: ChangeResult, returned: str = "decisions") -> DataFrame:
    """Writes the tables that a change batch made, its decisions, and its change feed (``<table>_changes``) as a new
    version in the shared work folder, and returns one of them as read back. The input version stays as it is."""
    version = new_work_dir(spark, purpose)
    with being_written(spark, version):
        write_snapshot({"decisions": change.decisions, **change.tables, **{f"{name}_changes": feed for name, feed in change.changes.items()}}, version)
    return spark.read.parquet(os.path.join(version, f"{returned}.parquet"))


# Reports -------------------------------------------------------------------

def instructor_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per instructor with an active account: classes, distinct students marked, mark rate."""
    return reports.instructor_stats(_t(spark, source))


def student_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per student with an active account: stored counters and the counter-based rate."""
    return reports.student_stats(_t(spark, source))


def instructor_monthly_performance(spark: SparkSession, source: str,
                                   instructor_id: int | None = None) -> DataFrame:
    """Per instructor and month: completed classes, active students, earnings at today's rate."""
    return reports.instructor_monthly_performance(_t(spark, source), instructor_id)


def instructor_tag_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per instructor with an account: assigned, completed, clocked-in and clocked-out classes."""
    return reports.instructor_tag_summary(_t(spark, source))


def platform_statistics(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row of platform-wide measures as of a day, with whole-percent rates."""
    return reports.platform_statistics(_t(spark, source), as_of)


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row counts of users, students, instructors and classes, in one row."""
    return reports.table_counts(_t(spark, source))


def attendance_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per student: present marks over all marks (of existing classes), in percent to 2 places."""
    return reports.attendance_rate(_t(spark, source))


def student_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Per student with an active account: counters, mark rate, active groups, amount paid."""
    return reports.student_dashboard(_t(spark, source))


def instructor_dashboard(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per instructor with an active account: upcoming classes, active groups and the stored view's
    completed count (completed classes dated on or after ``as_of``, times the number of active groups,
    at least one).
    """
    return reports.instructor_dashboard(_t(spark, source), as_of)


def student_attendance_stats(spark: SparkSession, source: str) -> DataFrame:
    """For every student: distinct classes actively enrolled in, and distinct classes attended."""
    return reports.student_attendance_stats(_t(spark, source))


def approx_monthly_distinct_students(spark: SparkSession, source: str) -> DataFrame:
    """Per instructor and month: estimated distinct students marked present."""
    return reports.approx_monthly_distinct_students(_t(spark, source))


def approx_attendance_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate p25, p50, p75, p90 and p99 of per-student mark-based rates."""
    return reports.approx_attendance_rate_quantiles(_t(spark, source))


# Listings ------------------------------------------------------------------

def user_directory(spark: SparkSession, source: str) -> DataFrame:
    """Every account with its instructor id and pay rate and its student id, newest first."""
    return listings.user_directory(_t(spark, source))


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Every account with a role-specific nested part, defaults filled in."""
    return listings.user_profiles(_t(spark, source))


def admin_class_list(spark: SparkSession, source: str) -> DataFrame:
    """Every class with instructor, group name, its instructor's clock times and a mark flag."""
    return listings.admin_class_list(_t(spark, source))


def visible_classes(spark: SparkSession, source: str) -> DataFrame:
    """For every active account, the classes it may see by role, with distinct present students."""
    return listings.visible_classes(_t(spark, source))


def upcoming_classes(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per student, enrolled classes (any enrolment status) dated on or after ``as_of``."""
    return listings.upcoming_classes(_t(spark, source), as_of)


def class_rosters(spark: SparkSession, source: str) -> DataFrame:
    """Active enrolments with the student's account, and a constant not-present flag."""
    return listings.class_rosters(_t(spark, source))


def active_instructors(spark: SparkSession, source: str) -> DataFrame:
    """Instructors whose account is active and has the instructor role, by name."""
    return listings.active_instructors(_t(spark, source))


def active_students(spark: SparkSession, source: str) -> DataFrame:
    """Students whose account is active with the student role; membership shown, not filtered."""
    return listings.active_students(_t(spark, source))


def active_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups with status 'active', by name."""
    return listings.active_groups(_t(spark, source))


def group_summary(spark: SparkSession, source: str) -> DataFrame:
    """Every group with its instructor's name and distinct active members, newest first."""
    return listings.group_summary(_t(spark, source))


def group_details(spark: SparkSession, source: str) -> DataFrame:
    """Every group with its instructor and a name-sorted list of its active members."""
    return listings.group_details(_t(spark, source))


def class_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Every mark with the student's name (marks of unknown students drop out)."""
    return listings.class_attendance(_t(spark, source))


def student_attendance_history(spark: SparkSession, source: str) -> DataFrame:
    """Every mark with its class and instructor, latest class first."""
    return listings.student_attendance_history(_t(spark, source))


def tag_status(spark: SparkSession, source: str) -> DataFrame:
    """For every class: has its assigned instructor clocked in and out (latest clock row)."""
    return listings.tag_status(_t(spark, source))


def monthly_class_log(spark: SparkSession, source: str, month: str | None = None) -> DataFrame:
    """Per instructor and month: every class, any status, with song link and clock times."""
    return listings.monthly_class_log(_t(spark, source), month)


def post_feed(spark: SparkSession, source: str) -> DataFrame:
    """Feed posts with their author names, newest first."""
    return listings.post_feed(_t(spark, source))


def email_availability(spark: SparkSession, source: str) -> DataFrame:
    """Every email typed into a sign-up form: 'invalid', 'taken' or 'available'."""
    return listings.email_availability(_t(spark, source))


def authorize_requests(spark: SparkSession, source: str) -> DataFrame:
    """Label every distinct request: unknown_user, inactive_user, role_not_allowed or allowed."""
    return listings.authorize_requests(_t(spark, source))


# Change batches --------------------------------------------------------------

def enrolment_requests(spark: SparkSession, source: str) -> DataFrame:
    """First-come-first-served enrolment requests: one decision per request."""
    return write_changes(spark, "enrolments", enrolment.enrolment_requests(_t(spark, source)))


def instructor_clock_requests(spark: SparkSession, source: str) -> DataFrame:
    """Clock-in and clock-out requests: one decision per request, with minutes left when too early."""
    return write_changes(spark, "clock", clock.clock_requests(_t(spark, source)))


def attendance_marks(spark: SparkSession, source: str) -> DataFrame:
    """Final attendance table after the mark requests, gated on the clock rows in force."""
    t = _t(spark, source)
    clock_rows = clock.clock_requests(t).tables["instructor_class_attendance"]
    table = write_changes(spark, "marks", marks.attendance_marks(t, clock_rows), "attendance")
    return table.select("class_id", "student_id", "is_present", "check_in_time", "marked_by")


def payroll_run(spark: SparkSession, source: str) -> DataFrame:
    """The payroll ledger after the calculation, mark-paid and pay-rate requests."""
    return write_changes(spark, "payroll", payroll.payroll_run(_t(spark, source)), "instructor_payments")


def payroll_statement(spark: SparkSession, source: str, month: str | None = None) -> DataFrame:
    """Ledger lines (optionally of one month) with the instructor's name."""
    t = _t(spark, source)
    return payroll.payroll_statement(t, payroll.payroll_run(t).tables["instructor_payments"], month)


def user_signups(spark: SparkSession, source: str) -> DataFrame:
    """Validate and apply sign-up forms in order."""
    return write_changes(spark, "signups", accounts.user_signups(_t(spark, source)))


def login_activity(spark: SparkSession, source: str) -> DataFrame:
    """Last successful and last failed login per account from the login attempts."""
    return write_changes(spark, "logins", accounts.login_activity(_t(spark, source)), "login_summary").select(
        "id", utc_to_instant("last_login").alias("last_login"),
        utc_to_instant("last_failed_login").alias("last_failed_login"), "attempts")


def account_admin_requests(spark: SparkSession, source: str) -> DataFrame:
    """Admin toggles of ``is_active`` and instructor pay-rate changes."""
    return write_changes(spark, "account-admin", accounts.account_admin_requests(_t(spark, source)), "final")


def settings_requests(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Fold academic-year setting requests from active admins into the settings."""
    return write_changes(spark, "settings", settings.settings_requests(_t(spark, source), as_of), "academic_year")


def event_registration_requests(spark: SparkSession, source: str) -> DataFrame:
    """The registration table the request log produces (no registrations are stored)."""
    change = events.event_registration_requests(_t(spark, source))
    return write_changes(spark, "registrations", change, "announcement_registrations").drop("id")


def announcement_registration_counts(spark: SparkSession, source: str) -> DataFrame:
    """Every announcement with its creator and its number of registrations."""
    t = _t(spark, source)
    return events.announcement_registration_counts(t, events.registrations(t))


def announcement_feed(spark: SparkSession, source: str, category: str | None = None) -> DataFrame:
    """Per active viewer and announcement: creator, own registration, and counts for admins."""
    t = _t(spark, source)
    return events.announcement_feed(t, events.registrations(t), category)


def announcement_registrants(spark: SparkSession, source: str) -> DataFrame:
    """Every registration with the registrant's name and email, latest first."""
    t = _t(spark, source)
    return events.announcement_registrants(t, events.registrations(t))


def user_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Per user, the announcements registered for, with payment status and amount."""
    t = _t(spark, source)
    return events.user_registrations(t, events.registrations(t))


def group_membership_requests(spark: SparkSession, source: str) -> DataFrame:
    """Group join and leave requests: one decision per request."""
    return write_changes(spark, "memberships", groups.group_membership_requests(_t(spark, source)))


# Integrity and deletes -------------------------------------------------------

def integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Duplicate primary and unique keys, and child keys without a parent."""
    return quality.integrity_audit(_t(spark, source))


def counter_drift(spark: SparkSession, source: str) -> DataFrame:
    """Stored counters that differ from a recount of the facts (null stored counts as 0)."""
    return quality.counter_drift(_t(spark, source))


def snapshot_ingest(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Quarantine rule-breaking rows and write the valid tables as a new snapshot version.

    ``target`` defaults to a fresh folder under the session's checkpoint root;
    the input version is never overwritten. The valid tables are written first,
    then every rule-breaking row in full with its rules (``_quarantined_rows/<table>.parquet``), then
    one row per broken rule, which is returned as read back.
    """
    t = _t(spark, source)
    violations, valid = quality.snapshot_violations(t)
    out = target or new_work_dir(spark, "snapshot")
    quarantine = os.path.join(out, "_quarantine.parquet")
    with being_written(spark, out):
        write_snapshot(valid, out)
        write_snapshot(quality.quarantined_tables(t), os.path.join(out, "_quarantined_rows"))
        violations.write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine)


def group_auto_enrolment(spark: SparkSession, source: str) -> DataFrame:
    """Every class with a group counts as just linked to it."""
    t = _t(spark, source)
    return write_changes(spark, "group-enrolments", deletions.auto_enroll_groups(t, t["classes"].select("id", "group_id", F.col("updated_at").alias("at"))))


def class_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Deletes every cancelled class with what hangs off it."""
    t = _t(spark, source)
    return write_changes(spark, "class-deletions", deletions.delete_classes(t, t["classes"].where(F.col("status") == "cancelled")))


def group_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Deletes every archived group."""
    t = _t(spark, source)
    return write_changes(spark, "group-deletions", deletions.delete_groups(t, t["dance_groups"].where(F.col("status") == "archived")))


def account_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Deletes every inactive account that nothing else still points at."""
    t = _t(spark, source)
    return write_changes(spark, "account-deletions", deletions.delete_accounts(t, t["users"].where(F.col("is_active") == F.lit(False))))


# The edit log ----------------------------------------------------------------

def media_updates(spark: SparkSession, source: str) -> DataFrame:
    """The final song link or photo of each class and account that the edits touch."""
    return write_changes(spark, "media", edits.media_updates(_t(spark, source)), "final")


def content_removals(spark: SparkSession, source: str) -> DataFrame:
    """Announcements and posts deleted by admins, with their registrations and image files to remove."""
    return write_changes(spark, "removals", edits.content_removals(_t(spark, source)))


def class_openings(spark: SparkSession, source: str) -> DataFrame:
    """Creates classes from the admins' forms and enrols their groups: one decision per form."""
    return write_changes(spark, "openings", edits.class_openings(_t(spark, source)))


def audit_trail(spark: SparkSession, source: str) -> DataFrame:
    """Writes who changed which values of classes, groups, announcements and posts, before and after."""
    path = os.path.join(new_work_dir(spark, "audit"), "audit_logs.parquet")
    edits.audit_trail(_t(spark, source)).write.parquet(path)
    return spark.read.parquet(path)


def activity_counters(spark: SparkSession, source: str) -> DataFrame:
    """Students' attended-class and groups' member counters after all marks, joins and leaves."""
    return write_changes(spark, "activity", counters.activity_counters(_t(spark, source)))


def profile_updates(spark: SparkSession, source: str) -> DataFrame:
    """Applies partial and full profile edits: one decision per edit."""
    return write_changes(spark, "profiles", edits.profile_updates(_t(spark, source)))


def row_inserts(spark: SparkSession, source: str) -> DataFrame:
    """Inserts new classes, groups, announcements and posts from the forms: one decision per form."""
    t = _t(spark, source)
    openings = write_changes(spark, "new-classes", edits.class_openings(t)).select(
        F.lit("classes").alias("table_name"), "edit_id", "decision")
    others = [write_changes(spark, f"new-{table}", edits.row_inserts(t, table)).select(F.lit(table).alias("table_name"), "edit_id", "decision")
              for table in ("dance_groups", "announcements", "posts")]
    return reduce(DataFrame.unionByName, others, openings)


def row_patches(spark: SparkSession, source: str) -> DataFrame:
    """Patches classes, groups, announcements and posts from the forms: one decision per patch."""
    t = _t(spark, source)
    return reduce(DataFrame.unionByName, [
        write_changes(spark, f"changed-{table}", edits.row_patches(t, table)).select(F.lit(table).alias("table_name"), "*")
        for table in edits.ROW_KEYS])


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """By month of first attended class, the share of students still attending each month after."""
    return insights.retention_cohorts(_t(spark, source))


def schedule_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Overlapping classes that share an instructor or an actively enrolled student."""
    return insights.schedule_conflicts(_t(spark, source))


def cover_suggestions(spark: SparkSession, source: str, as_of: dt.date = AS_OF, k: int = 3) -> DataFrame:
    """The best-rated free instructors for each coming class whose instructor no longer works."""
    return cover.cover_suggestions(_t(spark, source), as_of, k)


def payroll_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Classes on the payroll without proof that their instructor held them, after all payroll and clock requests."""
    t = _t(spark, source)
    clocked = clock.clock_requests(t).tables
    return payroll.payroll_exceptions(payroll.payroll_run(t).tables["instructor_payments"], clocked["classes"], clocked["instructor_class_attendance"])


def notification_schedule(spark: SparkSession, source: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Writes the notifications table, all unread, and returns what to send and when."""
    path = os.path.join(new_work_dir(spark, "notices"), "notifications.parquet")
    notifications.notification_schedule(_t(spark, source), start, end).withColumn("is_read", F.lit(False)).write.parquet(path)
    return spark.read.parquet(path).drop("is_read")


def personal_data_export(spark: SparkSession, source: str) -> DataFrame:
    """Writes one document per account with everything stored about that person."""
    path = os.path.join(new_work_dir(spark, "personal-data"), "accounts.parquet")
    personal_data.personal_data(_t(spark, source)).write.parquet(path)
    return spark.read.parquet(path)


def orphan_repair(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Writes a version of the stored tables in which every foreign key has its parent, and returns each change.

    The removed rows are kept whole in ``_quarantined_rows/<table>.parquet``. ``target`` defaults to a fresh work folder.
    """
    t, out = _t(spark, source), target or new_work_dir(spark, "repaired")
    changes = repairs.orphan_repairs(t)
    repaired, removed = repairs.repaired_tables(t, changes)
    log = os.path.join(out, "_repairs.parquet")
    with being_written(spark, out):
        write_snapshot(repaired, out)
        write_snapshot(removed, os.path.join(out, "_quarantined_rows"))
        changes.write.mode("errorifexists").parquet(log)
    return spark.read.parquet(log)


# Streams ---------------------------------------------------------------------

def attendance_mark_stream(spark: SparkSession, source: str) -> DataFrame:
    """Runs the mark stream over the request log into a fresh work folder."""
    return streams.attendance_mark_stream(spark, source, new_work_dir(spark, "attendance-stream"))


def tag_session_stream(spark: SparkSession, source: str) -> DataFrame:
    """Runs (or resumes) the clock stream and returns the current clock table."""
    return streams.tag_session_stream(spark, source, new_work_dir(spark, "tag-stream"))


def enrolment_counter_stream(spark: SparkSession, source: str) -> DataFrame:
    """Runs (or resumes) the enrolment stream and returns current seat and enrolment counters."""
    return streams.enrolment_counter_stream(spark, source, new_work_dir(spark, "enrolment-stream"))


def media_audit(spark: SparkSession, source: str) -> DataFrame:
    """Stored upload files against the photo and image references: orphaned, missing, wrong type, too large."""
    t = _t(spark, source)
    return media.media_audit(t, media.stored_files(t))


# Documents and whole-log runs ------------------------------------------------

def monthly_instructor_reports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Builds every instructor-month report and exports them as JSON (nulls kept).

    The export is read back with its schema, so the documents are computed once.
    """
    docs = monthly_reports.monthly_instructor_reports(_t(spark, source))
    path = export_json(docs, target or new_work_dir(spark, "monthly-reports"))
    return spark.read.schema(docs.schema).json(path)


def request_log_apply(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Applies the whole request log stage by stage; returns every decision."""
    return request_log.apply_request_log(spark, source, target or new_work_dir(spark, "request-log"))


def monthly_payroll(spark: SparkSession, source: str, month: str | None = None) -> DataFrame:
    """Payroll preview: per instructor and month, classes of any status times today's rate."""
    return payroll.monthly_payroll(_t(spark, source), month)


def enrolment_change_counters(spark: SparkSession, source: str) -> DataFrame:
    """Class seat and student enrolment counters after the group join/leave batch,
    recomputed from its enrolment change log with the stored triggers' arithmetic."""
    t = _t(spark, source)
    return counters.enrolment_change_counters(t, groups.group_membership_requests(t).changes["class_enrollments"])


def instructor_punctuality(spark: SparkSession, source: str) -> DataFrame:
    """Per instructor and month: clock-ins on their own classes, how many fell early, on time or late
    against the 15-minute window, and approximate median and 90th-percentile minutes from the start
    (negative is early). The percentiles are mergeable summaries (``percentile_approx``), so a busy
    instructor needs no single task.
    """
    return insights.instructor_punctuality(_t(spark, source))


def class_fill_rates(spark: SparkSession, source: str) -> DataFrame:
    """Per class: active enrolments, seats, fill percentage (2 places) and an over-capacity flag."""
    return insights.class_fill_rates(_t(spark, source))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Per payment month: counts and sums of completed, pending, failed and refunded payments."""
    return insights.monthly_revenue(_t(spark, source))
