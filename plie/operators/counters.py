"""Counters kept from a change log, with the stored triggers' arithmetic.

A change log has one row per row change: ``op`` (INSERT, UPDATE or DELETE),
``old`` and ``new`` (structs of the row before and after; null where absent)
and ``ts``. ``table_changes`` derives such a log by comparing two versions of
a table. Each counter is the stored value (null as 0) plus the summed deltas,
a map-side-combined aggregate per key:

* class seats: +1 on any enrolment insert, -1 on deleting an active one, and
  nothing on update, so dropping an enrolment never frees its seat;
* student enrolment totals: +1 on an active insert, -1 when an update leaves
  active, and -2 when an active enrolment is deleted (two triggers both fire);
* student attended classes: +1 each time a mark turns present (from not
  present, or on a present insert), -1 on deleting a present mark;
* group members: +1 per added membership, -1 per removed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.operators import clock, groups, marks
from plie.operators.enrolment import ChangeResult, add_to_counter
from plie.session import materialize
from plie.sources.snapshot import Tables


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """The change log that turns ``old`` into ``new`` (rows matched on ``key``)."""
    cols = [c for c in old.columns]
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("old"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("new"))
    joined = o.join(n, "_k", "full_outer")
    op = (F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE")
          .when(~F.col("old").eqNullSafe(F.col("new")), "UPDATE"))
    return joined.select(op.alias("op"), "old", "new").where(F.col("op").isNotNull())


def _active(side: str) -> F.Column:
    return F.coalesce(F.col(f"{side}.status") == "active", F.lit(False))


def _present(side: str) -> F.Column:
    return F.coalesce(F.col(f"{side}.is_present"), F.lit(False))


def class_seat_deltas(changes: DataFrame) -> DataFrame:
    op = F.col("op")
    delta = (F.when(op == "INSERT", 1).when((op == "DELETE") & _active("old"), -1).otherwise(0))
    key = F.coalesce(F.col("new.class_id"), F.col("old.class_id"))
    return changes.select(key.alias("class_id"), delta.alias("d"))


def student_total_deltas(changes: DataFrame) -> DataFrame:
    op = F.col("op")
    delta = (F.when((op == "INSERT") & _active("new"), 1)
             .when((op == "UPDATE") & _active("old") & ~_active("new"), -1)
             .when((op == "DELETE") & _active("old"), -2).otherwise(0))
    key = F.coalesce(F.col("new.student_id"), F.col("old.student_id"))
    return changes.select(key.alias("student_id"), delta.alias("d"))


def student_attended_deltas(changes: DataFrame) -> DataFrame:
    op = F.col("op")
    delta = (F.when((op == "INSERT") & _present("new"), 1)
             .when((op == "UPDATE") & ~_present("old") & _present("new"), 1)
             .when((op == "DELETE") & _present("old"), -1).otherwise(0))
    key = F.coalesce(F.col("new.student_id"), F.col("old.student_id"))
    return changes.select(key.alias("student_id"), delta.alias("d"))


def group_member_deltas(changes: DataFrame) -> DataFrame:
    op = F.col("op")
    delta = (F.when((op == "INSERT") & _active("new"), 1)
             .when((op == "UPDATE") & _active("old") & ~_active("new"), -1)
             .when((op == "UPDATE") & ~_active("old") & _active("new"), 1).otherwise(0))
    key = F.coalesce(F.col("new.group_id"), F.col("old.group_id"))
    return changes.select(key.alias("group_id"), delta.alias("d"))


def _apply(table: DataFrame, deltas: DataFrame, key: str, counter: str) -> DataFrame:
    summed = (deltas.groupBy(key).agg(F.sum("d").alias("n"))
              .withColumn("at", F.lit(None).cast("timestamp_ntz")))
    return add_to_counter(table, summed, key, counter)


def class_seat_counts(t: Tables, enrolment_changes: DataFrame) -> DataFrame:
    return _apply(t["classes"], class_seat_deltas(enrolment_changes), "class_id", "current_students")


def student_total_classes(t: Tables, enrolment_changes: DataFrame) -> DataFrame:
    return _apply(t["students"], student_total_deltas(enrolment_changes), "student_id", "total_classes")


def student_attended_classes(t: Tables, mark_changes: DataFrame) -> DataFrame:
    return _apply(t["students"], student_attended_deltas(mark_changes), "student_id", "attended_classes")


def group_member_counts(t: Tables, membership_changes: DataFrame) -> DataFrame:
    return _apply(t["dance_groups"], group_member_deltas(membership_changes), "group_id", "current_students")


def enrolment_change_counters(t: Tables, changes: DataFrame) -> DataFrame:
    """Seat and enrolment-total counters after a batch, from its change feed of enrolments.

    One row per class ('class', id, current_students) and per student
    ('student', id, total_classes).
    """
    classes = class_seat_counts(t, changes).select(
        F.lit("class").alias("entity"), F.col("id").alias("entity_id"),
        F.coalesce("current_students", F.lit(0)).cast("long").alias("counter"))
    students = student_total_classes(t, changes).select(
        F.lit("student").alias("entity"), F.col("id").alias("entity_id"),
        F.coalesce("total_classes", F.lit(0)).cast("long").alias("counter"))
    return classes.unionByName(students)


def activity_counters(t: Tables) -> ChangeResult:
    """Attended-class counters of students and member counters of groups after the request log.

    A mark counts when it turns a (class, student) pair present, so present, absent, present counts
    twice; a join adds a member and a leave removes one. ``decisions`` is one row per student and group;
    ``changes`` has the attendance and membership rows before and after each accepted mark, join and leave.
    """
    decided = marks.decide_marks(t, clock.clock_requests(t).tables["instructor_class_attendance"])
    marked = materialize(marks.mark_changes(t, decided.where(F.col("decision") == "marked")))
    membership = groups.group_membership_requests(t)
    moved = materialize(membership.changes["group_members"])

    def counted(table: str, entity: str, column: str, deltas: DataFrame, key: str) -> DataFrame:
        summed = deltas.groupBy(F.col(key).alias("id")).agg(F.sum(F.greatest("d", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("d"), F.lit(0))).alias("removed"))
        stored, added, removed = (F.coalesce(c, F.lit(0)).cast("long") for c in (column, "added", "removed"))
        return t[table].select("id", column).join(summed, "id", "left").select(
            F.lit(entity).alias("entity"), F.col("id").alias("entity_id"), stored.alias("stored"), added.alias("added"),
            removed.alias("removed"), (stored + added - removed).alias("counter"))

    students = counted("students", "student", "attended_classes", student_attended_deltas(marked), "student_id")
    return ChangeResult(
        students.unionByName(counted("dance_groups", "group", "current_students", group_member_deltas(moved), "group_id")),
        {"students": add_to_counter(t["students"], marks.attended_increments(marked), "student_id", "attended_classes"),
         "dance_groups": membership.tables["dance_groups"]}, {"attendance": marked, "group_members": moved})
