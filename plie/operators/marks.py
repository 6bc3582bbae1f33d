"""Attendance marks: decide, gate, upsert, and keep the attended counter.

A mark request, first failing: unknown_user, inactive_user, role_not_allowed
(INSTRUCTOR only), not_tagged_in (class-list marks only: the marking
instructor has no clock row for the class open at the mark's time),
class_not_found, student_not_found; else 'marked'. Enrolment is not checked.

The last accepted mark per (class, student) wins: a ``max_by`` aggregate,
which combines map-side. The attended counter rises once for every accepted
present mark whose predecessor for the pair (the previous accepted mark, or
the stored row) was not present, so present, absent, present counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plie.functions.columns import new_id
from plie.operators.clock import instructor_of_user
from plie.operators.enrolment import ChangeResult, add_to_counter
from plie.operators.ordering import order_struct
from plie.session import materialize
from plie.sources.requests import actor_label, distinct_requests
from plie.sources.snapshot import Tables


def decide_marks(t: Tables, clock_rows: DataFrame | None, gate: bool = True) -> DataFrame:
    """One decision per distinct mark request.

    ``clock_rows`` are the clock intervals in force (stored plus those a clock
    batch produced); with ``gate`` false, class-list marks are not gated.
    """
    reqs = distinct_requests(t, ["mark"], ["request_id", "ts", "kind", "user_id", "class_id", "student_id",
                                           "is_present", "bulk"])
    r = actor_label(reqs, t, roles=["INSTRUCTOR"]).drop("actor_role", "actor_active")
    if gate:
        bulk = (r.where(F.col("bulk") == F.lit(True)).select("request_id", "user_id", "class_id", "ts_utc")
                .join(instructor_of_user(t), "user_id"))
        intervals = clock_rows.select("class_id", "instructor_id", "tag_in_time", "tag_out_time")
        gated = (bulk.join(intervals, ["class_id", "instructor_id"])
                 .where((F.col("tag_in_time") <= F.col("ts_utc"))
                        & (F.col("tag_out_time").isNull() | (F.col("tag_out_time") > F.col("ts_utc"))))
                 .select("request_id").distinct().withColumn("_open", F.lit(True)))
        r = r.join(gated, "request_id", "left")
        not_tagged = (F.col("bulk") == F.lit(True)) & F.col("_open").isNull()
    else:
        not_tagged = F.lit(False)
    classes = t["classes"].select(F.col("id").alias("class_id")).distinct().withColumn("_c", F.lit(True))
    students = t["students"].select(F.col("id").alias("student_id")).distinct() \
        .withColumn("_s", F.lit(True))
    r = r.join(classes, "class_id", "left").join(students, "student_id", "left")
    decision = (F.when(F.col("actor_label") != "allowed", F.col("actor_label"))
                .when(not_tagged, "not_tagged_in")
                .when(F.col("_c").isNull(), "class_not_found")
                .when(F.col("_s").isNull(), "student_not_found")
                .otherwise("marked"))
    return r.select("request_id", "ts", "ts_utc", "class_id", "student_id", "is_present",
                    decision.alias("decision"))


def stored_marks(t: Tables) -> DataFrame:
    """Stored attendance, one row per (class, student): the greatest id wins."""
    a = t["attendance"]
    keep = F.max_by(F.struct(*[c for c in a.columns if c not in ("class_id", "student_id")]), F.col("id"))
    return a.groupBy("class_id", "student_id").agg(keep.alias("_r")).select("class_id", "student_id", "_r.*")


def merge_marks(t: Tables, accepted: DataFrame) -> DataFrame:
    """Stored marks with the last accepted mark per pair applied (full attendance table)."""
    return apply_marks(stored_marks(t), accepted).select(*t["attendance"].columns)


def apply_marks(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """``stored`` with the last accepted mark per pair. Where it has ``applied`` (the order of the mark that a row got last), older marks change nothing."""
    mark = F.struct("is_present", "ts_utc", "request_id")
    last = (accepted.groupBy("class_id", "student_id")
            .agg(F.max_by(mark, order_struct()).alias("m"), F.min_by(mark, order_struct()).alias("first"), F.max(order_struct()).alias("o")))
    merged = stored.join(last, ["class_id", "student_id"], "full_outer")
    has_mark = F.col("m").isNotNull()
    if "applied" in stored.columns:
        has_mark &= F.col("applied").isNull() | (F.col("o") > F.col("applied"))
    changed = {"is_present": F.when(has_mark, F.col("m.is_present")).otherwise(F.col("is_present")),
               "check_in_time": F.when(has_mark, F.col("m.ts_utc")).otherwise(F.col("check_in_time")),
               "id": F.coalesce(F.col("id"), new_id("attendance", F.col("first.request_id"))),
               "created_at": F.coalesce(F.col("created_at"), F.col("first.ts_utc")),
               "applied": F.when(has_mark, F.col("o")).otherwise(F.col("applied")) if "applied" in stored.columns else None}
    return merged.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in stored.columns])


def mark_changes(t: Tables, accepted: DataFrame) -> DataFrame:
    """The change feed of accepted marks: op, the attendance row before (null: none) and after each, request_id and ts."""
    columns = t["attendance"].columns
    stored = stored_marks(t).select("class_id", "student_id", F.struct(*columns).alias("stored"))
    order = Window.partitionBy("class_id", "student_id").orderBy("ts", "request_id")
    first = {c: F.first(c).over(order) for c in ("request_id", "ts_utc")}
    after = {"class_id": F.col("class_id"), "student_id": F.col("student_id"), "is_present": F.col("is_present"), "check_in_time": F.col("ts_utc"),
             "id": F.coalesce("stored.id", new_id("attendance", first["request_id"])), "created_at": F.coalesce("stored.created_at", first["ts_utc"])}
    rows = (accepted.select("class_id", "student_id", "ts", "ts_utc", "request_id", "is_present").join(stored, ["class_id", "student_id"], "left")
            .withColumn("new", F.struct(*[after.get(c, F.col(f"stored.{c}")).alias(c) for c in columns])))
    old = F.when(F.row_number().over(order) == 1, F.col("stored")).otherwise(F.lag("new").over(order))
    return (rows.withColumn("old", old)
            .select(F.when(F.col("old").isNull(), "INSERT").otherwise("UPDATE").alias("op"), "old", "new", "request_id", F.col("ts_utc").alias("ts")))


def attended_increments(changes: DataFrame) -> DataFrame:
    """student_id -> number of changes that turned a (class, student) pair present."""
    turned = F.col("new.is_present") & ~F.coalesce("old.is_present", F.lit(False))
    return changes.where(turned).groupBy("new.student_id").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("at"))


def attendance_marks(t: Tables, clock_rows: DataFrame | None = None) -> ChangeResult:
    """Apply mark requests; ``clock_rows`` defaults to the stored clock table."""
    if clock_rows is None:
        clock_rows = t["instructor_class_attendance"]
    decided = materialize(decide_marks(t, clock_rows))
    accepted = decided.where(F.col("decision") == "marked")
    attendance = merge_marks(t, accepted)
    changes = materialize(mark_changes(t, accepted))
    students = add_to_counter(t["students"], attended_increments(changes), "student_id", "attended_classes")
    return ChangeResult(decided.select("request_id", "class_id", "student_id", "decision"),
                        {"attendance": attendance, "students": students}, {"attendance": changes})
