"""Deletes that follow the foreign-key rules, and the group-to-class enrolment trigger.

Each delete is a semi-join down the key graph (at most three levels) to find
what goes, then an anti-join per table to produce the new tables; the input
tables are never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import new_id
from plie.operators.enrolment import ChangeResult, add_to_counter
from plie.session import materialize
from plie.sources.snapshot import Tables


def _ids(df: DataFrame, col: str, alias: str = "id") -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def delete_classes(t: Tables, chosen: DataFrame) -> ChangeResult:
    """Delete the classes whose ids are in ``chosen.id``, with their marks, enrolments and clock rows.

    Stored counters are not recomputed. The result's decisions hold, per table,
    rows before, deleted and after (exact repeated rows count as rows).
    """
    gone = chosen.select(F.col("id").alias("class_id")).distinct()
    tables = {"classes": t["classes"].join(gone.withColumnRenamed("class_id", "id"), "id", "left_anti")}
    counts = [_count_row("classes", t["classes"], tables["classes"])]
    for name in ("attendance", "class_enrollments", "instructor_class_attendance"):
        tables[name] = t[name].join(gone, "class_id", "left_anti")
        counts.append(_count_row(name, t[name], tables[name]))
    return ChangeResult(reduce(lambda a, b: a.unionByName(b), counts), tables)


def _count_row(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    tagged = (before.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return (tagged.agg(F.coalesce(F.sum("b"), F.lit(0)).alias("rows_before"),
                       F.coalesce(F.sum("a"), F.lit(0)).alias("rows_after"))
            .select(F.lit(name).alias("table_name"), F.col("rows_before").cast("long").alias("rows_before"),
                    (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_deleted"),
                    F.col("rows_after").cast("long").alias("rows_after")))


def delete_groups(t: Tables, chosen: DataFrame) -> ChangeResult:
    """Delete groups: drop active enrolments in their classes (members or not), remove
    memberships and groups, and unlink their classes."""
    gone = chosen.select(F.col("id").alias("group_id")).distinct()
    linked = t["classes"].join(gone, "group_id", "left_semi").select(F.col("id").alias("class_id"))
    enr = t["class_enrollments"]
    to_drop = (enr.where(F.col("status") == "active").join(linked, "class_id", "left_semi")
               .select("id", F.lit(True).alias("_drop")))
    enr_out = (enr.join(to_drop, "id", "left")
               .select(*[F.when(F.col("_drop"), F.lit("dropped")).otherwise(F.col(c)).alias(c)
                         if c == "status" else F.col(c) for c in enr.columns]))
    members_gone = t["group_members"].join(gone, "group_id", "left_semi")
    cls = t["classes"]
    cls_out = (cls.join(gone.withColumn("_unlink", F.lit(True)), "group_id", "left")
               .select(*[F.when(F.col("_unlink"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c)
                         if c == "group_id" else F.col(c) for c in cls.columns]))
    changes = (to_drop.select(F.lit("class_enrollments").alias("table_name"), F.col("id").alias("row_id"),
                              F.lit("dropped").alias("change"))
               .unionByName(members_gone.select(F.lit("group_members").alias("table_name"),
                                                F.col("id").alias("row_id"), F.lit("deleted").alias("change")))
               .unionByName(t["dance_groups"].join(gone.withColumnRenamed("group_id", "id"), "id", "left_semi")
                            .select(F.lit("dance_groups").alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit("deleted").alias("change")))
               .unionByName(linked.select(F.lit("classes").alias("table_name"), F.col("class_id").alias("row_id"),
                                          F.lit("unlinked").alias("change")))
               .distinct())
    tables = {
        "class_enrollments": enr_out,
        "group_members": t["group_members"].join(gone, "group_id", "left_anti"),
        "dance_groups": t["dance_groups"].join(gone.withColumnRenamed("group_id", "id"), "id", "left_anti"),
        "classes": cls_out,
    }
    return ChangeResult(changes, tables)


def delete_accounts(t: Tables, chosen: DataFrame) -> ChangeResult:
    """Delete accounts along the cascade rules; accounts still referenced are 'blocked'.

    A candidate is blocked when an attendance mark's ``marked_by``, a payment's
    ``paid_by``, or an announcement's or post's ``created_by`` names it. Deleting removes
    the account, its student and instructor profiles, the student's marks,
    enrolments, memberships and payments, and the instructor's classes and
    clock rows with the marks, enrolments and clock rows of those classes; the
    instructor's groups lose their instructor. ``rows_removed`` counts distinct
    rows per candidate.
    """
    cand = chosen.select(F.col("id").alias("user_id")).distinct()
    refs = (_ids(t["attendance"], "marked_by", "user_id")
            .unionByName(_ids(t["payments"], "paid_by", "user_id"))
            .unionByName(_ids(t["announcements"], "created_by", "user_id"))
            .unionByName(_ids(t["posts"], "created_by", "user_id")).distinct()
            .withColumn("_blocked", F.lit(True)))
    judged = materialize(cand.join(refs, "user_id", "left"))
    go = judged.where(F.col("_blocked").isNull()).select("user_id")

    students = materialize(t["students"].join(go, "user_id").select("user_id", F.col("id").alias("student_id")))
    instrs = materialize(t["instructors"].join(go, "user_id").select("user_id", F.col("id").alias("instructor_id")))
    classes = materialize(t["classes"].select(F.col("id").alias("class_id"), "instructor_id")
                          .join(instrs, "instructor_id").select("user_id", "class_id"))
    removed = [
        go.select("user_id", F.lit("users").alias("t"), F.col("user_id").alias("row")),
        students.select("user_id", F.lit("students").alias("t"), F.col("student_id").alias("row")),
        instrs.select("user_id", F.lit("instructors").alias("t"), F.col("instructor_id").alias("row")),
        classes.select("user_id", F.lit("classes").alias("t"), F.col("class_id").alias("row")),
    ]
    for name in ("attendance", "class_enrollments", "group_members", "payments"):
        removed.append(t[name].join(students, "student_id")
                       .select("user_id", F.lit(name).alias("t"), F.col("id").alias("row")))
    ica = t["instructor_class_attendance"]
    removed.append(ica.join(instrs, "instructor_id").select("user_id", F.lit("instructor_class_attendance").alias("t"),
                                                            F.col("id").alias("row")))
    for name in ("attendance", "class_enrollments", "instructor_class_attendance"):
        removed.append(t[name].join(classes, "class_id")
                       .select("user_id", F.lit(name).alias("t"), F.col("id").alias("row")))
    rows = materialize(reduce(lambda a, b: a.unionByName(b), removed).distinct())
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows_removed"))
    decisions = (judged.join(per_user, "user_id", "left")
                 .select("user_id",
                         F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("decision"),
                         F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce("rows_removed", F.lit(0)))
                         .cast("long").alias("rows_removed")))
    gone = rows.select("t", "row").distinct()
    tables = {}
    for name in ("users", "students", "instructors", "classes", "attendance", "class_enrollments",
                 "group_members", "payments", "instructor_class_attendance"):
        ids = gone.where(F.col("t") == name).select(F.col("row").alias("id"))
        tables[name] = t[name].join(ids, "id", "left_anti")
    g = t["dance_groups"]
    unlink = instrs.select("instructor_id").withColumn("_unlink", F.lit(True))
    tables["dance_groups"] = (g.join(unlink, "instructor_id", "left")
                              .select(*[F.when(F.col("_unlink"), F.lit(None).cast("long")).otherwise(F.col(c))
                                        .alias(c) if c == "instructor_id" else F.col(c) for c in g.columns]))
    return ChangeResult(decisions, tables)


def auto_enroll_groups(t: Tables, changed_classes: DataFrame) -> ChangeResult:
    """Enrol active group members into classes that gained or changed to a group.

    ``changed_classes`` holds (id, group_id, at: the time of the change). A member with any enrolment row
    (any status) for the class is skipped; capacity is ignored. Seat and
    enrolment counters rise by the new rows.
    """
    links = changed_classes.where(F.col("group_id").isNotNull()) \
        .groupBy(F.col("id").alias("class_id"), "group_id").agg(F.max("at").alias("at"))
    members = (t["group_members"].where(F.col("status") == "active")
               .select("group_id", "student_id").distinct())
    existing = t["class_enrollments"].select("class_id", "student_id")
    new_pairs = (links.join(members, "group_id")
                 .join(existing, ["class_id", "student_id"], "left_anti")
                 .select("class_id", "student_id", F.lit("active").alias("status"), "at"))
    rows = new_pairs.select(new_id("class_enrollments", "class_id", "student_id").alias("id"), "class_id",
                            "student_id", F.col("at").alias("enrolled_at"), "status")
    seat = new_pairs.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("at"))
    stud = new_pairs.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("at"))
    return ChangeResult(new_pairs.drop("at"), {
        "class_enrollments": t["class_enrollments"].unionByName(rows),
        "classes": add_to_counter(t["classes"], seat, "class_id", "current_students"),
        "students": add_to_counter(t["students"], stud, "student_id", "total_classes")})


def delete_announcements(t: Tables, chosen: DataFrame, registrations: DataFrame) -> ChangeResult:
    """Delete announcements with their registrations; an unknown id is a no-op."""
    gone = chosen.select(F.col("id")).distinct()
    found = t["announcements"].join(gone, "id", "left_semi").select("id")
    decisions = (gone.join(found.withColumn("_f", F.lit(True)), "id", "left")
                 .select("id", F.when(F.col("_f"), "deleted").otherwise("not_found").alias("decision")))
    return ChangeResult(decisions, {
        "announcements": t["announcements"].join(gone, "id", "left_anti"),
        "announcement_registrations": registrations.join(gone.withColumnRenamed("id", "announcement_id"),
                                                         "announcement_id", "left_anti")})


def delete_posts(t: Tables, chosen: DataFrame) -> ChangeResult:
    """Delete posts; an unknown id is a no-op."""
    gone = chosen.select(F.col("id")).distinct()
    found = t["posts"].join(gone, "id", "left_semi").select("id")
    decisions = (gone.join(found.withColumn("_f", F.lit(True)), "id", "left")
                 .select("id", F.when(F.col("_f"), "deleted").otherwise("not_found").alias("decision")))
    return ChangeResult(decisions, {"posts": t["posts"].join(gone, "id", "left_anti")})
