"""Group join and leave requests, with the class enrolments they imply.

Actor checks (ADMIN or INSTRUCTOR), then for a join, first failing:
group_not_found, student_not_found, already_member, full (the group's
member counter has reached ``max_students``), duplicate_key (a non-active
membership row, or a non-active enrolment of the student in a scheduled or
ongoing class of the group); else 'joined'. A leave needs an active
membership ('not_member'), else 'left'.

A group's seat counter couples its requests only when the group can fill:
when its stored count plus the number of distinct new joiners stays below
capacity (or either is null), every join succeeds on the pair's own history,
and decisions come from per-pair aggregates. In groups that can fill, requests that
can't touch a seat (members who only join, others who only leave) are settled the same way. The rest stream past in
request order (``mapInPandas`` over sorted rows); a task holds one batch of rows, the group's counter, and
the students whose membership has changed, however many requests the group has. The effects
(memberships, enrolments, counters) are then applied as set operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import new_id
from plie.operators.enrolment import ChangeResult, add_to_counter
from plie.session import materialize
from plie.operators.ordering import order_struct
from plie.sources.requests import actor_label, distinct_requests
from plie.sources.snapshot import Tables

# The state machine is shipped with the job by value, so executors
# need neither this package installed nor it on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_SCHEMA = "request_id long, decision string"
OPEN_STATUSES = ("scheduled", "ongoing")


def _decide_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies join/leave requests that come sorted by group and order; returns their decisions."""
    group, count, limit, changed = None, None, None, {}
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.group_id != group:
                group, count, limit, changed = row.group_id, row.current_students, row.max_students, {}
            state = changed.get(row.student_id, row.stored_state)
            if row.kind == "leave_group":
                decision = "left" if state == "active" else "not_member"
            elif state == "active":
                decision = "already_member"
            elif count >= limit:
                decision = "full"
            else:
                decision = "duplicate_key" if state == "other" or row.dup_enrolment else "joined"
            if decision in ("joined", "left"):
                changed[row.student_id] = "active" if decision == "joined" else "other"
                count += 1 if decision == "joined" else -1
            out.append((row.request_id, decision))
        yield pd.DataFrame(out, columns=["request_id", "decision"])


def _decide_with_capacity(seq: DataFrame) -> DataFrame:
    """Decisions for groups that can fill; their counters and limits aren't null."""
    pair, join = ["group_id", "student_id"], F.col("kind") == "join_group"
    asked = seq.groupBy(*pair).agg(F.max(join).alias("joins"), F.max(~join).alias("leaves"))
    member = F.col("stored_state") == "active"
    settled = F.when(member & ~F.col("leaves"), "already_member").when(~member & ~F.col("joins"), "not_member")
    seq = materialize(seq.drop("o").join(asked, pair).withColumn("settled", settled).drop("joins", "leaves"))
    rest = (seq.where("settled IS NULL").repartition("group_id").sortWithinPartitions("group_id", "ts", "request_id")
            .select("group_id", "request_id", "kind", "student_id", "current_students", "max_students", "stored_state", "dup_enrolment"))
    return seq.where("settled IS NOT NULL").select("request_id", F.col("settled").alias("decision")).unionByName(rest.mapInPandas(_decide_in_order, DECISION_SCHEMA))


def _decide_without_capacity(seq: DataFrame) -> DataFrame:
    """Decisions for groups that can never fill within the batch, from per-pair aggregates.

    A fresh pair joins at its first join and leaves at its first leave after
    that; a stored member leaves at its first leave; a stored non-member (or a
    student with a non-active enrolment in the group's open classes) can only
    be refused. Counts never reach capacity here, so no request waits on another
    pair's outcome.
    """
    pair = ["group_id", "student_id"]
    join = F.col("kind") == "join_group"
    active_pair = F.col("stored_state") == "active"
    fresh_pair = (F.col("stored_state") == "none") & ~F.col("dup_enrolment")
    firsts = seq.groupBy(*pair).agg(F.min(F.when(join, F.col("o"))).alias("j"))
    with_j = seq.join(firsts, pair)
    leaves = (with_j.where(~join & (active_pair
                                    | (fresh_pair & F.col("j").isNotNull() & (F.col("o") > F.col("j")))))
              .groupBy(*pair).agg(F.min("o").alias("l")))
    d = with_j.join(leaves, pair, "left")
    o, j, lv = F.col("o"), F.col("j"), F.col("l")
    left_before = lv.isNotNull() & (o > lv)
    join_decision = (F.when(active_pair, F.when(left_before, "duplicate_key").otherwise("already_member"))
                     .when(fresh_pair, F.when(o == j, "joined").when(left_before, "duplicate_key")
                           .otherwise("already_member"))
                     .otherwise("duplicate_key"))
    leave_decision = F.when(lv.isNotNull() & (o == lv), "left").otherwise("not_member")
    return d.select("request_id", F.when(join, join_decision).otherwise(leave_decision).alias("decision"))


def with_status(columns: list[str], status: str, changed: Column) -> list[Column]:
    """A table's columns, with another status where ``changed``."""
    return [F.when(changed, status).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in columns]


def inserted(rows: DataFrame, columns: list[str], at: str) -> DataFrame:
    """The change feed of new rows, which carry their request_id."""
    row = F.struct(*columns)
    return rows.select(F.lit("INSERT").alias("op"), F.when(F.lit(False), row).alias("old"), row.alias("new"), "request_id", F.col(at).alias("ts"))


def restated(rows: DataFrame, columns: list[str], status: str) -> DataFrame:
    """The change feed of rows that get another status from the leave beside them."""
    return rows.select(F.lit("UPDATE").alias("op"), F.struct(*columns).alias("old"), F.struct(*with_status(columns, status, F.lit(True))).alias("new"),
                       F.col("_request_id").alias("request_id"), F.col("_left_at").alias("ts"))


def group_membership_requests(t: Tables) -> ChangeResult:
    reqs = distinct_requests(t, ["join_group", "leave_group"],
                             ["request_id", "ts", "kind", "user_id", "group_id", "student_id"])
    r = actor_label(reqs, t, roles=["ADMIN", "INSTRUCTOR"])
    groups = t["dance_groups"].groupBy(F.col("id").alias("group_id")).agg(
        F.first("current_students").alias("current_students"), F.first("max_students").alias("max_students"),
        F.lit(True).alias("_g"))
    students = t["students"].select(F.col("id").alias("student_id")).distinct().withColumn("_s", F.lit(True))
    stored = (t["group_members"].groupBy("group_id", "student_id")
              .agg(F.when(F.max(F.col("status") == "active"), "active").otherwise("other").alias("stored_state")))
    open_classes = (t["classes"].where(F.col("status").isin(*OPEN_STATUSES) & F.col("group_id").isNotNull())
                    .select(F.col("id").alias("class_id"), "group_id"))
    dup = (t["class_enrollments"].where(F.coalesce(F.col("status") != "active", F.lit(True)))
           .select("class_id", "student_id").join(open_classes, "class_id")
           .select("group_id", "student_id").distinct().withColumn("dup_enrolment", F.lit(True)))
    r = (r.join(groups, "group_id", "left").join(students, "student_id", "left")
         .join(stored, ["group_id", "student_id"], "left").join(dup, ["group_id", "student_id"], "left"))
    join = F.col("kind") == "join_group"
    pre = (F.when(F.col("actor_label") != "allowed", F.col("actor_label"))
           .when(join & F.col("_g").isNull(), "group_not_found")
           .when(join & F.col("_s").isNull(), "student_not_found"))
    r = materialize(r.withColumn("pre", pre))
    # Leaves of unknown groups or students can only be not_member.
    seq = (r.where(F.col("pre").isNull() & F.col("group_id").isNotNull())
           .select("group_id", "request_id", "ts", "kind", "student_id", "current_students", "max_students",
                   F.coalesce("stored_state", F.lit("none")).alias("stored_state"),
                   F.coalesce("dup_enrolment", F.lit(False)).alias("dup_enrolment"),
                   order_struct().alias("o")))
    fresh = (F.col("stored_state") == "none") & ~F.col("dup_enrolment")
    joiners = (seq.where(fresh & (F.col("kind") == "join_group")).groupBy("group_id")
               .agg(F.count_distinct("student_id").alias("n_fresh")))
    binding = (seq.select("group_id", "current_students", "max_students").dropDuplicates(["group_id"])
               .join(joiners, "group_id", "left")
               .select("group_id", (F.col("current_students").isNotNull() & F.col("max_students").isNotNull()
                                    & (F.col("current_students") + F.coalesce("n_fresh", F.lit(0))
                                       >= F.col("max_students"))).alias("binding")))
    seq = seq.join(binding, "group_id")
    decided_seq = _decide_with_capacity(seq.where(F.col("binding")).drop("binding"))
    decided_free = _decide_without_capacity(seq.where(~F.col("binding")))
    decided_seq = decided_seq.unionByName(decided_free)
    decisions = materialize(r.join(decided_seq, "request_id", "left")
                            .select("request_id", "kind", "group_id", "student_id",
                                    F.coalesce("pre", "decision", F.lit("not_member")).alias("decision"),
                                    "ts_utc"))

    done = decisions.where(F.col("decision").isin("joined", "left"))
    pair = ["group_id", "student_id"]
    # A pair joins once at most, and leaves once at most: it can't come back.
    joins = done.where("decision = 'joined'").select(*pair, "request_id", "ts_utc")
    leaves = done.where("decision = 'left'").select(*pair, F.col("request_id").alias("_request_id"), F.col("ts_utc").alias("_left_at"))
    gm = t["group_members"]
    new_members = joins.select(new_id("group_members", "request_id").alias("id"), *pair, F.to_date("ts_utc").alias("joined_date"),
                               F.lit("active").alias("status"), F.col("ts_utc").alias("created_at"), "request_id")
    members = gm.unionByName(new_members.drop("request_id")).join(leaves, pair, "left")
    member_changes = inserted(new_members, gm.columns, "created_at").unionByName(
        restated(members.where("_left_at IS NOT NULL"), gm.columns, "inactive"))
    members_out = members.select(with_status(gm.columns, "inactive", F.col("_left_at").isNotNull()))
    delta = done.groupBy("group_id").agg(
        F.sum(F.when(F.col("decision") == "joined", 1).otherwise(-1)).alias("n"), F.max("ts_utc").alias("at"))
    groups_out = add_to_counter(t["dance_groups"], delta, "group_id", "current_students")

    # Enrolments: joins enrol in open classes lacking an active enrolment; leaves drop
    # the student's active enrolments in all the group's classes.
    enr = t["class_enrollments"]
    active = enr.where(F.col("status") == "active").select("class_id", "student_id").distinct()
    new_enr = (joins.join(open_classes, "group_id")
               .join(active, ["class_id", "student_id"], "left_anti")
               .select(new_id("class_enrollments", "request_id", "class_id").alias("id"), "class_id",
                       "student_id", F.col("ts_utc").alias("enrolled_at"), F.lit("active").alias("status"), "request_id"))
    group_classes = t["classes"].where(F.col("group_id").isNotNull()).select(F.col("id").alias("class_id"), "group_id")
    drop_keys = leaves.join(group_classes, "group_id").drop("group_id")
    all_enr = enr.unionByName(new_enr.drop("request_id")).join(drop_keys, ["class_id", "student_id"], "left")
    dropped = F.col("_left_at").isNotNull() & F.coalesce(F.col("status") == "active", F.lit(False))
    drops = all_enr.where(dropped)
    enr_out = all_enr.select(with_status(enr.columns, "dropped", dropped))
    enrolment_changes = inserted(new_enr, enr.columns, "enrolled_at").unionByName(restated(drops, enr.columns, "dropped"))
    seats = new_enr.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.max("enrolled_at").alias("at"))
    student_delta = (new_enr.select("student_id", F.lit(1).alias("d"), F.col("enrolled_at").alias("at"))
                     .unionByName(drops.select("student_id", F.lit(-1).alias("d"),
                                               F.col("_left_at").alias("at")))
                     .groupBy("student_id").agg(F.sum("d").alias("n"), F.max("at").alias("at")))
    return ChangeResult(decisions.drop("ts_utc"), {
        "group_members": members_out, "dance_groups": groups_out, "class_enrollments": enr_out,
        "classes": add_to_counter(t["classes"], seats, "class_id", "current_students"),
        "students": add_to_counter(t["students"], student_delta, "student_id", "total_classes")},
        {"group_members": member_changes, "class_enrollments": enrolment_changes})
