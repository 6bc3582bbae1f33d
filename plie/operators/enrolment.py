"""First-come-first-served class enrolment, applied as one set operation.

Requests apply in ``(ts, request_id)`` order. Checks, the first failing one
deciding: unknown_user, inactive_user, role_not_allowed (ADMIN only),
class_not_found, student_not_found, already_enrolled (an active enrolment of
the pair, stored or admitted earlier), full (stored seats plus earlier
admissions reach ``max_students``; no limit when either is null),
duplicate_key (a non-active enrolment row of the pair); else 'enrolled'.

Only the first request of a pair with no enrolment row can take a seat, and
seats only fill within a batch, so the admitted set is "the first ``free``
such requests per class" (``first_within_limit``), and every other decision
follows from when its class became full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import new_id
from plie.operators.ordering import first_within_limit, order_struct
from plie.session import materialize
from plie.sources.requests import actor_label, distinct_requests
from plie.sources.snapshot import Tables


@dataclass
class ChangeResult:
    """Decisions per request, the tables a change batch rewrote, and its change feed.

    ``changes`` has, by table, one row per changed row and request: op (INSERT, UPDATE or DELETE), the whole row before
    and after it (``old`` and ``new``, null where there is none), request_id and ts.
    """

    decisions: DataFrame
    tables: dict[str, DataFrame]
    changes: dict[str, DataFrame] = field(default_factory=dict)


def enrolment_requests(t: Tables) -> ChangeResult:
    reqs = distinct_requests(t, ["enrol"], ["request_id", "ts", "kind", "user_id", "class_id", "student_id"])
    r = actor_label(reqs, t, roles=["ADMIN"]).drop("actor_role", "actor_active")
    classes = t["classes"].select(F.col("id").alias("class_id"), "current_students", "max_students",
                                  F.lit(True).alias("_class"))
    students = t["students"].select(F.col("id").alias("student_id")).distinct() \
        .withColumn("_student", F.lit(True))
    pairs = (t["class_enrollments"].groupBy("class_id", "student_id")
             .agg(F.max(F.col("status") == "active").alias("stored_active"),
                  F.max(F.coalesce(F.col("status") != "active", F.lit(True))).alias("stored_other")))
    r = (r.join(classes, "class_id", "left").join(students, "student_id", "left")
         .join(pairs, ["class_id", "student_id"], "left")
         .withColumn("o", order_struct())
         .withColumn("free", F.col("max_students") - F.col("current_students")))
    pre = (F.when(F.col("actor_label") != "allowed", F.col("actor_label"))
           .when(F.col("_class").isNull(), "class_not_found")
           .when(F.col("_student").isNull(), "student_not_found")
           .when(F.coalesce("stored_active", F.lit(False)), "already_enrolled"))
    r = materialize(r.withColumn("pre", pre))
    seekers = r.where(F.col("pre").isNull())
    fresh = seekers.where(~F.coalesce("stored_other", F.lit(False)))

    # The first request of each pair without any enrolment row is its only seat candidate.
    firsts = (fresh.groupBy("class_id", "student_id")
              .agg(F.min("o").alias("first"), F.first("free").alias("free"))
              .select("class_id", "student_id", F.col("first.request_id").alias("request_id"),
                      F.col("first.ts").alias("ts"), "free"))
    ranked = first_within_limit(firsts, "class_id", ["ts", "request_id"], "free")
    admitted = (firsts.join(ranked, "request_id", "left")
                .where(F.col("free").isNull() | F.col("rank").isNotNull())
                .select("request_id", "class_id", "student_id", "ts"))
    per_class = (admitted.groupBy("class_id")
                 .agg(F.count(F.lit(1)).alias("n_admitted"), F.max(order_struct()).alias("last_admit")))
    pair_first = firsts.select("class_id", "student_id", F.col("request_id").alias("cand_rid")) \
        .join(admitted.select(F.col("request_id").alias("cand_rid"), F.lit(True).alias("cand_in")),
              "cand_rid", "left")

    decided = (seekers.join(pair_first, ["class_id", "student_id"], "left")
               .join(per_class, "class_id", "left"))
    full_now = (F.col("free").isNotNull()
                & ((F.col("free") <= 0)
                   | ((F.coalesce("n_admitted", F.lit(0)) >= F.col("free"))
                      & (F.col("o") > F.col("last_admit")))))
    seat = (F.when(F.coalesce("stored_other", F.lit(False)),
                   F.when(full_now, "full").otherwise("duplicate_key"))
            .when(F.col("request_id") == F.col("cand_rid"),
                  F.when(F.col("cand_in"), "enrolled").otherwise("full"))
            .when(F.coalesce("cand_in", F.lit(False)), "already_enrolled")
            .otherwise("full"))
    decisions = (r.where(F.col("pre").isNotNull())
                 .select("request_id", "class_id", "student_id", F.col("pre").alias("decision"))
                 .unionByName(decided.select("request_id", "class_id", "student_id",
                                             seat.alias("decision"))))

    new_rows = (admitted.join(r.select("request_id", "ts_utc"), "request_id")
                .select(new_id("class_enrollments", "request_id").alias("id"), "class_id",
                        "student_id", F.col("ts_utc").alias("enrolled_at"),
                        F.lit("active").alias("status")))
    enrollments = t["class_enrollments"].unionByName(new_rows)
    seat_adds = new_rows.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"),
                                                  F.max("enrolled_at").alias("at"))
    classes_out = add_to_counter(t["classes"], seat_adds, "class_id", "current_students")
    student_adds = new_rows.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"),
                                                       F.max("enrolled_at").alias("at"))
    students_out = add_to_counter(t["students"], student_adds, "student_id", "total_classes")
    return ChangeResult(decisions, {"class_enrollments": enrollments, "classes": classes_out,
                                    "students": students_out})


def add_to_counter(table: DataFrame, adds: DataFrame, key: str, counter: str) -> DataFrame:
    """Adds ``adds.n`` to ``table.counter`` (null as 0) by id and stamps ``updated_at``."""
    cols = table.columns
    joined = table.join(adds.withColumnRenamed(key, "id"), "id", "left")
    changed = F.col("n").isNotNull() & (F.col("n") != 0)
    out = [F.when(changed, (F.coalesce(F.col(counter), F.lit(0)) + F.col("n")).cast("int"))
           .otherwise(F.col(counter)).alias(counter) if c == counter
           else (F.when(changed, F.greatest(F.col("at"), F.coalesce("updated_at", F.col("at"))))
                 .otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
                 else F.col(c))
           for c in cols]
    return joined.select(*out)
