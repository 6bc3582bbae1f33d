"""Apply a whole request log (or one day of it) across all kinds, resumably.

The kinds run as stages in a fixed order; each stage reads the tables the
previous stages wrote, so later stages see earlier effects: new accounts and
toggled flags, a group join's enrolments counting against class seats, clock
rows gating class-list marks. A stage that applies its own history of a table
reads that table from the input snapshot instead (payroll applies the rate
changes itself, so it starts from the stored rates). Every stage writes its
changed tables and its decisions under the target folder and then a
``_STAGE_DONE`` marker; a rerun with the same target skips finished stages and
reads their output back, which also cuts the lineage between stages. Within a
stage, requests apply in (ts, request_id) order.

Across stages, every check of an account sees its active flag as earlier toggles had left it at that moment, pay rates and clock
rows count from their own time on, and logins need an account made before them. Seats are handed out stage by stage: group
joins take theirs before single enrolments.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.functions.columns import instant_to_utc
from plie.operators import accounts, clock, enrolment, events, groups, marks, payroll, settings
from plie.operators.enrolment import ChangeResult
from plie.session import materialize
from plie.sources.requests import active_then, distinct_requests
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables, path_exists

Stage = tuple[str, Callable[[Tables], ChangeResult]]

# Tables a stage reads from the input snapshot rather than from earlier stages.
FROM_INPUT: dict[str, tuple[str, ...]] = {"payroll": ("instructors",)}

STAGES: list[Stage] = [
    ("signups", accounts.user_signups),
    ("admin", accounts.account_admin_requests),
    ("logins", accounts.login_activity),
    ("settings", settings.settings_requests),
    ("events", events.event_registration_requests),
    ("groups", groups.group_membership_requests),
    ("enrolment", enrolment.enrolment_requests),
    ("clock", clock.clock_requests),
    ("marks", marks.attendance_marks),
    ("payroll", payroll.payroll_run),
]

# Decisions that let a request count.
APPLIED = ("accepted", "applied", "registered", "completed", "joined", "left", "enrolled", "tagged_in", "tagged_out", "marked")


def _decisions(stage: str, result: ChangeResult) -> DataFrame:
    d = result.decisions
    if "request_id" not in d.columns:
        return d.sparkSession.createDataFrame([], "stage string, request_id long, decision string")
    if stage == "payroll":
        # Pay rates are decided by the admin stage.
        d = d.where("kind != 'set_pay_rate'")
    return d.select(F.lit(stage).alias("stage"), "request_id", F.col("decision").cast("string"))


def account_activity(t: Tables) -> DataFrame:
    """The accepted toggles of each account, as ``Tables.activity``.

    Whether a toggle counts depends on its actor's own flag at that moment, so on earlier toggles. Starting from the
    stored flags, all toggles are decided again until nothing changes; each round settles at least one more link of the longest chain.
    """
    users = t["users"].select("id", "role", F.coalesce("is_active", F.lit(False)).alias("active"))
    asked = distinct_requests(t, ["toggle_active"], ["request_id", "ts", "user_id", "subject_user_id"])
    asked = materialize(asked.join(users.where("role = 'ADMIN'").select(F.col("id").alias("user_id"), "active"), "user_id")
                        .join(users.select(F.col("id").alias("subject_user_id"), F.col("active").alias("stored_active")), "subject_user_id"))
    accepted = asked.where("active")
    while True:
        activity = materialize(accepted.groupBy(F.col("subject_user_id").alias("user_id")).agg(
            F.first("stored_active").alias("stored_active"), F.array_sort(F.collect_list(F.struct("ts", "request_id"))).alias("flips")))
        decided = materialize(active_then(asked, activity, "user_id", "active").where("active"))
        before, after = accepted.select("request_id"), decided.select("request_id")
        if before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty():
            return activity
        accepted = decided


def apply_request_log(spark: SparkSession, source: str, target: str,
                      day: dt.date | None = None) -> DataFrame:
    """Applies the log (one UTC day of it when ``day`` is given).

    Returns request_id, kind and applied for each distinct request. The reasons are under ``stages/<stage>/decisions``.
    """
    t = Tables(spark, source)
    if day is not None:
        t = t.replace(requests=t["requests"].where(F.to_date(instant_to_utc("ts")) == F.lit(day)))
    t = Tables(spark, source, {"requests": t["requests"]}, account_activity(t))
    original = t
    for stage, run in STAGES:
        stage_dir = os.path.join(target, "stages", stage)
        if not path_exists(spark, os.path.join(stage_dir, "_STAGE_DONE")):
            inputs = t.replace(**{name: original[name] for name in FROM_INPUT.get(stage, ())})
            result = run(inputs)
            _decisions(stage, result).write.mode("overwrite").parquet(os.path.join(stage_dir, "decisions"))
            for name, df in result.tables.items():
                if name in SCHEMAS:
                    df.write.mode("overwrite").parquet(os.path.join(stage_dir, "tables", f"{name}.parquet"))
            spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").text(
                os.path.join(stage_dir, "_STAGE_DONE"))
        t = t.replace(**{name: spark.read.schema(SCHEMAS[name]).parquet(
            os.path.join(stage_dir, "tables", f"{name}.parquet"))
            for name in _written_tables(spark, stage_dir)})
    decided = (spark.read.parquet(os.path.join(target, "stages", "*", "decisions")).where(F.col("decision").isin(*APPLIED))
               .select("request_id", F.lit(True).alias("applied")).distinct())
    asked = original["requests"].select("request_id", "kind").dropDuplicates(["request_id"])
    return asked.join(decided, "request_id", "left").select("request_id", "kind", F.coalesce("applied", F.lit(False)).alias("applied"))


def _written_tables(spark: SparkSession, stage_dir: str) -> list[str]:
    return [name for name in SCHEMAS
            if path_exists(spark, os.path.join(stage_dir, "tables", f"{name}.parquet", "_SUCCESS"))]
