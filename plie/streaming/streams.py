"""The request flows that run as streams, each equal to its batch twin after every batch.

* ``attendance_mark_stream``: the attendance table; the accepted mark with the greatest
  (ts, request_id) wins, whenever it arrives.
* ``tag_session_stream``: clock-in/clock-out sessions per class, with decisions as a side output.
* ``enrolment_counter_stream``: class seat counts and student enrolment totals.

Each micro-batch merges its changes into tables of a ``VersionStore`` and commits them under the batch's
number. A batch that is repeated after a stop finds its number taken and changes nothing. Only the buckets that
hold changed keys are rewritten. Requests delivered twice count once, and late ones take their place by event time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.operators.enrolment import enrolment_requests
from plie.operators.marks import apply_marks, decide_marks, stored_marks
from plie.session import materialize
from plie.sources.snapshot import Tables
from plie.sources.versions import VersionStore
from plie.streaming.sessions import clock_sessions, from_micros, micros
from plie.streaming.source import RequestHistory, request_stream_path, run_available, same_key

# Keeps large state on disk; needed for state of several parts.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _begin(store: VersionStore, **tables: DataFrame) -> None:
    """Version 0 holds the stored tables; batch n makes version n + 1."""
    if store.latest() is None:
        store.commit(0, tables)


def attendance_mark_stream(spark: SparkSession, source: str, work_dir: str,
                           stream_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs (or resumes) the mark stream and returns the current attendance table."""
    t = Tables(spark, source)
    store = VersionStore(spark, os.path.join(work_dir, "tables"), {"attendance": ("class_id", "student_id")})
    _begin(store, attendance=stored_marks(t).withColumn("applied", F.lit(None).cast("struct<ts:timestamp,request_id:bigint>")))
    empty = store.read("attendance", 0)
    empty = empty.limit(0) if empty is not None else stored_marks(t).withColumn("applied", F.lit(None).cast("struct<ts:timestamp,request_id:bigint>"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id + 1):
            return
        decided = materialize(decide_marks(t.replace(requests=batch), None, gate=False))
        decided.select("request_id", "class_id", "student_id", "decision").write.mode("overwrite").parquet(os.path.join(work_dir, "decisions", f"batch_id={batch_id}"))
        accepted = decided.where("decision = 'marked'")
        held = store.read("attendance", like=accepted)
        store.commit(batch_id + 1, {"attendance": apply_marks(empty if held is None else held.drop("_bucket"), accepted)})

    run_available(spark, stream_path or request_stream_path(spark, source), ["mark"], os.path.join(work_dir, "checkpoint"), merge, max_files_per_trigger)
    table = store.read("attendance")
    return (empty if table is None else table).select("class_id", "student_id", "is_present", "check_in_time", "marked_by")


def tag_session_stream(spark: SparkSession, source: str, work_dir: str,
                       stream_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs (or resumes) the clock stream and returns the current clock table."""
    t = Tables(spark, source)
    store = VersionStore(spark, os.path.join(work_dir, "tables"), {"clock": ("class_id",)})
    columns = ["class_id", "instructor_id", "tag_in", "tag_out"]
    stored = t["instructor_class_attendance"].select("class_id", "instructor_id", micros(F.col("tag_in_time")).alias("tag_in"), micros(F.col("tag_out_time")).alias("tag_out"))
    _begin(store, clock=stored)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is written once: reading it again would apply it to the state again.
        path = os.path.join(work_dir, "output", f"batch_id={batch_id}")
        if store.committed(batch_id + 1):
            return
        batch.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).where("request_id IS NULL").select(columns)
        held = store.read("clock", like=rows)
        others = same_key(held.select(columns), rows, "class_id", "left_anti") if held is not None else stored.limit(0)
        store.commit(batch_id + 1, {"clock": others.unionByName(rows)})

    name, provider = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        run_available(spark, stream_path or request_stream_path(spark, source), ["tag_in", "tag_out"], os.path.join(work_dir, "checkpoint"), merge,
                      max_files_per_trigger, lambda requests: clock_sessions(requests, t))
    finally:
        spark.conf.set(name, before)
    table = store.read("clock")
    return (stored.limit(0) if table is None else table).select("class_id", "instructor_id", from_micros("tag_in").alias("tag_in_time"), from_micros("tag_out").alias("tag_out_time"))


def tag_decisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current decision of each clock request: the one of the last batch that decided it."""
    made = spark.read.parquet(os.path.join(work_dir, "output")).where("request_id IS NOT NULL")
    last = F.max_by(F.struct("kind", "class_id", "decision", "minutes_left"), "batch_id")
    return made.groupBy("request_id").agg(last.alias("last")).select("request_id", "last.*")


def enrolment_counter_stream(spark: SparkSession, source: str, work_dir: str,
                             stream_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs (or resumes) the enrolment stream and returns current seat and enrolment counters.

    A late request can take another's seat, so the classes that a batch touches are decided anew from their own history. The
    counters change by the difference.
    """
    t = Tables(spark, source)
    store = VersionStore(spark, os.path.join(work_dir, "tables"), {"decisions": ("class_id",), "counters": ("entity", "entity_id")})
    history = RequestHistory(spark, os.path.join(work_dir, "log"), "class_id")

    def stored(table: str, entity: str, column: str) -> DataFrame:
        return t[table].select(F.lit(entity).alias("entity"), F.col("id").alias("entity_id"), F.coalesce(column, F.lit(0)).cast("long").alias("counter"))

    counters = stored("classes", "class", "current_students").unionByName(stored("students", "student", "total_classes"))
    _begin(store, counters=counters)

    def seats(decisions: DataFrame, sign: int) -> DataFrame:
        each = F.explode(F.array(F.struct(F.lit("class").alias("entity"), F.col("class_id").alias("entity_id")),
                                 F.struct(F.lit("student").alias("entity"), F.col("student_id").alias("entity_id"))))
        return decisions.where("decision = 'enrolled'").select(each.alias("e"), F.lit(sign).alias("n")).select("e.*", "n")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id + 1):
            return
        history.append(batch, batch_id)
        touched = materialize(batch.select("class_id").distinct())
        decided = materialize(enrolment_requests(t.replace(requests=history.of(touched))).decisions)
        held = store.read("decisions", like=touched)
        held = decided.limit(0) if held is None else held.select(decided.columns)
        moved = seats(decided, 1).unionByName(seats(same_key(held, touched, "class_id", "left_semi"), -1))
        moved = materialize(moved.groupBy("entity", "entity_id").agg(F.sum("n").alias("n")).where("n != 0"))
        changes = {"decisions": same_key(held, touched, "class_id", "left_anti").unionByName(decided)}
        now = store.read("counters", like=moved)
        if now is not None:
            changes["counters"] = now.join(moved, ["entity", "entity_id"], "left").select("entity", "entity_id", (F.col("counter") + F.coalesce("n", F.lit(0))).alias("counter"))
        store.commit(batch_id + 1, changes)

    run_available(spark, stream_path or request_stream_path(spark, source), ["enrol"], os.path.join(work_dir, "checkpoint"), merge, max_files_per_trigger)
    table = store.read("counters")
    return (counters.limit(0) if table is None else table).select("entity", "entity_id", "counter")
