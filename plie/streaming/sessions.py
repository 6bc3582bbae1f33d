"""Clock-in and clock-out events paired into sessions, with each class's state kept between batches.

A class's state holds its clock rows, its status and its events so far. Events that come in order change
the state in one step each, so a batch costs as much as its new events. An event that comes late is put in
its place by replaying the events of its own class. The rules are those of ``plie.operators.clock``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from plie.functions.columns import instant_to_utc, local_start_utc
from plie.operators.clock import CLOSED, MINIMUM_US, WINDOW_US, instructor_of_user
from plie.sources.requests import actor_label
from plie.sources.snapshot import Tables

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = "array<struct<instructor_id:bigint,tag_in:bigint,tag_out:bigint>>"
EVENT = "ts long, request_id long, kind string, instructor_id long"
# Times are microseconds of UTC. A row with a request_id is a decision; one without is a clock row.
OUTPUT = "class_id long, request_id long, kind string, decision string, minutes_left int, instructor_id long, tag_in long, tag_out long"


def micros(utc) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), utc)


def from_micros(value) -> F.Column:
    return instant_to_utc(F.timestamp_micros(value))


def step(assigned: int | None, start: int | None, status: str | None, rows: list[tuple], event: tuple) -> tuple[str | None, str, int | None]:
    """Applies one event to a class's clock ``rows``: its new status, the decision, and the minutes left of a tag-out that came too early."""
    ts, _, kind, instructor = event
    own = [i for i, r in enumerate(rows) if r[0] == instructor]
    open_row = next((i for i in reversed(own) if rows[i][2] is None), None)
    if kind == "tag_out":
        if open_row is None:
            return status, "no_open_tag", None
        elapsed = ts - rows[open_row][1]
        if elapsed < MINIMUM_US:
            return status, "too_early", -((elapsed - MINIMUM_US) // 60_000_000)
        rows[open_row] = (*rows[open_row][:2], ts)
        return "completed", "tagged_out", None
    if assigned is None or assigned != instructor:
        return status, "not_assigned", None
    if status in CLOSED:
        return status, "class_closed", None
    if start is None or abs(ts - start) > WINDOW_US:
        return status, "outside_window", None
    if own:
        return status, "duplicate_key" if open_row is None else "already_tagged_in", None
    rows.append((instructor, ts, None))
    return "ongoing" if status == "scheduled" else status, "tagged_in", None


class ClockSessions(StatefulProcessor):
    """Decides each class's events in (ts, request_id) order, whatever order they come in."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # What the class starts from, and where its last event so far has left it.
        self.clock = handle.getValueState("clock", f"assigned long, start long, status string, rows {ROWS}, last struct<ts:long,request_id:long>, now_status string, now_rows {ROWS}")
        self.events = handle.getListState("events", EVENT)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        out, new = [], []
        class_id = None if key[1] else int(key[0])
        held = self.clock.get()
        for batch in rows:
            for r in batch.itertuples(index=False):
                if held is None:
                    held = (None, None, None, [], None, None, None)
                    for b in r.begin if r.begin is not None else ():
                        held = (b["assigned"], b["start"], b["status"], [(x["instructor_id"], x["tag_in"], x["tag_out"]) for x in b["rows"]], None, None, None)
                event = (int(r.ts), int(r.request_id), r.kind, int(r.instructor_id))
                if r.refused is None or r.refused != r.refused:
                    new.append(event)
                else:
                    out.append((*event[1:3], r.refused, None))
        new = sorted(set(new))
        assigned, start, first_status, first_rows, last, now_status, now_rows = held
        last = (-(1 << 63), 0) if last is None else tuple(last)
        status, kept = first_status, [tuple(r) for r in first_rows]
        if now_rows is not None and new and new[0][:2] > last:
            status, kept = now_status, [tuple(r) for r in now_rows]
        todo = new
        if new and new[0][:2] <= last:
            # A late or repeated event: all of the class's events again, in order.
            seen = {tuple(e) for e in self.events.get()}
            todo, new = sorted(seen | set(new)), [e for e in new if e not in seen]
        for event in todo:
            status, decision, left = step(assigned, start, status, kept, event)
            out.append((*event[1:3], decision, left))
        if new:
            self.events.appendList(new)
            self.clock.update((assigned, start, first_status, [tuple(r) for r in first_rows], max(last, new[-1][:2]), status, kept))
        table = pd.DataFrame([(class_id, *o, None, None, None) for o in out] + [(class_id, None, None, None, None, *r) for r in kept if todo],
                             columns=[c.split()[0] for c in OUTPUT.split(", ")])
        yield table.astype({c: "Int64" for c in ("class_id", "request_id", "minutes_left", "instructor_id", "tag_in", "tag_out")})

    def close(self) -> None:
        pass


def class_clocks(t: Tables) -> DataFrame:
    """Per class, what its state starts from: the assigned instructor, start, status and stored clock rows."""
    row = F.struct("id", "instructor_id", micros(F.col("tag_in_time")).alias("tag_in"), micros(F.col("tag_out_time")).alias("tag_out"))
    stored = t["instructor_class_attendance"].groupBy("class_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    rows = F.transform("rows", lambda r: F.struct(r["instructor_id"].alias("instructor_id"), r["tag_in"].alias("tag_in"), r["tag_out"].alias("tag_out")))
    classes = t["classes"].select(F.col("id").alias("class_id"), F.col("instructor_id").alias("assigned"),
                                  micros(local_start_utc("class_date", "class_time")).alias("start"), "status")
    return classes.join(stored, "class_id", "full_outer").select("class_id", "assigned", "start", "status", F.coalesce(rows, F.array().cast(ROWS)).alias("rows"))


def clock_sessions(requests: DataFrame, t: Tables) -> DataFrame:
    """Decisions and clock rows (``OUTPUT``) of a stream of requests; each batch gives the decisions that it made or changed, and all rows of their classes."""
    asked = requests.where(F.col("kind").isin("tag_in", "tag_out")).select("request_id", "ts", "kind", "user_id", "class_id")
    known = actor_label(asked, t, roles=["INSTRUCTOR"]).join(instructor_of_user(t), "user_id", "left")
    refused = F.when(F.col("actor_label") != "allowed", F.col("actor_label")).when(F.col("instructor_id").isNull(), "no_profile")
    # A null would turn the whole numbers of other rows into floating-point ones; a refused event needs no instructor.
    events = known.select("class_id", F.unix_micros("ts").alias("ts"), "request_id", "kind", F.coalesce("instructor_id", F.lit(0)).alias("instructor_id"), refused.alias("refused"))
    # Events bring along what their class starts from, so classes without events need no state.
    clocks = class_clocks(t).dropDuplicates(["class_id"]).select(F.col("class_id").alias("_class"), F.array(F.struct("assigned", "start", "status", "rows")).alias("begin"))
    events = events.join(clocks, F.col("class_id").eqNullSafe(F.col("_class")), "left").drop("_class")
    keyed = events.select(F.coalesce("class_id", F.lit(0)).alias("class_id"), F.isnull("class_id").alias("no_class"), "ts", "request_id", "kind", "instructor_id", "refused", "begin")
    return keyed.groupBy("class_id", "no_class").transformWithStateInPandas(ClockSessions(), OUTPUT, outputMode="Update", timeMode="None")
