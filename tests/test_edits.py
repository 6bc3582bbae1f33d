"""Jobs over the edit log against models that apply one edit at a time."""

import datetime as dt
import os

import duckdb
import pytest

from plie.operators import edits, groups, marks
from plie.operators.insights import RETENTION_COHORTS_SQL, SCHEDULE_CONFLICTS_SQL, retention_cohorts, schedule_conflicts
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from tests.conftest import data_dir

FORM = {c: None for c in SCHEMAS["edits"]["form"].dataType.fieldNames()}


@pytest.fixture(scope="module")
def con():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


@pytest.fixture(scope="module")
def read(con):
    def read(name):
        found = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir('sf0.01'), name)}.parquet')")
        names = [d[0] for d in found.description]
        return [dict(zip(names, row)) for row in found.fetchall()]
    return read


@pytest.fixture(scope="module")
def log(read):
    """Distinct edits in order, each with its actor (None: unknown or inactive) and its whole form."""
    users = {u["id"]: u for u in read("users")}
    out = {e["edit_id"]: e for e in read("edits")}
    for e in out.values():
        actor = users.get(e["user_id"])
        e["role"] = actor["role"] if actor and actor["is_active"] else None
        e["form"] = FORM | (e["form"] or {})
        e["day"] = e["ts"].astimezone(dt.timezone.utc).date()
    return sorted(out.values(), key=lambda e: (e["ts"], e["edit_id"]))


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_media_updates(t, read, log):
    classes, photos = {c["id"] for c in read("classes")}, {u["id"]: u["photo_url"] for u in read("users")}
    want, removed = {}, set()
    for e in log:
        url, key = e["form"]["media_url"], ("user", e["user_id"])
        if e["kind"] == "song_link" and e["role"] == "INSTRUCTOR" and e["class_id"] in classes:
            key = ("class", e["class_id"])
        elif not (e["role"] and (e["kind"] == "photo" and url or e["kind"] == "photo_removal" and photos[e["user_id"]])):
            continue
        else:
            removed.add(photos[e["user_id"]])
            photos[e["user_id"]] = url
        want[key] = (url, want.get(key, (None, 0))[1] + 1)
    change = edits.media_updates(t)
    assert {(r.entity, r.entity_id): (r.media_url, r.changes) for r in change.tables["final"].collect()} == want
    assert {r.id: r.photo_url for r in change.tables["users"].collect()} == photos
    assert {r.path for r in change.tables["removed_files"].collect()} == removed - set(photos.values()) - {None, ""}
    assert change.decisions.count() == sum(e["kind"] in ("song_link", "photo", "photo_removal") for e in log)


def test_photo_removed_twice_is_refused_once(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"edit_id": i, "ts": at, "kind": kind, "user_id": 1, "form": {"media_url": url}}
            for i, kind, url in [(1, "photo_removal", None), (2, "photo", ""), (3, "photo_removal", None), (4, "photo", "b"), (5, "photo", "a")]]
    users = spark.createDataFrame([{"id": 1, "is_active": True, "role": "STUDENT", "photo_url": "a"}], SCHEMAS["users"])
    change = edits.media_updates(Tables(spark).replace(users=users, edits=spark.createDataFrame(rows, SCHEMAS["edits"])))
    assert {r.edit_id: r.decision for r in change.decisions.collect()} == {1: "applied", 2: "photo_missing", 3: "no_photo", 4: "applied", 5: "applied"}
    assert [r.path for r in change.tables["removed_files"].collect()] == ["b"]


def test_class_openings(t, read, log):
    instructors, group_ids = {i["id"] for i in read("instructors")}, {g["id"] for g in read("dance_groups")}
    known = {u["id"]: u for u in read("users")}
    members = {}
    for m in read("group_members"):
        if m["status"] == "active":
            members.setdefault(m["group_id"], set()).add(m["student_id"])

    def valid(time):
        try:
            return dt.datetime.strptime(time, "%H:%M:%S") and len(time) == 8
        except ValueError:
            return False

    want = {}
    for e in (e for e in log if e["kind"] == "class_new"):
        f, minutes, seats = e["form"], e["form"]["duration_minutes"] or 60, e["form"]["max_students"] or 20
        decision = ("unknown_user" if e["user_id"] not in known else "inactive_user" if not e["role"]
                    else "role_not_allowed" if e["role"] != "ADMIN"
                    else "field_missing" if not (f["title"] and f["start_date"] and f["start_time"])
                    else "rule_broken" if e["instructor_id"] not in instructors or (e["group_id"] is not None and e["group_id"] not in group_ids)
                    or f["start_date"] < e["day"] or not valid(f["start_time"]) or not 1 <= minutes <= 240 or len(f["title"]) > 100
                    else "created")
        want[e["edit_id"]] = (decision, minutes, seats, len(members.get(e["group_id"], ()))) if decision == "created" else (decision, None, None, None)
    change = edits.class_openings(t)
    assert {r.edit_id: tuple(r)[1:] for r in change.decisions.collect()} == want
    new = sum(w[3] or 0 for w in want.values())
    assert change.tables["class_enrollments"].count() == t["class_enrollments"].count() + new
    ids = [r.id for r in change.tables["classes"].select("id").collect()]
    assert len(ids) == len(set(ids)) == t["classes"].count() + sum(w[0] == "created" for w in want.values())


def test_audit_trail_replays_class_patches(t, read, log):
    rows, instructors, group_ids = {c["id"]: c for c in read("classes")}, {i["id"] for i in read("instructors")}, {g["id"] for g in read("dance_groups")}
    fields = {"class_name": "title", "description": "description", "class_date": "start_date", "class_time": "start_time",
              "duration_minutes": "duration_minutes", "max_students": "max_students", "status": "status", "location": "location", "song_link": "media_url"}
    want = {}
    for e in (e for e in log if e["kind"] == "class_patch"):
        sent = {c: e["form"][f] for c, f in fields.items()} | {"instructor_id": e["instructor_id"], "group_id": e["group_id"]}
        sent, row = {c: v for c, v in sent.items() if v is not None}, rows.get(e["class_id"])
        if (e["role"] != "ADMIN" or row is None or sent.get("instructor_id", min(instructors)) not in instructors
                or sent.get("group_id", min(group_ids)) not in group_ids or not 1 <= sent.get("duration_minutes", 60) <= 240
                or sent.get("status", "ongoing") not in ("scheduled", "ongoing", "completed", "cancelled") or len(sent.get("class_name", "")) > 100):
            continue
        if "class_date" in sent and sent["class_date"] != row["class_date"] and sent["class_date"] < e["day"]:
            continue
        changed = {c: v for c, v in sent.items() if v != row[c]}
        if changed:
            want[e["edit_id"]] = ({c: None if row[c] is None else str(row[c]) for c in changed}, {c: str(v) for c, v in changed.items()})
        row |= changed
    got = {r.edit_id: (r.old_values, r.new_values) for r in edits.audit_trail(t).where("table_name = 'classes'").collect()}
    assert got == want
    patched = {r.id: r.asDict() for r in edits.row_patches(t, "classes").tables["classes"].select("id", *fields, "instructor_id").collect()}
    assert all(patched[i][c] == row[c] for i, row in rows.items() for c in (*fields, "instructor_id"))


def test_every_edit_gets_one_decision(t, log):
    for change, kinds in [(edits.profile_updates(t), ("profile_patch", "profile_full")), (edits.row_inserts(t, "posts"), ("post_new",)),
                          (edits.row_inserts(t, "announcements"), ("announcement_new",)), (edits.row_patches(t, "dance_groups"), ("group_patch",))]:
        ids = [r[0] for r in change.decisions.collect() if r]
        assert len(ids) == len(set(ids)) == sum(e["kind"] in kinds for e in log)


@pytest.mark.parametrize("job, sql", [(retention_cohorts, RETENTION_COHORTS_SQL), (schedule_conflicts, SCHEDULE_CONFLICTS_SQL)])
def test_insights_match_sql(t, con, job, sql):
    for name in ("classes", "attendance", "class_enrollments"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir('sf0.01'), name)}.parquet')")
    found = job(t)
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_conflicts_touching_ends_midnight_and_bad_times(spark):
    day = dt.date(2026, 3, 1)
    rows = [(1, day, "23:30:00", 60, None), (2, day + dt.timedelta(1), "00:00:00", None, "scheduled"), (3, day + dt.timedelta(1), "00:30:00", 30, "ongoing"),
            (4, day, "23:45:00", 60, "cancelled"), (5, day, "24:00:00", 60, None), (6, day, "23:30:00", 0, None)]
    classes = spark.createDataFrame([dict(zip(("id", "class_date", "class_time", "duration_minutes", "status"), r)) | {"instructor_id": 7} for r in rows],
                                    SCHEMAS["classes"])
    found = schedule_conflicts(Tables(spark).replace(classes=classes)).collect()
    assert sorted(map(tuple, found)) == [("instructor", 7, 1, 2, 1800), ("instructor", 7, 2, 3, 1800)]
