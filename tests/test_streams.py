import datetime as dt
import os

from pyspark.sql import functions as F
from plie.operators.enrolment import enrolment_requests
from plie.operators.marks import decide_marks, merge_marks
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables
from plie.streaming import attendance_mark_stream, enrolment_counter_stream, tag_session_stream
from plie.streaming.streams import tag_decisions
from tests.conftest import data_dir


def _split_log(spark, source, folder, parts=3):
    """Writes the request log as several files, in arrival order, to replay as a stream."""
    reqs = spark.read.parquet(os.path.join(source, "requests.parquet"))
    bounds = reqs.selectExpr(f"percentile_approx(received_at, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("received_at") <= F.lit(edges[i + 1]))
        p = os.path.join(folder, f"part{i}")
        reqs.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _files(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def _replay(spark, tmp_path, run):
    """Feeds the log in two stops: first two parts, then the rest; returns the final result."""
    source = data_dir("sf0.001")
    parts = _split_log(spark, source, str(tmp_path / "parts"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    work = str(tmp_path / "work")
    for i, p in enumerate(parts[:2]):
        os.link(_files(p)[0], inbox / f"{i}.parquet")
    run(spark, source, work, str(inbox), 1)
    for i, p in enumerate(parts[2:], start=2):
        os.link(_files(p)[0], inbox / f"{i}.parquet")
    return source, run(spark, source, work, str(inbox), 1)


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


def test_mark_stream_equals_batch_after_restart(spark, tmp_path):
    source, got = _replay(spark, tmp_path, attendance_mark_stream)
    t = Tables(spark, source)
    accepted = decide_marks(t, None, gate=False).where("decision = 'marked'")
    want = merge_marks(t, accepted).select(*got.columns)
    assert _rows(got, ["class_id", "student_id"]) == _rows(want, ["class_id", "student_id"])


def test_late_and_repeated_clock_events_take_their_place(spark, tmp_path):
    """Made-up events: the tag-in arrives after the tag-out, and once more later; a request without a class is refused."""
    day = dt.datetime(2026, 1, 7, 18, 0)
    frames = {"users": [dict(id=5, name="A", email="a@example.com", role="INSTRUCTOR", is_active=True)], "instructors": [dict(id=7, user_id=5)],
              "classes": [dict(id=c, class_name="C", class_date=day.date(), class_time="18:00:00", instructor_id=7, status="scheduled") for c in (1, 2)]}
    source = str(tmp_path / "source")
    for name, rows in frames.items():
        spark.createDataFrame([[r.get(f) for f in SCHEMAS[name].fieldNames()] for r in rows], SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    at = lambda minutes: (day + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.timezone.utc)
    batches = [[(3, "tag_out", 60, 1), (4, "tag_out", 61, None)], [(1, "tag_in", 0, 1), (2, "tag_in", 5, 1)], [(1, "tag_in", 0, 1), (9, "tag_in", 1, 2)]]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i, batch in enumerate(batches):
        rows = [dict(request_id=r, kind=kind, ts=at(m), received_at=at(m), user_id=5, class_id=c) for r, kind, m, c in batch]
        spark.createDataFrame([[r.get(f) for f in SCHEMAS["requests"].fieldNames()] for r in rows], SCHEMAS["requests"]).coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        os.link(_files(str(tmp_path / f"b{i}"))[0], inbox / f"{i}.parquet")
        got = tag_session_stream(spark, source, str(tmp_path / "work"), str(inbox))
    naive = lambda minutes: day + dt.timedelta(minutes=minutes)
    assert sorted(map(tuple, got.collect())) == [(1, 7, naive(0), naive(60)), (2, 7, naive(1), None)]
    decided = {r.request_id: r.decision for r in tag_decisions(spark, str(tmp_path / "work")).collect()}
    assert decided == {1: "tagged_in", 2: "already_tagged_in", 3: "tagged_out", 4: "no_open_tag", 9: "tagged_in"}


def test_clock_events_without_a_class_leave_others_alone(spark, tmp_path):
    """Made-up events: one tag-in for each of 20 classes, and one that names no class."""
    day, source = dt.datetime(2026, 1, 7, 18, 0), str(tmp_path / "source")
    at = day.replace(tzinfo=dt.timezone.utc)
    frames = {"users": [dict(id=5, name="A", email="a@example.com", role="INSTRUCTOR", is_active=True)], "instructors": [dict(id=7, user_id=5)],
              "classes": [dict(id=c, class_name="C", class_date=day.date(), class_time="18:00:00", instructor_id=7, status="scheduled") for c in range(1, 21)],
              "requests": [dict(request_id=c, kind="tag_in", ts=at, received_at=at, user_id=5, class_id=c or None) for c in range(21)]}
    for name, rows in frames.items():
        spark.createDataFrame([[r.get(f) for f in SCHEMAS[name].fieldNames()] for r in rows], SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    got = tag_session_stream(spark, source, str(tmp_path / "work"))
    assert sorted(map(tuple, got.collect())) == [(c, 7, day, None) for c in range(1, 21)]


def test_only_classes_with_clock_events_have_state(spark, tmp_path):
    source, _ = _replay(spark, tmp_path, tag_session_stream)
    asked = spark.read.parquet(os.path.join(source, "requests.parquet")).where("kind IN ('tag_in', 'tag_out')").select("class_id").distinct()
    keys = spark.read.format("statestore").option("stateVarName", "clock").load(str(tmp_path / "work" / "checkpoint")).select("key.class_id")
    assert 0 < keys.count() <= asked.count() < Tables(spark, source)["classes"].count()


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """The stream's own record of finished batches is set back, as after a stop between a commit and that record."""
    source = data_dir("sf0.001")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    os.link(_files(_split_log(spark, source, str(tmp_path / "parts"), parts=2)[0])[0], inbox / "0.parquet")
    for run, key in ((attendance_mark_stream, ["class_id", "student_id"]), (enrolment_counter_stream, ["entity", "entity_id"])):
        work = str(tmp_path / run.__name__)
        first = _rows(run(spark, source, work, str(inbox)), key)
        commits = os.path.join(work, "checkpoint", "commits")
        for name in os.listdir(commits):
            os.remove(os.path.join(commits, name))
        assert _rows(run(spark, source, work, str(inbox)), key) == first


def test_enrolment_counter_stream_equals_batch_after_restart(spark, tmp_path):
    source, got = _replay(spark, tmp_path, enrolment_counter_stream)
    t = Tables(spark, source)
    res = enrolment_requests(t)
    want = ({("class", r.id): r.current_students or 0 for r in res.tables["classes"].collect()}
            | {("student", r.id): r.total_classes or 0 for r in res.tables["students"].collect()})
    assert {(r.entity, r.entity_id): r.counter for r in got.collect()} == want


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    source = data_dir("sf0.001")
    inbox = tmp_path / "inbox"
    parts = _split_log(spark, source, str(tmp_path / "parts"), parts=2)
    inbox.mkdir()
    for i, p in enumerate(parts):
        os.link(_files(p)[0], inbox / f"{i}.parquet")
    work = str(tmp_path / "work")
    first = _rows(enrolment_counter_stream(spark, source, work, str(inbox), 1), ["entity", "entity_id"])
    again = _rows(enrolment_counter_stream(spark, source, work, str(inbox), 1), ["entity", "entity_id"])
    assert first == again
